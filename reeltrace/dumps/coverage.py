"""Detect gaps in dump deliveries, so that missing data is not mistaken for lost recordings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.archives import inspect_archives
from reeltrace.functions.unl import parse_dump_name
from reeltrace.sources.tables import FleetTables

FIRST_WEEK = date(2025, 3, 10)
WEEKS = 6


def delivered_dumps(
    servers: DataFrame, files: DataFrame, dump_files: DataFrame, archives: DataFrame
) -> DataFrame:
    """Return the ``server_id`` and ``dump_date`` of dumps delivered as file rows, loose files or valid archives."""
    # Client names may contain slashes, so every directory prefix is a candidate dump name.
    folders = dump_files.select(
        F.regexp_replace("file_path", r"[^/]*+\z", "").alias("folder")
    ).distinct()
    prefixes = folders.selectExpr(
        "folder", "posexplode(regexp_extract_all(folder, '/', 0)) AS (depth, slash)"
    )
    loose = prefixes.select(
        parse_dump_name(F.expr("substring_index(folder, '/', depth + 1)")).alias("dump")
    )
    zipped = (
        inspect_archives(archives)
        .where("fault IS NULL")
        .select("client_name", "dump_date")
    )
    server_dumps = (
        loose.select("dump.*").union(zipped).distinct().join(servers, "client_name")
    )
    return (
        files.select("server_id", "dump_date")
        .distinct()
        .union(server_dumps.select("server_id", "dump_date"))
    )


def find_missing_weeks(
    servers: DataFrame, dumps: DataFrame, first_week: date, weeks: int
) -> DataFrame:
    """Return one row per server and week with no dump, including the date of the server's latest earlier dump."""
    week_starts = [first_week + timedelta(weeks=week) for week in range(weeks)]
    max_date_sql = ", ".join(
        f"max(dump_date) FILTER (WHERE dump_date < DATE '{start}' + 7)"
        for start in week_starts
    )
    latest_by_week_end = dumps.groupBy("server_id").agg(
        F.expr(f"array({max_date_sql}) AS latest")
    )
    return (
        servers.join(latest_by_week_end, "server_id", "left")
        .select("*", F.posexplode(F.lit(week_starts)).alias("week", "week_start"))
        .selectExpr(
            "server_id", "week_start", "client_name", "latest[week] AS last_dump_date"
        )
        .where("last_dump_date IS NULL OR last_dump_date < week_start")
    )


def missing_dumps(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_WEEK,
    weeks: int = WEEKS,
) -> DataFrame:
    """Find the weeks, starting from ``first_week`` (a Monday), in which a server delivered no dump in any format."""
    fleet = FleetTables(spark, data_dir)
    dumps = delivered_dumps(
        fleet.servers,
        fleet.files,
        fleet.table("dump_files"),
        fleet.table("dump_archives"),
    )
    return find_missing_weeks(fleet.servers, dumps, first_week, weeks)
