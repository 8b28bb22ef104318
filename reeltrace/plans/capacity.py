"""Recording and storage aggregates by day, server, site, directory and workflow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.functions.paths import codec, directories, location_class, workflow
from reeltrace.operators.joins import lookup
from reeltrace.plans.copies import copy_observations, current_copies
from reeltrace.plans.matching import (
    FINISHED,
    PENDING,
    UNKNOWN,
    attach_status,
    attach_task,
    current_jobs,
    current_tasks,
    deduplicate_recordings,
    title_winners,
)
from reeltrace.plans.report import (
    build_audit,
    aggregate_locations,
    to_location_summaries,
)
from reeltrace.plans.routing import evaluate_routing_rules
from reeltrace.sources.tables import FleetTables, Records

LARGEST_PER_SITE = 10


def attach_site(rows: DataFrame, servers: DataFrame) -> DataFrame:
    """Add ``site_name``, which is null for both unlisted servers and servers without a site."""
    return lookup(rows, servers.select("server_id", "site_name"), "server_id")


def roll_up_statuses(records: Records, servers: DataFrame) -> DataFrame:
    """Roll up recording counts by status, planned hours and bytes at the day, server, site and fleet grains."""
    measures = {
        "recordings": "count(*)",
        "finished": f"count_if(status = '{FINISHED}')",
        "pending": f"count_if(status = '{PENDING}')",
        "unmatched": f"count_if(status = '{UNKNOWN}')",
        "seconds": "sum(duration_seconds)",
        "total_bytes": "sum(max_bytes)",
    }
    daily_totals = (
        build_audit(records)
        .groupBy("server_id", F.expr("date(created_at) AS recorded_on"))
        .agg(*[F.expr(f"{measure} AS {name}") for name, measure in measures.items()])
    )
    rollup_cols = ["site_name", "server_id", "recorded_on"]
    grain = "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'server' WHEN 3 THEN 'site' ELSE 'fleet' END AS grain"
    return (
        attach_site(daily_totals, servers)
        .rollup(*rollup_cols)
        .agg(F.expr(grain), *[F.expr(f"sum({name}) AS {name}") for name in measures])
        .selectExpr(
            "grain",
            *rollup_cols,
            "recordings",
            "finished",
            "pending",
            "unmatched",
            "seconds / 3600 AS planned_hours",
            "total_bytes",
        )
    )


def total_directories(locations: DataFrame) -> DataFrame:
    """Aggregate copies, distinct files and bytes for every directory, including its subdirectories."""
    copies = current_copies(locations).select(
        "file_key", "size_bytes", directories("location_path").alias("pieces")
    )
    ancestors = copies.selectExpr(
        "*", "posexplode_outer(pieces) AS (index, piece)"
    ).where("index IS NOT NULL")
    return (
        ancestors.selectExpr(
            "*",
            "array_join(slice(pieces, 1, index + 1), '/') AS dir_path",
            "index + 1 AS depth",
        )
        .groupBy("dir_path", "depth")
        .agg(
            F.count("*").alias("copies"),
            F.expr("count_if(depth = size(pieces)) AS direct_copies"),
            F.count_distinct("file_key").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


def cube_storage(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a cube of copies, misrouted copies, distinct files and bytes over workflow, codec and location class."""
    dimensions = ["workflow", "codec", "location_class"]
    label_exprs = [
        f"coalesce({dimension}, 'ALL') AS {dimension}" for dimension in dimensions
    ]
    measures = ["copies", "misrouted_copies", "total_bytes"]
    totals = (
        evaluate_routing_rules(current_copies(locations), rules)
        .groupBy(workflow("location_path").alias("workflow"), "codec", "location_class")
        .agg(F.count("*"), F.count_if("misrouted"), F.sum("size_bytes"))
        .toDF(*dimensions, *measures)
        .cube(*dimensions)
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in measures])
        .selectExpr(*label_exprs, *measures)
    )
    # Counting distinct files inside the cube would shuffle each file eight times. There are only 36 cells, so count
    # files by the set of cells they appear in, then add each set's count once to every group containing any of them.
    cells = copy_observations(locations).select(
        "file_key",
        workflow("location_path"),
        codec("location_path"),
        location_class("location_path"),
    )
    file_counts = (
        cells.toDF("file_key", *dimensions)
        .groupBy("file_key")
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("files"))
        .select("cells", "files", F.inline("cells"))
    )
    for dimension in dimensions:
        file_counts = file_counts.withColumn(
            dimension, F.expr(f"explode(array({dimension}, 'ALL'))")
        )
    file_counts = (
        file_counts.distinct().groupBy(*dimensions).agg(F.sum("files").alias("files"))
    )
    return totals.join(file_counts, dimensions).select(
        *dimensions, "copies", "misrouted_copies", "files", "total_bytes"
    )


def track_growth(locations: DataFrame, servers: DataFrame) -> DataFrame:
    """Compute the bytes registered per site and day, with rolling seven-day and cumulative totals."""
    daily_totals = (
        current_copies(locations)
        .where("registered_at IS NOT NULL")
        .groupBy("server_id", F.expr("date(registered_at) AS registered_on"))
        .agg(F.count("*").alias("copies"), F.sum("size_bytes").alias("added_bytes"))
        .transform(attach_site, servers)
        .groupBy("site_name", "registered_on")
        .agg(F.sum("copies").alias("copies"), F.sum("added_bytes").alias("added_bytes"))
    )
    # The input has one row per site and calendar day, so window partitions stay small.
    site_window = Window.partitionBy("site_name").orderBy(F.unix_date("registered_on"))
    added_bytes = F.sum("added_bytes")
    return daily_totals.withColumns(
        {
            "week_bytes": added_bytes.over(site_window.rangeBetween(-6, 0)),
            "running_bytes": added_bytes.over(site_window),
        }
    )


def rank_largest(records: Records, servers: DataFrame, per_site: int) -> DataFrame:
    """Select the ``per_site`` largest recordings of each site, then match only those to their tasks."""
    sizes = aggregate_locations(to_location_summaries(records.locations)).where(
        "max_bytes > 0"
    )
    recordings = attach_site(
        deduplicate_recordings(records.files).join(sizes, "file_key"), servers
    )
    # Filtering directly on the rank lets each Spark task keep only its local top rows per site before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("site_name").orderBy(F.desc("max_bytes"), "file_key")
    )
    largest = recordings.withColumn("size_rank", rank).where(
        F.col("size_rank") <= per_site
    )
    matched = attach_task(
        largest, current_tasks(records.tasks), title_winners(records.tasks)
    )
    return attach_status(matched, current_jobs(records.jobs)).select(
        "site_name", "size_rank", "file_key", "file_name", "status", "max_bytes"
    )


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up recording statuses to show whether failures are systemic or confined to a site, server or day."""
    fleet = FleetTables(spark, data_dir)
    return roll_up_statuses(fleet.records, fleet.servers)


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage used by recordings in each directory."""
    return total_directories(FleetTables(spark, data_dir).locations)


def workflow_storage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage and misrouting totals by workflow, codec and location class, with subtotals labelled ``ALL``."""
    fleet = FleetTables(spark, data_dir)
    return cube_storage(fleet.locations, fleet.rules)


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily storage growth per site, for capacity planning."""
    fleet = FleetTables(spark, data_dir)
    return track_growth(fleet.locations, fleet.servers)


def largest_recordings(
    spark: SparkSession, data_dir: str, per_site: int = LARGEST_PER_SITE
) -> DataFrame:
    """Return the largest recordings of each site, with their status."""
    fleet = FleetTables(spark, data_dir)
    return rank_largest(fleet.records, fleet.servers, per_site)
