"""Streaming monitors for registered copies: misrouting, intake volume and missed proxy deadlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.paths import LOW, location_class, workflow
from reeltrace.functions.text import normalize_key
from reeltrace.operators.rows import computed_once, union_by_name
from reeltrace.plans.copies import COPY_KEY, with_class_and_size
from reeltrace.plans.routing import misrouted_observations
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.merged import MergedTable
from reeltrace.storage.scratch import scratch_folder
from reeltrace.streaming.feeds import replay, run_stream

WINDOW_HOURS = 6
PROXY_DEADLINE_HOURS = 6

# Number of salt buckets that each copy's rows are spread over for the first deduplication pass.
_ALERT_SALT_BUCKETS = 32

_WINDOW_KEY = ["server_id", "window_start", "location_class"]
_WINDOW_SCHEMA = "server_id bigint, window_start timestamp_ntz, location_class string"


def alert_on_misrouting(
    locations_df: DataFrame, rules_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append one alert to ``output/alerts`` for the first row of each misrouted copy, and return all alerts.

    The streaming state tracks the copies already alerted on, and the file sink commits each micro-batch exactly once.
    Streaming deduplication has no partial aggregation before its shuffle, so a salted pass guards against hot keys.
    """
    spark = locations_df.sparkSession
    alerts_df = (
        misrouted_observations(locations_df, rules_df)
        .selectExpr(
            *COPY_KEY,
            "codec",
            "row_seq AS alert_seq",
            f"pmod(xxhash64(row_seq), {_ALERT_SALT_BUCKETS}) AS salt",
        )
        .dropDuplicates([*COPY_KEY, "salt"])
        .dropDuplicates([*COPY_KEY])
        .select(
            *COPY_KEY, "codec", workflow("location_path").alias("workflow"), "alert_seq"
        )
    )
    run_stream(
        spark,
        alerts_df.writeStream.format("parquet").option("path", f"{output}/alerts"),
        output,
        every,
    )
    return spark.read.schema(alerts_df.schema).parquet(f"{output}/alerts")


def maintain_intake_windows(
    locations_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain distinct location counts and total bytes per server, window and class at ``output``, and return them.

    A growing file is reported repeatedly, so each location counts once, at its maximum size. Those sizes are stored
    sorted by window and used to recompute the totals of the windows that a micro-batch affects.
    """
    spark = locations_df.sparkSession
    sizes_schema = f"{_WINDOW_SCHEMA}, location_key string, size_bytes double"
    sizes_table = MergedTable(
        spark, f"{output}/locations", sizes_schema, _get_max_sizes, sort_by=_WINDOW_KEY
    )
    totals_schema = (
        f"{_WINDOW_SCHEMA}, locations bigint, total_bytes double, increment bigint"
    )
    windows_table = MergedTable.keeping_last(
        spark, f"{output}/windows", totals_schema, _WINDOW_KEY, "increment"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_sizes = sizes_table.segments()
        new_df = sizes_table.merge(batch_df)
        totals = _get_max_sizes(
            union_by_name([new_df, stored_sizes.matching(new_df.select(*_WINDOW_KEY))])
        ).groupBy(*_WINDOW_KEY)
        totals = totals.agg(
            F.count("*").alias("locations"), F.sum("size_bytes").alias("total_bytes")
        )
        windows_table.merge(totals.selectExpr("*", f"{batch_id}L AS increment"))

    sightings = with_class_and_size(
        locations_df.where("registered_at IS NOT NULL AND location_id IS NOT NULL")
    ).select(
        "server_id",
        F.window("registered_at", f"{WINDOW_HOURS} hours")["start"].alias(
            "window_start"
        ),
        "location_class",
        normalize_key("location_id").alias("location_key"),
        "size_bytes",
    )
    run_stream(spark, sightings.writeStream.foreachBatch(process_batch), output, every)
    return windows_table.read().drop("increment")


def _get_max_sizes(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_WINDOW_KEY, "location_key").agg(
        F.max("size_bytes").alias("size_bytes")
    )


def monitor_proxy_deadline(
    files_df: DataFrame,
    locations_df: DataFrame,
    output: str,
    every: str | None = None,
    hours: int = PROXY_DEADLINE_HOURS,
) -> DataFrame:
    """Track at ``output`` the files whose first low-quality copy is missing or took over ``hours``, and return them.

    The two streams are unioned into one aggregation whose state holds two timestamps per file, whereas a join would
    buffer every row. Each micro-batch upserts the files it affected, and a null verdict retracts an earlier finding.
    """
    spark = files_df.sparkSession
    schema = "file_key string, started_at timestamp_ntz, proxy_at timestamp_ntz, verdict string, increment bigint"
    findings_table = MergedTable.keeping_last(
        spark, f"{output}/findings", schema, ["file_key"], "increment"
    )
    verdict_expr = f"""
        CASE WHEN proxy_at IS NULL THEN 'missing' WHEN proxy_at - started_at > INTERVAL {hours} HOURS THEN 'late' END
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_df = batch_df.where("started_at IS NOT NULL")
        findings_table.merge(
            started_df.selectExpr(
                "*", f"{verdict_expr} AS verdict", f"{batch_id}L AS increment"
            )
        )

    classified_df = locations_df.withColumn(
        "is_proxy", location_class("location_path") == LOW
    )
    proxies_df = computed_once(classified_df, "is_proxy").where("is_proxy")
    earliest_df = (
        union_by_name(
            [
                files_df.select("file_id", "created_at"),
                proxies_df.select("file_id", "registered_at"),
            ]
        )
        .where("file_id IS NOT NULL")
        .groupBy(normalize_key("file_id").alias("file_key"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.min("registered_at").alias("proxy_at"),
        )
    )
    run_stream(
        spark,
        earliest_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        every,
    )
    return findings_table.read().where("verdict IS NOT NULL").drop("increment")


def stream_routing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all location rows and return the alerts raised: exactly one per misrouted copy."""
    (locations_df,) = replay(spark, data_dir, "result_locations")
    return alert_on_misrouting(
        locations_df,
        FleetTables(spark, data_dir).rules,
        scratch_folder(spark, "routing-alerts"),
    )


def stream_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all location rows and return the copies and bytes registered per server, six-hour window and class."""
    (locations_df,) = replay(spark, data_dir, "result_locations")
    return maintain_intake_windows(locations_df, scratch_folder(spark, "intake"))


def stream_proxy_deadline(
    spark: SparkSession, data_dir: str, hours: int = PROXY_DEADLINE_HOURS
) -> DataFrame:
    """Replay all files and locations and return the recordings that had no low-quality copy by the deadline."""
    files_df, locations_df = replay(spark, data_dir, "result_files", "result_locations")
    return monitor_proxy_deadline(
        files_df, locations_df, scratch_folder(spark, "proxy-deadline"), hours=hours
    )
