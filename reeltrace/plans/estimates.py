"""Approximate aggregations that use fixed-size sketches to avoid shuffling a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.paths import codec
from reeltrace.functions.text import clean_name
from reeltrace.operators.rows import computed_once
from reeltrace.plans.capacity import attach_site
from reeltrace.plans.copies import keyed_locations, sized_copies
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import scratch_folder
from reeltrace.storage.versions import publish

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Names with at least this share of all rows are always reported; names below half of it never are.
FREQUENT_SHARE = 0.001

# Pre-aggregate name sketches into this many groups so that no single task has to merge every partition's sketch.
_MERGE_GROUPS = 256


def sketch_files_per_week(locations: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the location row count and a mergeable HyperLogLog sketch of distinct files per site and dump week."""
    per_server = (
        keyed_locations(locations.where("file_id IS NOT NULL"))
        .groupBy("server_id", F.trunc("dump_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("location_rows"),
            # Hash the key first: the sketch ignores empty strings, which are valid keys here.
            F.hll_sketch_agg(F.xxhash64("file_key"), HLL_LOG_REGISTERS).alias("files"),
        )
    )
    return (
        attach_site(per_server, servers)
        .groupBy("site_name", "week_start")
        .agg(
            F.sum("location_rows").alias("location_rows"),
            F.hll_union_agg("files").alias("files"),
        )
    )


def estimate_file_counts(sketches: DataFrame) -> DataFrame:
    """Roll up the weekly sketches into approximate distinct file counts at week, site and fleet grain."""
    return (
        sketches.rollup("site_name", "week_start")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'site' ELSE 'fleet' END AS grain"
            ),
            F.sum("location_rows").alias("location_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias("approx_files"),
        )
        .select("grain", "site_name", "week_start", "location_rows", "approx_files")
    )


def estimate_size_quantiles(locations: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive copy sizes per codec and quality class."""
    quantiles = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sized_copies(locations)
        .groupBy(codec("location_path").alias("codec"), "location_class")
        .agg(F.count("*").alias("copies"), quantiles.alias("quantiles"))
        .selectExpr(
            "*",
            "quantiles[0] AS p50_bytes",
            "quantiles[1] AS p90_bytes",
            "quantiles[2] AS p99_bytes",
        )
        .drop("quantiles")
    )


def estimate_frequent_names(files: DataFrame, share: float) -> DataFrame:
    """Find cleaned file names with a relative frequency of roughly ``share`` or more, in a single pass.

    A frequent-items sketch that tracks ``10 / share`` names has an error below ``share / 4``. A threshold of
    ``0.75 * share`` therefore includes every name above ``share`` and none below ``share / 2``.
    """
    max_tracked = round(10 / share)
    names = computed_once(
        files.withColumn("name", clean_name("file_name")), "name"
    ).where("name != ''")
    return (
        names.selectExpr(
            "name", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {max_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Combining zero sketches raises an error, so group by a literal: empty input then produces no group.
        .groupBy(F.lit("fleet"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_tracked})) AS (clean_name, approx_rows)",
            "total_rows",
        )
        .where(F.col("approx_rows") >= F.col("total_rows") * (0.75 * share))
    )


def approx_file_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct stored file counts, publishing the weekly sketches to ``output`` and reading them back."""
    fleet = FleetTables(spark, data_dir)
    sketches = sketch_files_per_week(fleet.locations, fleet.servers)
    return estimate_file_counts(
        publish(sketches, output or scratch_folder(spark, "file-sketches"))
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate size percentiles of stored copies."""
    return estimate_size_quantiles(FleetTables(spark, data_dir).locations)


def frequent_file_names(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Report default and recurring file names that make title matching unreliable."""
    return estimate_frequent_names(FleetTables(spark, data_dir).files, share)
