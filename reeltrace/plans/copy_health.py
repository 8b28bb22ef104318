"""Health checks for stored copies: leftover temporary files, truncated files and misclassified quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.paths import (
    HIGH,
    is_temporary,
    location_class,
    whole_word_class,
)
from reeltrace.operators.joins import lookup, null_safe_lookup
from reeltrace.operators.ordered import exact_median
from reeltrace.operators.rows import computed_once
from reeltrace.plans.copies import (
    COPY_KEY,
    copy_observations,
    latest_observations,
    sized_copies,
)
from reeltrace.plans.matching import (
    COMPLETED,
    current_jobs,
    guid_matches,
    match_recordings,
)
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize

UNDERSIZED_BELOW = 0.5


def find_leftover_temp_files(records: Records) -> DataFrame:
    """Return temporary copies, flagging those that are safe to delete.

    ``has_final_copy`` is true if the same file has a non-empty, high-quality final copy that is at least as large.
    """
    observations = copy_observations(records.locations)
    temp_copies = latest_observations(observations.where(is_temporary("location_path")))
    final_sizes = (
        latest_observations(observations.where(~is_temporary("location_path")))
        .transform(computed_once, "location_class")
        .where(f"location_class = '{HIGH}'")
        .groupBy("file_key")
        .agg(F.max("size_bytes").alias("final_bytes"))
    )
    statuses = match_recordings(records).select("file_key", "status")
    return lookup(
        temp_copies, statuses.join(final_sizes, "file_key", "full"), "file_key"
    ).selectExpr(
        *COPY_KEY,
        "server_id",
        "size_bytes",
        "status",
        "coalesce(final_bytes > 0 AND final_bytes >= size_bytes, false) AS has_final_copy",
    )


def measured_copies(
    locations: DataFrame, matches: DataFrame, *task_columns: str
) -> DataFrame:
    """Return the copies of ``matches`` with a positive size and planned duration, adding ``byte_rate``."""
    durations = computed_once(
        matches.select("file_key", "duration_seconds", *task_columns),
        "duration_seconds",
    )
    copies = lookup(
        sized_copies(locations),
        durations.where("duration_seconds > 0"),
        "file_key",
        "inner",
    )
    return copies.withColumn(
        "byte_rate", F.try_divide("size_bytes", "duration_seconds")
    )


def completed_copies(records: Records, *task_columns: str) -> DataFrame:
    """Return ``measured_copies`` for GUID-matched recordings whose job completed."""
    completed_jobs = (
        current_jobs(records.jobs)
        .where(f"job_status = '{COMPLETED}'")
        .select("job_key")
    )
    matches = lookup(
        guid_matches(records.files, records.tasks, *task_columns),
        completed_jobs,
        "job_key",
        "left_semi",
    )
    return measured_copies(records.locations, matches, *task_columns)


def find_undersized_copies(records: Records, below: float) -> DataFrame:
    """Return completed copies whose byte rate is less than ``below`` times the median for their profile and class."""
    group_keys = ["profile_name", "location_class"]
    copies = materialize(
        completed_copies(records, "profile_name").select(
            *COPY_KEY, *group_keys, "byte_rate"
        )
    )
    medians = materialize(exact_median(copies, group_keys, "byte_rate", "median_rate"))
    return null_safe_lookup(copies, medians, group_keys).where(
        F.col("byte_rate") < F.col("median_rate") * below
    )


def review_class_keywords(locations: DataFrame) -> DataFrame:
    """Return copies whose quality class changes under whole-word keyword matching."""
    classified = copy_observations(locations).select(
        *COPY_KEY,
        location_class("location_path").alias("location_class"),
        whole_word_class("location_path").alias("word_class"),
    )
    return (
        computed_once(classified, "location_class", "word_class")
        .where("word_class != location_class")
        .distinct()
    )


def leftover_temp_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temporary capture files still in storage, and whether each is a recording's only good copy."""
    return find_leftover_temp_files(FleetTables(spark, data_dir).records)


def undersized_copies(
    spark: SparkSession, data_dir: str, below: float = UNDERSIZED_BELOW
) -> DataFrame:
    """Report copies that are far too small for their planned duration and are probably truncated."""
    return find_undersized_copies(FleetTables(spark, data_dir).records, below)


def class_keyword_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report copies whose quality class depends on a substring match, such as ``low`` in ``workflow``."""
    return review_class_keywords(FleetTables(spark, data_dir).locations)
