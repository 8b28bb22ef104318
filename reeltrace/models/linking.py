"""Record linkage model that proposes a task for recordings the report cannot match by name.

Recordings matched by GUID serve as training data, with the GUID masked. A recording's candidates are all tasks that its
server ever reported with a planned start within ``WINDOW_HOURS`` of the recording's start. They come from a join on
server and time bucket, with large buckets salted to avoid skew. Pairs are aggregated on the fly, never materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.quantities import timecode_seconds
from reeltrace.functions.text import GUID, normalize_key
from reeltrace.models.classifier import log_bin, score, train_classifier
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import spread
from reeltrace.plans.matching import current_tasks, match_tasks
from reeltrace.plans.report import (
    attach_locations,
    aggregate_locations,
    to_location_summaries,
)
from reeltrace.session import run_concurrently
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import materialize, scratch_folder

MIN_PROPOSAL_CONFIDENCE = 0.5
WINDOW_HOURS = 3

# Approximate number of recordings per salted block within one server and time bucket.
BLOCK_RECORDINGS = 1000

_FEATURES = {
    "delay": log_bin("delay_seconds"),
    "timing": "concat(sign(delay_seconds), ' ', delay_seconds <= task_seconds, ' ', server_id = task_server)",
    "name": "concat(least(size(words), 3), ' ', rint(3 * try_divide(shared_words, size(words))))",
    "title": "string(rint(3 * try_divide(shared_words, size(task_words))))",
    "container": "concat(profile_name, ' ', container)",
    "byte_rate": f"concat(profile_name, ' ', {log_bin('try_divide(max_bytes, task_seconds)', 2)})",
}


def _words(col_name: str) -> Column:
    without_guids = F.regexp_replace(col_name, GUID, " ")
    return F.array_distinct(
        F.regexp_extract_all(without_guids, F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )


def build_recording_features(
    files: DataFrame, locations: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Build features for GUID-matched and unmatched recordings. ``true_task`` holds the GUID match, if any."""
    recordings = match_tasks(files, tasks).where("matched_by != 'title'")
    return attach_locations(
        recordings, aggregate_locations(to_location_summaries(locations))
    ).select(
        F.col("row_seq").alias("recording"),
        F.col("task_seq").alias("true_task"),
        "file_key",
        "file_name",
        "server_id",
        "created_at",
        "max_bytes",
        _words("clean_name").alias("words"),
        F.regexp_extract(F.lower("file_name"), r"\.(\w{3})(?:\.riptmp)?\s*\z", 1).alias(
            "container"
        ),
    )


def build_task_features(tasks: DataFrame) -> DataFrame:
    """Build features for each current task with a planned start, one row per ``server_id`` that ever reported it."""
    task_servers = tasks.select(
        normalize_key("task_id").alias("task_key"),
        F.col("server_id").alias("reported_by"),
    )
    return (
        lookup(task_servers.distinct(), current_tasks(tasks), "task_key", "inner")
        .where("planned_start IS NOT NULL")
        .select(
            F.col("row_seq").alias("task"),
            F.col("server_id").alias("task_server"),
            F.col("reported_by").alias("server_id"),
            "task_key",
            "title",
            "planned_start",
            "profile_name",
            timecode_seconds("duration_tc").alias("task_seconds"),
            _words("title_key").alias("task_words"),
        )
    )


def candidate_pairs(
    recordings: DataFrame,
    tasks: DataFrame,
    window_hours: int = WINDOW_HOURS,
    block_recordings: int = BLOCK_RECORDINGS,
) -> DataFrame:
    """Pair each recording with every task on its server within ``window_hours`` (inclusive) and compute features."""
    window_seconds = window_hours * 3600

    def bucket_expr(timestamp_col: str) -> str:
        return f"floor(bigint({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') / {window_seconds})"

    bucket_keys = ["server_id", "bucket"]
    block_keys = ["server_id", "bucket", "block"]
    bucketed_recordings = recordings.where("created_at IS NOT NULL").selectExpr(
        "*", f"{bucket_expr('created_at')} AS bucket"
    )
    block_counts = bucketed_recordings.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / block_recordings).alias("blocks")
    )
    bucketed_recordings = lookup(
        bucketed_recordings, block_counts, bucket_keys, "inner"
    ).withColumn("block", F.pmod(F.xxhash64("recording"), "blocks"))
    task_bucket = bucket_expr("planned_start")
    bucketed_tasks = tasks.selectExpr(
        "*", f"explode(sequence({task_bucket} - 1, {task_bucket} + 1)) AS bucket"
    )
    bucketed_tasks = lookup(
        bucketed_tasks, block_counts, bucket_keys, "inner"
    ).selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    return (
        spread(bucketed_recordings, *block_keys)
        .join(spread(bucketed_tasks, *block_keys), block_keys)
        .where(f"abs(created_at - planned_start) <= INTERVAL {window_seconds} SECONDS")
        .selectExpr(
            "*",
            "bigint(created_at - planned_start) AS delay_seconds",
            "size(array_intersect(words, task_words)) AS shared_words",
        )
        .selectExpr(
            "recording",
            "task",
            "true_task",
            *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
        )
    )


def link_recordings(recordings: DataFrame, tasks: DataFrame, output: str) -> DataFrame:
    """Train on the features of ``recordings`` with a ``true_task`` and return the best candidate for each of the rest.

    ``confidence`` is the estimated probability that the candidate is correct, and ``proposed`` is true when it is at
    least ``MIN_PROPOSAL_CONFIDENCE``. A recording without a start time has no candidate.
    """
    spark = recordings.sparkSession
    recordings, tasks = run_concurrently(
        spark, [lambda: materialize(recordings), lambda: materialize(tasks)]
    )
    pairs = candidate_pairs(recordings, tasks)
    training_pairs = pairs.where("true_task IS NOT NULL").selectExpr(
        "*", "task = true_task AS is_match"
    )
    train_classifier(training_pairs, list(_FEATURES), "is_match", output)
    best_candidates = (
        score(pairs.where("true_task IS NULL"), list(_FEATURES), output, "confidence")
        .groupBy("recording")
        .agg(
            F.max("confidence").alias("confidence"),
            F.expr("max_by(task, struct(confidence, task)) AS task"),
        )
    )
    unmatched = recordings.where("true_task IS NULL").join(
        best_candidates, "recording", "left"
    )
    return lookup(
        unmatched,
        tasks.where("server_id = task_server"),
        "task",
        salt_nulls_by="recording",
    ).selectExpr(
        "file_key",
        "file_name",
        "task_key",
        "title",
        "planned_start",
        "confidence",
        f"coalesce(confidence >= {MIN_PROPOSAL_CONFIDENCE}, false) AS proposed",
    )


def learned_task_linking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely task for each unmatched recording from its time, server, name and size."""
    fleet = FleetTables(spark, data_dir)
    recordings = build_recording_features(fleet.files, fleet.locations, fleet.tasks)
    return link_recordings(
        recordings,
        build_task_features(fleet.tasks),
        output or scratch_folder(spark, "linking-model"),
    )
