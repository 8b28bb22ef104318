"""Root cause analysis for missing recordings: never recorded, never stored, or misrouted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.paths import HIGH, LOW, OTHER
from reeltrace.functions.text import clean_name, embedded_guid
from reeltrace.operators.joins import lookup, left_join_details
from reeltrace.operators.rows import computed_once
from reeltrace.plans.copies import (
    COPY_KEY,
    copy_observations,
    current_copies,
    latest_observations,
)
from reeltrace.plans.matching import (
    COMPLETED,
    FINISHED,
    attach_job,
    attach_status,
    current_jobs,
    current_tasks,
    match_recordings,
    match_tasks,
)
from reeltrace.plans.routing import evaluate_routing_rules
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize

TRACED_EVENT = "taça velmorim"
STUCK_AFTER_DAYS = 3

# The first matching branch is a task's root cause. Branches follow the pipeline order, from scheduling to storage.
_ROOT_CAUSE_SQL = f"""
    CASE
        WHEN job_seq IS NULL THEN 'no_job'
        WHEN job_status IS DISTINCT FROM '{COMPLETED}' THEN 'job_not_completed'
        WHEN recordings = 0 AND title_in_use THEN 'title_taken'
        WHEN recordings = 0 THEN 'no_file'
        WHEN copies = 0 THEN 'no_copy'
        WHEN any_misrouted THEN 'misrouted'
        WHEN NOT any_high THEN 'no_high_quality'
        ELSE 'none'
    END AS cause
"""


def trace_event(records: Records, rules: DataFrame, phrase: str) -> DataFrame:
    """Return each copy of the recordings whose file name or task title contains ``phrase``, ignoring case.

    A recording without copies still gets one row, since missing copies are what the trace is meant to reveal.
    """
    search_term = F.lower(F.lit(phrase))
    matches = match_tasks(records.files, records.tasks, "title").where(
        F.lower("file_name").contains(search_term)
        | F.lower("title").contains(search_term)
    )
    recordings = materialize(
        attach_status(matches, current_jobs(records.jobs)).select(
            "file_key", "file_name", "title", "status"
        )
    )
    observations = lookup(
        copy_observations(records.locations),
        recordings.select("file_key"),
        "file_key",
        "left_semi",
    )
    columns = ["location_class", "size_bytes", "misrouted"]
    copies = evaluate_routing_rules(latest_observations(observations), rules).select(
        *COPY_KEY, *columns
    )
    return left_join_details(recordings, copies, "file_key").select(
        *COPY_KEY, "file_name", "title", "status", *columns
    )


def explain_losses(records: Records, rules: DataFrame) -> DataFrame:
    """Return each current task with the root ``cause`` of its missing recording, or ``none`` if no cause applies."""
    per_file = (
        evaluate_routing_rules(current_copies(records.locations), rules)
        .groupBy("file_key")
        .agg(
            F.count("*").alias("copies"),
            F.bool_or("misrouted").alias("any_misrouted"),
            F.expr(f"bool_or(location_class = '{HIGH}') AS any_high"),
        )
    )
    copy_aggs = [
        F.sum("copies").alias("copies"),
        F.bool_or("any_misrouted").alias("any_misrouted"),
        F.bool_or("any_high").alias("any_high"),
    ]
    per_match = materialize(
        match_tasks(records.files, records.tasks, "task_key")
        .where("matched_by != 'none'")
        .join(per_file, "file_key", "left")
        .groupBy(
            "task_key",
            F.expr("if(matched_by = 'title', clean_name, NULL) AS title_key"),
        )
        .agg(F.count("*").alias("recordings"), *copy_aggs)
    )
    per_task = per_match.groupBy("task_key").agg(
        F.sum("recordings").alias("recordings"), *copy_aggs
    )
    titles_in_use = per_match.selectExpr("title_key", "true AS title_in_use").distinct()

    tasks = (
        current_tasks(records.tasks)
        .join(per_task, "task_key", "left")
        .fillna(0, ["recordings", "copies"])
    )
    jobs = current_jobs(records.jobs).withColumnRenamed("row_seq", "job_seq")
    tasks = lookup(
        attach_job(tasks, jobs, "task_key", "job_seq"), titles_in_use, "title_key"
    )
    return tasks.selectExpr(
        "task_key", "server_id", "title", "recordings", "copies", _ROOT_CAUSE_SQL
    )


def find_missing_copies(records: Records) -> DataFrame:
    """Return finished recordings that are missing a high-quality copy, a low-quality copy or both."""
    class_by_column = {"alta_copies": HIGH, "baixa_copies": LOW, "other_copies": OTHER}
    count_aggs = [
        F.expr(f"count_if(location_class = '{label}') AS {name}")
        for name, label in class_by_column.items()
    ]
    per_file = current_copies(records.locations).groupBy("file_key").agg(*count_aggs)
    missing = f"CASE WHEN alta_copies > 0 THEN '{LOW}' WHEN baixa_copies > 0 THEN '{HIGH}' ELSE 'both' END AS lacking"
    return (
        match_recordings(records)
        .where(f"status = '{FINISHED}' AND file_key IS NOT NULL")
        .join(per_file, "file_key", "left")
        .fillna(0, list(class_by_column))
        .where("alta_copies = 0 OR baixa_copies = 0")
        .selectExpr("file_key", "server_id", "file_name", missing, *class_by_column)
    )


def find_unrecorded_tasks(
    files: DataFrame, jobs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return current tasks that no file name on any server matches by GUID or title."""
    guids = computed_once(
        files.select(embedded_guid("file_name").alias("task_key")), "task_key"
    ).distinct()
    names = computed_once(
        files.select(clean_name("file_name").alias("title_key")), "title_key"
    ).distinct()
    unmatched = current_tasks(tasks).join(guids, "task_key", "left_anti")
    unmatched = lookup(
        unmatched, names.where("title_key != ''"), "title_key", "left_anti"
    )
    return attach_job(unmatched, current_jobs(jobs), "task_key").select(
        "task_key", "server_id", "planned_start", "title", "job_status"
    )


def find_stuck_jobs(
    files: DataFrame, jobs: DataFrame, tasks: DataFrame, min_idle_days: int
) -> DataFrame:
    """Return jobs stuck as scheduled or running, with the number of pending recordings for each.

    Idle time is measured up to the latest dump from the job's server rather than today, because job state is unknown
    once a server stops sending dumps.
    """
    latest_dumps = jobs.groupBy("server_id").agg(F.max("dump_date").alias("horizon"))
    idle_jobs = (
        lookup(
            current_jobs(jobs).where("job_status IN ('Scheduled', 'Running')"),
            latest_dumps,
            "server_id",
        )
        .selectExpr(
            "*",
            "datediff(horizon, date(coalesce(updated_at, created_at))) AS idle_days",
        )
        .where(F.col("idle_days") >= min_idle_days)
    )
    recording_counts = (
        match_tasks(files, tasks)
        .groupBy("job_key")
        .agg(F.count("*").alias("recordings"))
    )
    return idle_jobs.join(recording_counts, "job_key", "left").selectExpr(
        "job_key",
        "server_id",
        "job_status",
        "idle_days",
        "coalesce(recordings, 0) AS recordings",
    )


def event_trace(
    spark: SparkSession, data_dir: str, phrase: str = TRACED_EVENT
) -> DataFrame:
    """Trace an event reported as lost, listing its recordings and their copies and flagging misrouted copies."""
    fleet = FleetTables(spark, data_dir)
    return trace_event(fleet.records, fleet.rules, phrase)


def missing_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report finished recordings that are not stored in both high and low quality."""
    return find_missing_copies(FleetTables(spark, data_dir).records)


def unrecorded_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planned tasks with no matching file, which never appear in a file-based report."""
    fleet = FleetTables(spark, data_dir)
    return find_unrecorded_tasks(fleet.files, fleet.jobs, fleet.tasks)


def stuck_jobs(
    spark: SparkSession, data_dir: str, min_idle_days: int = STUCK_AFTER_DAYS
) -> DataFrame:
    """Report jobs that have been scheduled or running for at least ``min_idle_days`` without an update."""
    fleet = FleetTables(spark, data_dir)
    return find_stuck_jobs(fleet.files, fleet.jobs, fleet.tasks, min_idle_days)
