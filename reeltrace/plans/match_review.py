"""Checks for unreliable matches. The report resolves a title to its latest task, regardless of the file's server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.quantities import timecode_seconds
from reeltrace.operators.joins import lookup
from reeltrace.operators.ordered import bidirectional_asof_join
from reeltrace.operators.rows import last_per_key
from reeltrace.plans.matching import (
    attach_job,
    attach_status,
    current_jobs,
    current_tasks,
    deduplicate_recordings,
    guid_matches,
    match_tasks,
    recording_status,
    tasks_with_nonempty_key,
    title_winners,
)
from reeltrace.sources.tables import FleetTables

NEAREST_WITHIN_HOURS = 24


def recordings_without_guid_match(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return recordings whose name contains no known task GUID, so they can only match by title."""
    task_guids = (
        tasks_with_nonempty_key(tasks, "task_key")
        .selectExpr("task_key AS file_guid")
        .distinct()
    )
    return lookup(
        deduplicate_recordings(files),
        task_guids,
        "file_guid",
        "left_anti",
        salt_nulls_by="file_key",
    )


def find_ambiguous_titles(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return titles shared by multiple tasks, with their duration range and number of title-matched recordings."""
    shared_titles = (
        tasks_with_nonempty_key(tasks, "title_key")
        .withColumn("seconds", timecode_seconds("duration_tc"))
        .groupBy("title_key")
        .agg(
            F.expr("count(DISTINCT nullif(task_key, '')) AS tasks"),
            F.count_distinct("server_id").alias("servers"),
            F.max("row_seq").alias("winning_seq"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .where("tasks >= 2")
    )
    names = recordings_without_guid_match(files, tasks).selectExpr(
        "clean_name AS title_key"
    )
    recording_counts = names.groupBy("title_key").agg(F.count("*").alias("recordings"))
    return shared_titles.join(recording_counts, "title_key", "left").fillna(
        {"recordings": 0}
    )


def find_match_conflicts(
    files: DataFrame, jobs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return recordings that match one task by GUID and another by title, with the status from each match."""
    title_lookup = title_winners(tasks).selectExpr(
        "title_key AS clean_name",
        "task_key AS title_task",
        "job_key AS rival_job",
        "row_seq AS rival_seq",
    )
    latest_jobs = current_jobs(jobs)
    conflicts = lookup(guid_matches(files, tasks), title_lookup, "clean_name", "inner")
    conflicts = conflicts.where("title_task IS DISTINCT FROM file_guid")
    by_guid = attach_job(conflicts, latest_jobs, "file_key").withColumn(
        "guid_status", recording_status("file_guid")
    )
    by_title = by_guid.drop("job_key", "job_status").withColumnRenamed(
        "rival_job", "job_key"
    )
    return attach_job(by_title, latest_jobs, "file_key").select(
        "file_key",
        "file_name",
        F.col("file_guid").alias("guid_task"),
        "title_task",
        "guid_status",
        recording_status("rival_seq").alias("title_status"),
    )


def match_nearest_tasks(
    files: DataFrame, jobs: DataFrame, tasks: DataFrame, within_hours: int
) -> DataFrame:
    """For each title-matched recording, find the task with the same title and server planned nearest to its start.

    Only the preceding and following tasks can be nearest, so an as-of join handles frequently reused titles with a
    sort instead of comparing every recording with every task. Ties go to the task row loaded later.
    """
    latest_jobs = current_jobs(jobs)
    join_keys = ["server_id", "title_key"]
    recordings = attach_status(
        match_tasks(files, tasks).where("matched_by = 'title'"), latest_jobs
    ).selectExpr(
        "server_id",
        "clean_name AS title_key",
        "created_at AS moment",
        "file_key",
        "status AS report_status",
    )
    planned_tasks = (
        current_tasks(tasks)
        .where("planned_start IS NOT NULL")
        .selectExpr(
            *join_keys, "planned_start AS moment", "row_seq", "task_key", "job_key"
        )
    )
    candidates = bidirectional_asof_join(
        recordings,
        last_per_key(planned_tasks, [*join_keys, "moment"], "row_seq"),
        join_keys,
        "moment",
        "file_key",
    )

    def build_sort_key(side: str) -> str:
        gap = f"abs({side}.moment - moment)"
        return f"if({gap} <= INTERVAL {within_hours} HOURS, struct({gap}, -{side}.row_seq, {side} AS task), NULL)"

    nearest = candidates.selectExpr(
        "*",
        f"least({build_sort_key('before')}, {build_sort_key('after')}).task AS task",
    )
    return attach_job(
        nearest.select("file_key", "report_status", "task.*"), latest_jobs, "file_key"
    ).select(
        "file_key",
        "task_key",
        F.col("moment").alias("planned_start"),
        recording_status("task_key").alias("nearest_status"),
        "report_status",
    )


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles shared by multiple tasks, whose recordings all get the latest task's status and duration."""
    fleet = FleetTables(spark, data_dir)
    return find_ambiguous_titles(fleet.files, fleet.tasks)


def match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recordings whose GUID matches one task while their name matches the title of another."""
    fleet = FleetTables(spark, data_dir)
    return find_match_conflicts(fleet.files, fleet.jobs, fleet.tasks)


def nearest_task_matches(
    spark: SparkSession, data_dir: str, within_hours: int = NEAREST_WITHIN_HOURS
) -> DataFrame:
    """Cross-check title matches against the task planned nearest in time."""
    fleet = FleetTables(spark, data_dir)
    return match_nearest_tasks(fleet.files, fleet.jobs, fleet.tasks, within_hours)
