"""Detect overlapping bookings and compare planned with actual recording durations."""

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.quantities import (
    SECONDS_PER_DAY,
    clock_seconds,
    epoch_seconds,
    timecode_seconds,
)
from reeltrace.operators.intervals import overlapping_pairs
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import computed_once
from reeltrace.plans.matching import current_jobs, current_tasks
from reeltrace.sources.tables import FleetTables


def find_schedule_overlaps(tasks: DataFrame) -> DataFrame:
    """Return each pair of current tasks that overlap on the same server and channel, with the overlap duration."""
    bookings = (
        current_tasks(tasks)
        .where("channel_no IS NOT NULL AND planned_start IS NOT NULL")
        .withColumns(
            {
                "start": epoch_seconds("planned_start"),
                "seconds": timecode_seconds("duration_tc"),
            }
        )
        .transform(computed_once, "seconds")
        .where("seconds > 0")
    )
    # Decimal seconds keep microsecond precision and can represent end times that would overflow a timestamp.
    intervals = bookings.selectExpr(
        "server_id",
        "channel_no",
        "task_key AS id",
        "planned_start",
        "start",
        "start + cast(seconds AS decimal(20, 6)) AS end",
    )
    return overlapping_pairs(intervals, ["server_id", "channel_no"]).selectExpr(
        "first.id AS first_task",
        "second.id AS second_task",
        "server_id",
        "channel_no",
        "second.planned_start AS overlap_start",
        "double(least(first.end, second.end) - second.start) AS overlap_seconds",
    )


def compare_durations(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compare planned and actual seconds for each current task whose job has valid start and stop timecodes."""
    spans = current_jobs(jobs).withColumn(
        "span", clock_seconds("stop_timecode") - clock_seconds("start_timecode")
    )
    spans = computed_once(spans, "span").where("span IS NOT NULL")
    # Timecodes are times of day, so a stop before the start means that the recording crossed midnight.
    recorded = spans.selectExpr(
        "job_key",
        "job_status",
        f"round(if(span < 0, span + {SECONDS_PER_DAY}, span), 2) AS actual_seconds",
    )
    planned = current_tasks(tasks).withColumn(
        "planned_seconds", timecode_seconds("duration_tc")
    )
    return lookup(planned, recorded, "job_key", "inner").selectExpr(
        "task_key",
        "job_key",
        "job_status",
        "planned_seconds",
        "actual_seconds",
        "if(planned_seconds > 0, actual_seconds / planned_seconds, NULL) AS recorded_share",
    )


def schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return double bookings: pairs of tasks that cannot both be recorded in full."""
    return find_schedule_overlaps(FleetTables(spark, data_dir).tasks)


def duration_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each task's planned duration that its job actually recorded."""
    fleet = FleetTables(spark, data_dir)
    return compare_durations(fleet.jobs, fleet.tasks)
