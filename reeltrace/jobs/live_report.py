"""Incremental updates to the main report, without reprocessing earlier batches."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.quantities import timecode_seconds
from reeltrace.jobs.live_join import LiveJoin
from reeltrace.jobs.upserts import BATCH_STARTS, build_batch_filters
from reeltrace.operators.rows import computed_once, union_by_name
from reeltrace.plans.matching import (
    keyed_files,
    keyed_jobs,
    recording_status,
    task_lookup_entries,
    with_name_keys,
)
from reeltrace.plans.report import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    aggregate_locations,
    format_report,
    to_location_summaries,
)
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.journal import Journal
from reeltrace.storage.merged import MergedTable
from reeltrace.storage.scratch import scratch_folder
from reeltrace.storage.skipping import SortedRows

log = logging.getLogger(__name__)

# Field order sets precedence: these structs are compared field by field and the maximum is kept. Matches prefer the
# file's first row, then a GUID match over a title match, then the latest task row, then its job's latest status.
_JOB_SCHEMA = "job_seq bigint, job_status string"
_TASK_SCHEMA = "task_seq bigint, duration_tc string"
_MATCH_PRIORITY_SCHEMA = "earliness bigint, by_guid boolean"
_MATCH_SCHEMA = f"{_MATCH_PRIORITY_SCHEMA}, {_TASK_SCHEMA}, {_JOB_SCHEMA}"

_FILES_SCHEMA = f"""
    file_key string, row_seq bigint, file_name string, match struct<{_MATCH_SCHEMA}>,
    alta_seq bigint, alta_path string, baixa_seq bigint, baixa_path string, max_bytes double
"""
_REPORTED_SCHEMA = (
    f"file_key string, reported struct<{REPORT_SCHEMA}>, added_in int, changed_in int"
)
_TASK_KEY = "concat(lookup_kind, ':', lookup_key)"


class LiveReport:
    """A materialized report and the three aggregated state tables from which any of its rows can be recomputed.

    New rows can affect existing recordings: a job row can change the status, a task row the match, and a late-arriving
    file row the name. Each batch is therefore propagated through the joins, from jobs to the tasks that started them
    and on to the files that reference those tasks, and the affected report rows are recomputed. Each step is a single
    lookup on its table's sort key, so it reads only the row groups containing those keys.

    Every step is idempotent, so a batch can safely be reapplied after a restart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._applied = Journal(spark, f"{root}/applied")
        self._tasks_by_job = LiveJoin(
            spark, f"{root}/tasks_by_job", _JOB_SCHEMA, _TASK_SCHEMA
        )
        self._files_by_task = LiveJoin(
            spark,
            f"{root}/files_by_task",
            f"{_TASK_SCHEMA}, {_JOB_SCHEMA}",
            _MATCH_PRIORITY_SCHEMA,
        )
        self._files = MergedTable(
            spark,
            f"{root}/files",
            _FILES_SCHEMA,
            _merge_file_facts,
            sort_by=["file_key"],
        )
        self._report = MergedTable.keeping_last(
            spark,
            f"{root}/report",
            _REPORTED_SCHEMA,
            ["file_key"],
            "changed_in",
            sort_by=["file_key"],
        )

    def read(self) -> DataFrame:
        """Return the report with the IDs of the batches that inserted and last updated each row."""
        return self._report.read().select("reported.*", "added_in", "changed_in")

    def last_batch(self) -> int:
        """Return the ID of the last fully applied batch, or 0 if there is none."""
        return self._applied.last(0)

    def apply(self, batch: Records, batch_id: int) -> None:
        """Apply ``batch`` to the report. Batch IDs increase from 1, and batches already applied are skipped."""
        if batch_id <= self.last_batch():
            log.warning(
                "batch %d is not newer than the stored report, and is skipped", batch_id
            )
            return
        files = keyed_files(batch.files.select("file_id", "row_seq", "file_name"))
        matches = self._matches(files, self._tasks(batch))
        existing_segments = self._files.segments() + self._report.segments()
        self._refresh(
            self._files.merge(
                union_by_name([files, matches, to_location_summaries(batch.locations)])
            ),
            existing_segments,
            batch_id,
        )
        self._applied.write(self._applied.length() + 1, batch_id)

    def _tasks(self, batch: Records) -> DataFrame:
        """Update the task-job join and return tasks with a new task or job row, keyed by ID and title, with job status."""
        jobs = keyed_jobs(batch.jobs).selectExpr(
            "job_key AS key", "struct(row_seq AS job_seq, job_status) AS value"
        )
        tasks = task_lookup_entries(batch.tasks).selectExpr(
            "job_key AS key",
            f"{_TASK_KEY} AS member",
            "struct(row_seq AS task_seq, duration_tc) AS detail",
        )
        return self._tasks_by_job.update(jobs, tasks).selectExpr(
            "member AS key", "struct(detail.*, value.*) AS value"
        )

    def _matches(self, files: DataFrame, tasks: DataFrame) -> DataFrame:
        """Update the file-task join and return a ``match`` for each matched pair in which either side is new."""
        file_lookups = with_name_keys(files).selectExpr(
            "*",
            "stack(2, 'id', file_guid, 'title', clean_name) AS (lookup_kind, lookup_key)",
        )
        priority_expr = (
            "struct(~row_seq AS earliness, lookup_kind = 'id' AS by_guid) AS detail"
        )
        file_lookups = file_lookups.where("lookup_key != ''").selectExpr(
            f"{_TASK_KEY} AS key", "file_key AS member", priority_expr
        )
        matched = self._files_by_task.update(tasks, file_lookups).where(
            "value IS NOT NULL"
        )
        return matched.selectExpr(
            "member AS file_key", "struct(detail.*, value.*) AS match"
        )

    def _refresh(
        self, updated_files: DataFrame, existing_segments: SortedRows, batch_id: int
    ) -> None:
        """Recompute the report rows for ``updated_files`` and upsert those that changed."""
        previous_report_aggs = (
            "max_by(reported, changed_in) AS old",
            "min(added_in) AS added_in",
        )
        facts = union_by_name(
            [
                updated_files.selectExpr("*", "true AS is_touched"),
                existing_segments.covering(updated_files.select("file_key")),
            ]
        )
        files = _merge_file_facts(
            facts, *previous_report_aggs, "any(is_touched) AS is_touched"
        ).where("is_touched")
        # Only a match on the file's first row is valid, and that row may have arrived out of order.
        files = files.selectExpr(
            "*", "if(match.earliness = ~row_seq, match, NULL) AS task"
        )
        audited = files.where("row_seq IS NOT NULL").withColumns(
            {
                "duration_seconds": timecode_seconds("task.duration_tc"),
                "status": recording_status("task", "task.job_status"),
            }
        )
        report_rows = format_report(audited, "file_key", "old", "added_in").selectExpr(
            "file_key",
            "old",
            f"struct({', '.join(REPORT_COLUMNS)}) AS reported",
            f"coalesce(added_in, {batch_id}) AS added_in",
            f"{batch_id} AS changed_in",
        )
        self._report.merge(
            computed_once(report_rows, "reported").where("NOT reported <=> old")
        )


def _merge_file_facts(facts: DataFrame, *more: str) -> DataFrame:
    file_aggs = (
        "min(row_seq) AS row_seq",
        "min_by(file_name, row_seq) AS file_name",
        "max(match) AS match",
    )
    return aggregate_locations(facts, *file_aggs, *more)


def audit_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_starts: tuple[date, ...] = BATCH_STARTS,
) -> DataFrame:
    """Update the main report incrementally. A rerun with the same ``output`` resumes after the last completed batch."""
    report = LiveReport(spark, output or scratch_folder(spark, "live-report"))
    records = FleetTables(spark, data_dir).records
    for batch_id, batch_filter in enumerate(build_batch_filters(batch_starts), start=1):
        report.apply(records.where(batch_filter), batch_id)
    return report.read()
