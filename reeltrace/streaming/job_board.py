"""A live count of jobs per server and status."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.rows import union_by_name
from reeltrace.plans.matching import keyed_jobs
from reeltrace.session import run_concurrently
from reeltrace.storage.scratch import scratch_folder
from reeltrace.storage.skipping import SortedRows, write_sorted
from reeltrace.storage.versions import Version, Versions, read_folders
from reeltrace.streaming.changelog import get_latest_row_changes, to_changelog
from reeltrace.streaming.feeds import replay, run_stream

_GROUP_KEY = ["server_id", "job_status"]
_JOB_STATE_SCHEMA = "server_id bigint, job_status string, updated_at timestamp_ntz"
_BOARD_SCHEMA = (
    "server_id bigint, job_status string, jobs bigint, last_update timestamp_ntz"
)
_SCHEMAS = {
    "jobs": f"job_key string, new struct<row_seq bigint, {_JOB_STATE_SCHEMA}>, old struct<row_seq bigint, {_JOB_STATE_SCHEMA}>",
    "log": f"{_JOB_STATE_SCHEMA}, delta bigint",
}


class JobBoard:
    """Stores the board, each job's latest row, and a changelog of job count deltas per group and update time.

    The board is updated incrementally from each micro-batch's changes. A group's changelog is reread only when its
    latest update is retracted and no later one is added. Old batches are compacted by summing their deltas as they
    accumulate, so jobs that have entered and left a status leave no entries behind.
    """

    FOLD_AT = 4

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, f"{root}/board")

    def read(self) -> DataFrame:
        """Return one row per server and status with at least one job."""
        return read_folders(
            self._spark,
            _BOARD_SCHEMA,
            [f"{v.uri}/board" for v in self._versions.live()[-1:]],
        )

    def last_changes(self) -> DataFrame:
        """Return the net changes of the latest micro-batch."""
        folders = [f"{v.uri}/state/log-new" for v in self._versions.live()[-1:]]
        return read_folders(self._spark, _SCHEMAS["log"], folders)

    def apply(self, jobs_df: DataFrame) -> None:
        """Apply a batch of job rows. All three tables are committed atomically, so this is idempotent."""
        keyed_df = keyed_jobs(
            jobs_df.select("job_id", "row_seq", *_GROUP_KEY, "updated_at")
        )
        live_versions = self._versions.live()
        to_compact = self._versions.due_for_folding(self.FOLD_AT, "state")
        with self._versions.draft(
            replaces_from=to_compact[0].number if to_compact else None
        ) as folder:
            changes_path = f"{folder}/state/jobs-new"
            write_sorted(
                get_latest_row_changes(
                    self._stored("jobs", live_versions), keyed_df, "job_key", "row_seq"
                ),
                ["job_key"],
                changes_path,
            )
            changes_df = to_changelog(
                read_folders(self._spark, _SCHEMAS["jobs"], [changes_path]), "row_seq"
            )
            writes = [
                lambda: self._adjusted(
                    changes_df, self._stored("log", live_versions)
                ).write.parquet(f"{folder}/board"),
                partial(
                    write_sorted,
                    _sum_deltas(changes_df),
                    _GROUP_KEY,
                    f"{folder}/state/log-new",
                ),
                partial(self._fold, to_compact, folder),
            ]
            run_concurrently(self._spark, writes)

    def _stored(self, table: str, versions: list[Version]) -> SortedRows:
        root = self._versions.folder
        paths = [
            path
            for version in versions
            for path in root.glob(f"{version.name}/state/{table}-*")
        ]
        return SortedRows.read(
            self._spark, _SCHEMAS[table], [f"{root.uri}/{path}" for path in paths]
        )

    def _fold(self, versions: list[Version], folder: str) -> None:
        if versions:
            latest_df = (
                self._stored("jobs", versions)
                .rows.groupBy("job_key")
                .agg(F.expr("max(new) AS new"))
            )
            write_sorted(latest_df, ["job_key"], f"{folder}/state/jobs-earlier")
            write_sorted(
                _sum_deltas(self._stored("log", versions).rows),
                _GROUP_KEY,
                f"{folder}/state/log-earlier",
            )

    def _adjusted(self, changes_df: DataFrame, stored_log: SortedRows) -> DataFrame:
        time_exprs = (
            "if(delta > 0, updated_at, NULL) AS last_update",
            "if(delta < 0, updated_at, NULL) AS lost",
        )
        agg_exprs = (
            "sum(jobs) AS jobs",
            "max(last_update) AS last_update",
            "max(lost) >= max(last_update) AS in_doubt",
        )
        combined_df = union_by_name(
            [
                self.read(),
                changes_df.selectExpr(*_GROUP_KEY, "delta AS jobs", *time_exprs),
            ]
        )
        groups_df = (
            combined_df.groupBy(*_GROUP_KEY)
            .agg(*map(F.expr, agg_exprs))
            .where("jobs > 0")
        )

        log_df = union_by_name(
            [
                stored_log.matching(groups_df.where("in_doubt").select(*_GROUP_KEY)),
                changes_df,
            ]
        )
        remaining_df = _sum_deltas(log_df).where("delta > 0").drop("delta")
        last_update_expr = (
            "if(bool_or(in_doubt), max(updated_at), max(last_update)) AS last_update"
        )
        return (
            union_by_name([groups_df, remaining_df])
            .groupBy(*_GROUP_KEY)
            .agg(F.expr("max(jobs) AS jobs"), F.expr(last_update_expr))
        )


def _sum_deltas(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*_GROUP_KEY, "updated_at")
        .agg(F.sum("delta").alias("delta"))
        .where("delta != 0")
    )


def maintain_job_board(
    jobs_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Update the board at ``output`` after each micro-batch of the stream ``jobs_df``, and return it."""
    board = JobBoard(jobs_df.sparkSession, output)
    projected_df = jobs_df.select("job_id", "row_seq", *_GROUP_KEY, "updated_at")
    run_stream(
        jobs_df.sparkSession,
        projected_df.writeStream.foreachBatch(
            lambda batch_df, _: board.apply(batch_df)
        ),
        output,
        every,
    )
    return board.read()


def stream_job_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all job rows and return job counts per server and status, counting each job once in its latest state."""
    (jobs_df,) = replay(spark, data_dir, "capture_jobs")
    return maintain_job_board(jobs_df, scratch_folder(spark, "job-board"))
