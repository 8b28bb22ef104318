"""Match each recorded file to the task that planned it and the job that produced it.

File rows have no foreign key to either. A file name may contain the task's GUID, equal its title, or do neither.
Every table is deduplicated to one row per key before it is joined, so no join here fans out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.quantities import timecode_seconds
from reeltrace.functions.text import clean_name, embedded_guid, normalize_key
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import computed_once, first_per_key, last_per_key
from reeltrace.sources.tables import FleetTables, Records

FINISHED = "FINALIZADO"
PENDING = "PENDENTE"
UNKNOWN = "DESCONHECIDO"

# The only job status that counts as success. The comparison is case- and whitespace-sensitive.
COMPLETED = "Completed"


def keyed_files(files: DataFrame) -> DataFrame:
    """Replace ``file_id`` with the normalised ``file_key``."""
    return files.withColumn("file_key", normalize_key("file_id")).drop("file_id")


def with_name_keys(files: DataFrame) -> DataFrame:
    """Add the two task join keys derived from the file name: ``clean_name`` and ``file_guid``."""
    return files.withColumns(
        {"clean_name": clean_name("file_name"), "file_guid": embedded_guid("file_name")}
    )


def deduplicate_recordings(files: DataFrame) -> DataFrame:
    """Keep the first file row per ``file_key``, including the null key, and add ``clean_name`` and ``file_guid``."""
    return with_name_keys(first_per_key(keyed_files(files), "file_key", "row_seq"))


def keyed_tasks(tasks: DataFrame) -> DataFrame:
    """Add the normalised ``task_key``, ``title_key`` and ``job_key``, and drop the raw ids."""
    return tasks.withColumns(
        {
            "task_key": normalize_key("task_id"),
            "title_key": clean_name("title"),
            "job_key": normalize_key("job_id"),
        }
    ).drop("task_id", "job_id")


def tasks_with_nonempty_key(tasks: DataFrame, key: str) -> DataFrame:
    """Return the ``keyed_tasks`` rows whose ``key`` is neither null nor empty."""
    return computed_once(keyed_tasks(tasks), key).where(f"{key} != ''")


def current_tasks(tasks: DataFrame) -> DataFrame:
    """Return the latest row for each task with a non-empty id."""
    return last_per_key(
        tasks_with_nonempty_key(tasks, "task_key"), "task_key", "row_seq"
    )


def title_winners(tasks: DataFrame) -> DataFrame:
    """Return the latest task row for each non-empty title, even if that task's title later changed."""
    return last_per_key(
        tasks_with_nonempty_key(tasks, "title_key"), "title_key", "row_seq"
    )


def keyed_jobs(jobs: DataFrame) -> DataFrame:
    """Return job rows with a non-null id, replacing ``job_id`` with the normalised ``job_key``."""
    keyed = jobs.where("job_id IS NOT NULL").withColumn(
        "job_key", normalize_key("job_id")
    )
    return computed_once(keyed.drop("job_id"), "job_key")


def current_jobs(jobs: DataFrame) -> DataFrame:
    """Return the latest row for each job, even if its status is null."""
    return last_per_key(keyed_jobs(jobs), "job_key", "row_seq")


def task_lookup_entries(tasks: DataFrame) -> DataFrame:
    """Unpivot each task row into one lookup entry by id and one by title, dropping null and empty keys."""
    entries = keyed_tasks(tasks).selectExpr(
        "stack(2, 'id', task_key, 'title', title_key) AS (lookup_kind, lookup_key)",
        "row_seq",
        "job_key",
        "duration_tc",
    )
    return entries.where("lookup_key != ''")


def attach_task(
    recordings: DataFrame, by_id: DataFrame, by_title: DataFrame, *task_columns: str
) -> DataFrame:
    """Add ``matched_by``, ``task_seq``, ``job_key``, ``duration_seconds`` and ``task_columns`` to ``recordings``.

    A GUID match takes precedence even if that task row is otherwise empty: all columns come from a single task row.
    """
    columns = {
        "task_seq": "row_seq",
        "job_key": "job_key",
        "duration_tc": "duration_tc",
    }
    columns |= {name: name for name in task_columns}

    def add_prefix(tasks: DataFrame, key_expr: str, prefix: str) -> DataFrame:
        return tasks.selectExpr(
            key_expr,
            *[f"{source} AS {prefix}_{name}" for name, source in columns.items()],
        )

    joined = lookup(
        recordings,
        add_prefix(by_id, "task_key AS file_guid", "_id"),
        "file_guid",
        salt_nulls_by="file_key",
    )
    joined = joined.selectExpr("*", "nvl2(_id_task_seq, NULL, clean_name) AS _wanted")
    joined = lookup(
        joined,
        add_prefix(by_title, "title_key AS _wanted", "_title"),
        "_wanted",
        salt_nulls_by="file_key",
    )
    matched = joined.selectExpr(
        *recordings.columns,
        "nvl2(_id_task_seq, 'guid', nvl2(_title_task_seq, 'title', 'none')) AS matched_by",
        *[
            f"nvl2(_id_task_seq, _id_{name}, _title_{name}) AS {name}"
            for name in columns
        ],
    )
    return matched.withColumn("duration_seconds", timecode_seconds("duration_tc"))


def match_tasks(files: DataFrame, tasks: DataFrame, *task_columns: str) -> DataFrame:
    """Match every recording to its task across all servers; see ``attach_task``."""
    return attach_task(
        deduplicate_recordings(files),
        current_tasks(tasks),
        title_winners(tasks),
        *task_columns,
    )


def guid_matches(files: DataFrame, tasks: DataFrame, *task_columns: str) -> DataFrame:
    """Return only GUID-matched recordings, which are reliable enough for computing baselines and attributing faults."""
    by_id = current_tasks(tasks).selectExpr(
        "task_key AS file_guid", "job_key", "duration_tc", *task_columns
    )
    matched = lookup(
        computed_once(deduplicate_recordings(files), "file_guid"),
        by_id,
        "file_guid",
        "inner",
    )
    return matched.withColumn("duration_seconds", timecode_seconds("duration_tc"))


def attach_job(
    df: DataFrame, latest_jobs: DataFrame, salt_column: str, *job_columns: str
) -> DataFrame:
    """Left join ``latest_jobs`` on ``job_key`` to add ``job_status`` and ``job_columns``."""
    return lookup(
        df,
        latest_jobs.select("job_key", "job_status", *job_columns),
        "job_key",
        salt_nulls_by=salt_column,
    )


def recording_status(task_column: str, status_column: str = "job_status") -> Column:
    """Return ``UNKNOWN`` if ``task_column`` is null, ``FINISHED`` if the job completed, and ``PENDING`` otherwise."""
    return F.expr(
        f"nvl2({task_column}, if({status_column} = '{COMPLETED}', '{FINISHED}', '{PENDING}'), '{UNKNOWN}')"
    )


def attach_status(matches: DataFrame, latest_jobs: DataFrame) -> DataFrame:
    """Add ``job_status`` from ``latest_jobs`` and the derived ``status`` to recordings already joined to tasks."""
    return attach_job(matches, latest_jobs, "file_key").withColumn(
        "status", recording_status("task_seq")
    )


def match_recordings(records: Records, *task_columns: str) -> DataFrame:
    """Return every recording with its task, job and status."""
    return attach_status(
        match_tasks(records.files, records.tasks, *task_columns),
        current_jobs(records.jobs),
    )


def task_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the task row that each id and title resolves to, and the number of candidate rows for that key."""
    entries = task_lookup_entries(FleetTables(spark, data_dir).tasks)
    return entries.groupBy("lookup_kind", "lookup_key").agg(
        F.max("row_seq").alias("task_seq"),
        F.max_by("job_key", "row_seq").alias("job_key"),
        F.max_by("duration_tc", "row_seq").alias("duration_tc"),
        F.count("*").alias("row_count"),
    )


def recording_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recording's match method, task and job, with the resulting duration and status."""
    fleet = FleetTables(spark, data_dir)
    return attach_status(
        match_tasks(fleet.files, fleet.tasks), current_jobs(fleet.jobs)
    ).select(
        "file_key",
        "server_id",
        "file_name",
        "matched_by",
        "task_seq",
        "job_key",
        "job_status",
        "duration_seconds",
        "status",
    )
