"""Job status and copy inventory tables, upserted from each batch of dumps."""

import itertools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.ordered import find_consecutive_runs
from reeltrace.plans.copies import COPY_KEY, copy_observations, with_class_and_size
from reeltrace.plans.matching import keyed_jobs
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.merged import MergedTable
from reeltrace.storage.scratch import scratch_folder
from reeltrace.storage.versions import publish

BATCH_STARTS = (date(2025, 3, 24), date(2025, 4, 7))

_JOB_STATUS_SCHEMA = "job_key string, row_seq bigint, server_id bigint, dump_date date, job_status string"
_INVENTORY_SCHEMA = (
    "file_key string, location_path string, row_seq bigint, server_id bigint, registered_at timestamp_ntz, "
    "size_bytes double, location_class string, first_dump date, last_dump date"
)
_LATEST_VALUE_COLUMNS = ("server_id", "registered_at", "size_bytes", "location_class")


def build_batch_filters(start_dates: tuple[date, ...]) -> list[str]:
    """Build ``dump_date`` range predicates: one for rows before the first start date, then one per start date."""
    predicates = []
    for start, end in itertools.pairwise([None, *start_dates, None]):
        lower_bound = f"dump_date >= DATE '{start}'" if start else "true"
        upper_bound = f"dump_date < DATE '{end}'" if end else "true"
        predicates.append(f"{lower_bound} AND {upper_bound}")
    return predicates


def merge_job_statuses(jobs: DataFrame, output: str) -> MergedTable:
    """Upsert job rows into the table at ``output``, keeping each job's highest ``row_seq`` regardless of arrival order."""
    table = MergedTable.keeping_last(
        jobs.sparkSession, output, _JOB_STATUS_SCHEMA, ["job_key"], "row_seq", fold_at=3
    )
    table.merge(keyed_jobs(jobs))
    return table


def _merge_inventory_rows(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*COPY_KEY).agg(
        F.max("row_seq").alias("row_seq"),
        *[
            F.expr(f"max_by({name}, row_seq) AS {name}")
            for name in _LATEST_VALUE_COLUMNS
        ],
        F.min("first_dump").alias("first_dump"),
        F.max("last_dump").alias("last_dump"),
    )


def merge_copies(locations: DataFrame, output: str) -> MergedTable:
    """Upsert locations into the inventory at ``output``, keeping each copy's latest values and first/last dump dates."""
    table = MergedTable(
        locations.sparkSession,
        output,
        _INVENTORY_SCHEMA,
        _merge_inventory_rows,
        fold_at=3,
    )
    observations = with_class_and_size(copy_observations(locations))
    table.merge(
        observations.selectExpr(
            "*", "dump_date AS first_dump", "dump_date AS last_dump"
        )
    )
    return table


def build_status_history(jobs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per consecutive run of a job's status, valid until the next begins."""
    return find_consecutive_runs(
        keyed_jobs(jobs), ["job_key"], ["dump_date", "row_seq"], "job_status"
    ).selectExpr(
        "job_key",
        "int(run_no) AS version_no",
        "job_status",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "run_rows AS sightings",
    )


def job_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_starts: tuple[date, ...] = BATCH_STARTS,
) -> DataFrame:
    """Upsert each job's latest status in batches. The second-to-last batch is replayed to simulate a restart."""
    output = output or scratch_folder(spark, "job-statuses")
    jobs = FleetTables(spark, data_dir).jobs
    batch_filters = build_batch_filters(batch_starts)
    for batch_filter in batch_filters + batch_filters[-2:-1]:
        table = merge_job_statuses(jobs.where(batch_filter), output)
    return table.read()


def copy_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_starts: tuple[date, ...] = BATCH_STARTS,
) -> DataFrame:
    """Build the inventory of stored copies incrementally, with one row per file and exact path."""
    output = output or scratch_folder(spark, "copies")
    locations = FleetTables(spark, data_dir).locations
    for batch_filter in build_batch_filters(batch_starts):
        table = merge_copies(locations.where(batch_filter), output)
    return table.read()


def job_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each job's status history, rebuilt from successive dumps."""
    return publish(
        build_status_history(FleetTables(spark, data_dir).jobs),
        output or scratch_folder(spark, "job-history"),
    )
