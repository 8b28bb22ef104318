"""Jobs that publish the main report and related audit findings."""

import logging
import time
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.errors import (
    ConfigurationError,
    MissingInputError,
    UnwritableOutputError,
)
from reeltrace.operators.ordered import with_row_number
from reeltrace.plans.losses import explain_losses
from reeltrace.plans.report import (
    HEADERS,
    REPORT_SCHEMA,
    build_audit,
    build_report,
    format_report,
)
from reeltrace.plans.routing import find_misrouted
from reeltrace.session import run_concurrently
from reeltrace.sinks.csv import SHEET_ROWS, read_ordered_csv, write_ordered_csv
from reeltrace.sinks.workbooks import WORKBOOK_ROWS, read_workbooks, write_workbooks
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.filesystem import Folder
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import Versions, publish, read_folders

log = logging.getLogger(__name__)

WORKBOOK_STEM = "planilha_organizada"
RUN_TIMES = (
    datetime(2025, 3, 24, tzinfo=UTC),
    datetime(2025, 4, 7, tzinfo=UTC),
    datetime(2025, 4, 21, tzinfo=UTC),
)


def find_missing_inputs(records: Records) -> list[str]:
    """Return the names of the required tables that are empty. Jobs and tasks are optional."""
    return [
        name
        for name, df in (("files", records.files), ("locations", records.locations))
        if df.isEmpty()
    ]


def require_inputs(records: Records) -> None:
    """Raise ``MissingInputError`` if files or locations are empty, as the report would mark everything as lost."""
    if missing := find_missing_inputs(records):
        raise MissingInputError(f"cannot audit without {' and '.join(missing)}")


def publish_report(records: Records, output: str) -> DataFrame:
    """Build and publish the report to ``output``. The previous report stays readable until the write completes."""
    require_inputs(records)
    return publish(build_report(records), output)


def build_numbered_report(records: Records) -> DataFrame:
    """Materialize the report with ``report_row``, a 1-based row number in order of first appearance."""
    require_inputs(records)
    report = materialize(format_report(build_audit(records), "row_seq"))
    return materialize(with_row_number(report, [], ["row_seq"], "report_row"))


def export_report(
    records: Records, output: str, file_rows: int = SHEET_ROWS
) -> DataFrame:
    """Write the report to ``output`` as CSV files, overwriting the previous export, and read it back."""
    write_ordered_csv(
        build_numbered_report(records), "report_row", HEADERS, output, file_rows
    )
    return read_ordered_csv(
        records.files.sparkSession, output, REPORT_SCHEMA, "report_row"
    )


def export_workbooks(
    records: Records, output: str, workbook_rows: int = WORKBOOK_ROWS
) -> DataFrame:
    """Write the report to ``output`` as workbooks, overwriting the previous export, and read it back.

    If a workbook cannot be overwritten, e.g. because someone has it open, the whole report is saved under file names
    suffixed with the run's epoch seconds instead.
    """
    start_time = int(time.time())
    write = partial(
        write_workbooks, build_numbered_report(records), "report_row", HEADERS, output
    )
    try:
        workbooks = write(WORKBOOK_STEM, workbook_rows)
    except UnwritableOutputError as error:
        log.warning("saving the report as %s_%d: %s", WORKBOOK_STEM, start_time, error)
        workbooks = write(f"{WORKBOOK_STEM}_{start_time}", workbook_rows)
    return read_workbooks(workbooks, list(HEADERS), "report_row")


def store_report_version(
    records: Records, run_time: datetime, output: str
) -> int | None:
    """Store a report version and return its ``run_id``, which is ``run_time`` in epoch seconds.

    A rerun overwrites only its own version. If files or locations are empty, write nothing and return None.
    """
    if run_time.tzinfo is None:
        raise ConfigurationError("the time of a run needs a time zone")
    if find_missing_inputs(records):
        return None
    run_id = int(run_time.timestamp())
    publish(
        build_report(records).selectExpr(f"{run_id}L AS run_id", "*"),
        f"{output}/run-{run_id}",
    )
    return run_id


def read_report_versions(spark: SparkSession, output: str) -> DataFrame:
    """Read all report versions stored at ``output``, each with its ``run_id``."""
    runs = [
        Versions(spark, f"{output}/{name}")
        for name in Folder(spark, output).glob("run-*")
    ]
    folders = [version.uri for run in runs for version in run.live()]
    return read_folders(spark, f"run_id bigint, {REPORT_SCHEMA}", folders)


def recording_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the main report: each recording's high- and low-quality locations, size, planned duration and status."""
    return publish_report(
        FleetTables(spark, data_dir).records, output or scratch_folder(spark, "report")
    )


def report_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the main report as CSV for spreadsheet users, with the agreed headers and in order of first appearance."""
    return export_report(
        FleetTables(spark, data_dir).records,
        output or scratch_folder(spark, "report-csv"),
    )


def report_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the main report as ``.xlsx`` workbooks with plain-text cells, in order of first appearance."""
    report = export_workbooks(
        FleetTables(spark, data_dir).records,
        output or scratch_folder(spark, "report-workbooks"),
    )
    return report.groupBy("workbook").agg(
        F.min("report_row").alias("first_row"), F.max("report_row").alias("last_row")
    )


def report_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: tuple[datetime, ...] = RUN_TIMES,
) -> DataFrame:
    """Backfill one report version per run time, and return all stored versions.

    The last run reads all rows, and each earlier run reads only the dumps taken before its run date. The second-to-last
    run is then repeated, as it would be for late-arriving dumps.
    """
    output = output or scratch_folder(spark, "report-versions")
    records = FleetTables(spark, data_dir).records
    run_inputs = [
        records.where(F.col("dump_date") < run_time.date())
        for run_time in run_times[:-1]
    ] + [records]
    runs = [
        partial(store_report_version, run_input, run_time, output)
        for run_input, run_time in zip(run_inputs, run_times, strict=True)
    ]
    run_concurrently(spark, runs)
    for rerun in runs[-2:-1]:
        rerun()
    return read_report_versions(spark, output)


def routing_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the copies stored outside the directories that the routing rules allow for their codec."""
    fleet = FleetTables(spark, data_dir)
    return publish(
        find_misrouted(fleet.locations, fleet.rules),
        output or scratch_folder(spark, "misrouted"),
    )


def loss_causes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one root cause per planned task, distinguishing system failures from routing errors."""
    fleet = FleetTables(spark, data_dir)
    return publish(
        explain_losses(fleet.records, fleet.rules),
        output or scratch_folder(spark, "loss-causes"),
    )
