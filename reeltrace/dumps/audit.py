"""Build the main report directly from server dumps.

All dumps are unioned, and row order is defined by file path, then line number. Each job publishes ``report`` and
``quarantine`` under its output folder. The quarantine table is written even if the run fails, to help diagnose why.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.archives import (
    BAD_ARCHIVES,
    unpack_current_archives,
    register_archives,
)
from reeltrace.dumps.lines import read_loose_dump_files
from reeltrace.dumps.loading import QUARANTINE, LoadedDumps, load_dumps
from reeltrace.jobs.reports import export_workbooks, publish_report
from reeltrace.operators.rows import union_by_name
from reeltrace.plans.report import CHANGED_COLUMNS, build_report
from reeltrace.session import run_concurrently
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.layouts import LAYOUTS
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import publish


def _publish_audit(records: Records, rejects: DataFrame, output: str) -> DataFrame:
    write_quarantine = partial(publish, rejects, f"{output}/{QUARANTINE}")
    write_report = partial(publish_report, records, f"{output}/report")
    return run_concurrently(rejects.sparkSession, [write_report, write_quarantine])[0]


def audit_dump_files(
    files: DumpFiles, output: str, file_order: tuple[str, ...] = ("file_path",)
) -> DataFrame:
    """Publish the report for ``files``. Job and task files are optional; file and location rows are required."""
    dumps = load_dumps(files)
    return _publish_audit(dumps.records(file_order), dumps.rejects(), output)


def open_archives(archives: DataFrame, output: str) -> DumpFiles:
    """Extract data files from the current ``archives``, and publish corrupt and misnamed ones as ``bad_archives``."""
    registry = materialize(register_archives(archives))
    write_quarantine = partial(
        publish,
        registry.where("fault IS NOT NULL").drop("state"),
        f"{output}/{BAD_ARCHIVES}",
    )
    unpack = partial(
        materialize,
        unpack_current_archives(archives, registry).where(
            "endswith(file_path, '.unl')"
        ),
    )
    return DumpFiles.from_pieces(
        run_concurrently(archives.sparkSession, [unpack, write_quarantine])[0]
    )


def audit_archives(archives: DataFrame, output: str) -> DataFrame:
    """Publish the report for the current ``archives``."""
    return audit_dump_files(open_archives(archives, output), output)


def _with_row_seq(
    df: DataFrame, source_rank: int, file: str = "file_path", line: str = "line_no"
) -> DataFrame:
    return df.withColumn(
        "row_seq",
        F.expr(f"named_struct('route', {source_rank}, 'file', {file}, 'line', {line})"),
    )


def union_records(loose: LoadedDumps, zipped: LoadedDumps) -> Records:
    """Union both sources for each of the four record tables, sequencing ``loose`` rows before ``zipped`` rows."""
    return Records.from_tables(
        {
            name: union_by_name(
                [
                    _with_row_seq(loose.table(name), 2),
                    _with_row_seq(zipped.table(name), 3),
                ]
            )
            for name in LAYOUTS
        }
    )


def load_combined_records(
    files: DumpFiles, archives: DataFrame, output: str
) -> Records:
    """Load records from loose ``files`` and ``archives``, sequenced in that order. Publish rejects under ``output``."""
    loaders = [
        partial(load_dumps, files),
        lambda: load_dumps(open_archives(archives, output)),
    ]
    loose, zipped = run_concurrently(archives.sparkSession, loaders)
    publish(
        union_by_name([loose.rejects(), zipped.rejects()]), f"{output}/{QUARANTINE}"
    )
    return union_records(loose, zipped)


def audit_all_sources(
    records: Records, files: DumpFiles, archives: DataFrame, output: str
) -> DataFrame:
    """Publish one report over table rows, loose files and archives, sequenced in that order."""
    dump_tables = load_combined_records(files, archives, output).tables()
    combined_tables = {
        name: union_by_name(
            [_with_row_seq(df, 1, file="''", line="row_seq"), dump_tables[name]]
        )
        for name, df in records.tables().items()
    }
    return publish_report(Records.from_tables(combined_tables), f"{output}/report")


def compare_bindings(files: DumpFiles) -> DataFrame:
    """Return the report rows that differ when columns are resolved by name, using the dump's DDL, versus by position.

    ``change_kind`` is ``missed`` for ids found only when reading by name, ``spurious`` for ids found only when reading
    by position, and ``changed`` otherwise.
    """
    loaders = [partial(load_dumps, files), partial(load_dumps, files, by_name=True)]
    report_by_position, report_by_name = (
        build_report(dumps.records()).selectExpr(
            "struct(id) AS key", f"struct(*) AS {side}"
        )
        for side, dumps in zip(
            ("old", "new"),
            run_concurrently(files.rows.sparkSession, loaders),
            strict=True,
        )
    )
    return (
        report_by_position.join(report_by_name, "key", "full")
        .where("NOT old <=> new")
        .selectExpr("*", "new.*")
        .selectExpr(
            "key.id",
            "nvl2(new, new, old).nome_do_arquivo AS nome_do_arquivo",
            "CASE WHEN old IS NULL THEN 'missed' WHEN new IS NULL THEN 'spurious' ELSE 'changed' END AS change_kind",
            f"nvl2(new, {CHANGED_COLUMNS}, array()) AS changed_columns",
            "old.status AS status_by_position",
            "status AS status_by_name",
        )
    )


def dump_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the main report from the loose dump files of multiple servers."""
    return audit_dump_files(
        read_loose_dump_files(spark, data_dir),
        output or scratch_folder(spark, "dump-audit"),
    )


def archive_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the main report from the zipped dumps of multiple servers, extracting them automatically."""
    archives = FleetTables(spark, data_dir).table("dump_archives")
    return audit_archives(archives, output or scratch_folder(spark, "archive-audit"))


def fleet_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the main report for the whole fleet from table rows, loose files and archives."""
    fleet = FleetTables(spark, data_dir)
    files = read_loose_dump_files(spark, data_dir)
    archives = fleet.table("dump_archives")
    return audit_all_sources(
        fleet.records, files, archives, output or scratch_folder(spark, "fleet-audit")
    )


def dump_spreadsheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export sorted audit workbooks from loose and zipped dumps, and return the rows read back from the workbooks."""
    output = output or scratch_folder(spark, "spreadsheet")
    archives = FleetTables(spark, data_dir).table("dump_archives")
    records = load_combined_records(
        read_loose_dump_files(spark, data_dir), archives, output
    )
    return export_workbooks(records, output).drop("workbook")


def misread_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that positional parsing gets wrong because a server's column positions have changed."""
    return compare_bindings(read_loose_dump_files(spark, data_dir))
