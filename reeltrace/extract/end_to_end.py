"""End-to-end ETL: export the tables as text dumps, read the files back and build the audit report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.audit import audit_dump_files
from reeltrace.extract.lines import render_records
from reeltrace.extract.store import DUMP_KEY, FILE_KEY, unl_pieces
from reeltrace.functions.unl import dump_name, parse_dump_name
from reeltrace.jobs.reports import require_inputs
from reeltrace.sinks.files import require_written, write_text_files
from reeltrace.sources.dump_files import CHUNK_BYTES, DumpFiles
from reeltrace.sources.folders import read_listed_files
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import Versions

_AUDITED = "_AUDITED"


def audit_through_dumps(
    records: Records, output: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Export ``records`` to ``output/dumps``, read the files back and publish their audit report.

    The report reflects any data loss caused by the dump format. Row precedence is by server, dump date and line
    number. If the previous run was interrupted after completing its export, this run resumes from that export.
    """
    spark = records.files.sparkSession
    exports = Versions(spark, f"{output}/dumps")
    if all(
        exports.folder.has(f"{export.name}/{_AUDITED}") for export in exports.live()
    ):
        require_inputs(records)
        with exports.replacement() as folder:
            _export(records, folder)

    export = exports.latest()
    report = audit_dump_files(
        _read_exported_files(spark, export.uri, piece_bytes),
        output,
        file_order=tuple(DUMP_KEY),
    )
    exports.folder.create_text(f"{export.name}/{_AUDITED}")
    return report


def _export(records: Records, folder: str) -> None:
    lines = render_records(records)
    path = F.format_string(
        "%s/unl/%s.unl", dump_name(F.col("server_id"), F.col("dump_date")), "table_name"
    )
    files = materialize(lines.select(*FILE_KEY).distinct().withColumn("path", path))
    require_written(write_text_files(unl_pieces(lines, files), folder)).write.parquet(
        f"{folder}/manifest"
    )


def _read_exported_files(
    spark: SparkSession, folder: str, piece_bytes: int
) -> DumpFiles:
    """Read the files listed in the export manifest."""
    dump_info = parse_dump_name(F.substring_index("path", "/", 1))
    manifest = spark.read.parquet(f"{folder}/manifest").select(
        F.col("path").alias("file_path"),
        dump_info["client_name"].cast("long").alias("server_id"),
        dump_info["dump_date"].alias("dump_date"),
        F.concat(F.lit(f"{folder}/"), "path").alias("uri"),
        F.col("bytes").alias("length"),
    )
    return read_listed_files(manifest, *DUMP_KEY, piece_bytes=piece_bytes)


def export_and_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the main report after a round trip through dump files, to show how the text format affects it."""
    return audit_through_dumps(
        FleetTables(spark, data_dir).records,
        output or scratch_folder(spark, "end-to-end"),
    )
