"""The main report: each recording's copy locations, size, duration and completion status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.paths import HIGH, LOW
from reeltrace.functions.quantities import duration_label, size_label
from reeltrace.functions.text import normalize_key
from reeltrace.operators.joins import null_safe_lookup, left_join_details
from reeltrace.plans.copies import keyed_locations, with_class_and_size
from reeltrace.plans.matching import match_recordings
from reeltrace.sources.tables import FleetTables, Records

# Maps each report column to its spreadsheet header.
HEADERS = {
    "id": "ID",
    "nome_do_arquivo": "NOME DO ARQUIVO",
    "local_alta_qualidade": "LOCAL ALTA QUALIDADE",
    "local_baixa_qualidade": "LOCAL BAIXA QUALIDADE",
    "tamanho": "TAMANHO",
    "duracao": "DURAÇÃO",
    "status": "STATUS",
}
REPORT_COLUMNS = tuple(HEADERS)
REPORT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_COLUMNS)

COMPARED_SINCE = date(2025, 3, 31)

# SQL expression listing the report columns that differ from the ``old`` struct. Empty if ``old`` is null.
CHANGED_COLUMNS = "array_compact(array({}))".format(
    ", ".join(
        f"if(old IS NULL OR old.{name} <=> {name}, NULL, '{name}')"
        for name in REPORT_COLUMNS[1:]
    )
)


def to_location_summaries(locations: DataFrame) -> DataFrame:
    """Convert each location row that has a file id to a single-row summary for ``aggregate_locations``."""
    return with_class_and_size(
        keyed_locations(locations.where("file_id IS NOT NULL"))
    ).selectExpr(
        "file_key",
        f"if(location_class = '{HIGH}', row_seq, NULL) AS alta_seq",
        f"if(location_class = '{HIGH}', location_path, NULL) AS alta_path",
        f"if(location_class = '{LOW}', row_seq, NULL) AS baixa_seq",
        f"if(location_class = '{LOW}', location_path, NULL) AS baixa_path",
        "size_bytes AS max_bytes",
    )


def aggregate_locations(summaries: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Compute each file's first path per quality and its maximum size across all classes in one aggregation.

    The result can be re-aggregated with more summaries. ``extra_aggregates`` are additional SQL aggregate expressions.
    """
    aggregates = (
        "min(alta_seq) AS alta_seq",
        "min_by(alta_path, alta_seq) AS alta_path",
        "min(baixa_seq) AS baixa_seq",
        "min_by(baixa_path, baixa_seq) AS baixa_path",
        "max(max_bytes) AS max_bytes",
    )
    return summaries.groupBy("file_key").agg(
        *map(F.expr, aggregates + extra_aggregates)
    )


def attach_locations(
    recordings: DataFrame, aggregated_locations: DataFrame
) -> DataFrame:
    """Left join ``aggregated_locations`` to the recordings. Unmatched ones, including the null id, get size 0."""
    return recordings.join(aggregated_locations, "file_key", "left").fillna(
        {"max_bytes": 0.0}
    )


def build_audit(records: Records) -> DataFrame:
    """Build the unformatted report, keeping ``max_bytes`` and ``duration_seconds`` numeric for summing and sorting."""
    return attach_locations(
        match_recordings(records),
        aggregate_locations(to_location_summaries(records.locations)),
    )


def format_report(audit: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the report's seven string columns."""
    report_values = (
        F.col("file_key"),
        F.col("file_name"),
        F.col("alta_path"),
        F.col("baixa_path"),
        size_label("max_bytes"),
        duration_label("duration_seconds"),
        F.col("status"),
    )
    return audit.select(*passthrough_cols, *report_values).toDF(
        *passthrough_cols, *REPORT_COLUMNS
    )


def build_report(records: Records) -> DataFrame:
    """Build the report with one row per recording. Any of the four input tables may be empty."""
    return format_report(build_audit(records))


def known_file_keys(files: DataFrame) -> DataFrame:
    """Return the distinct ``file_key`` values in ``files``, including null."""
    return files.select(normalize_key("file_id").alias("file_key")).distinct()


def pivot_locations(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per known file with its high- and low-quality paths, maximum size and location row count."""
    aggregated_locations = aggregate_locations(
        to_location_summaries(locations), "count(*) AS location_rows"
    )
    return attach_locations(known_file_keys(files), aggregated_locations).selectExpr(
        "file_key",
        "alta_path",
        "baixa_path",
        "max_bytes",
        "coalesce(location_rows, 0) AS location_rows",
    )


def build_audit_trail(records: Records) -> DataFrame:
    """Left join each recording to its location rows. The join is null-safe, so the null id gets locations too."""
    locations = keyed_locations(records.locations).selectExpr(
        "file_key", "row_seq AS location_seq", "location_path", "file_size"
    )
    recordings = match_recordings(records).select(
        "file_key", "file_name", "status", "duration_seconds"
    )
    trail = left_join_details(
        recordings, locations, "file_key", parent_keys=known_file_keys(records.files)
    )
    return with_class_and_size(trail).select(
        "file_key",
        "location_seq",
        "file_name",
        "status",
        "duration_seconds",
        "location_path",
        "location_class",
        "size_bytes",
    )


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the rows of ``new_report`` that were added or changed since ``old_report``.

    Adds ``old`` (the previous row as a struct, null for added rows) and ``changed_columns`` (empty for added rows).
    """
    joined = null_safe_lookup(
        new_report, old_report.selectExpr("id", "struct(*) AS old"), "id"
    )
    compared = joined.selectExpr("*", f"{CHANGED_COLUMNS} AS changed_columns")
    return compared.where("old IS NULL OR size(changed_columns) > 0")


def location_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first high-quality path, first low-quality path and maximum size."""
    fleet = FleetTables(spark, data_dir)
    return pivot_locations(fleet.files, fleet.locations)


def recording_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's audit trail: the full location history of each recording."""
    return build_audit_trail(FleetTables(spark, data_dir).records)


def audit_changes(
    spark: SparkSession, data_dir: str, since: date = COMPARED_SINCE
) -> DataFrame:
    """Return the report rows added or changed by dumps taken on or after ``since``."""
    records = FleetTables(spark, data_dir).records
    old_report = build_report(records.where(F.col("dump_date") < since))
    return compare_reports(old_report, build_report(records)).selectExpr(
        "id",
        "nvl2(old, 'changed', 'added') AS change_kind",
        "changed_columns",
        "old.status AS old_status",
        "status AS new_status",
    )
