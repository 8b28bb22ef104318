"""Read and write ordered CSV files whose text values round-trip exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.operators.rows import union_by_name
from reeltrace.sinks.files import require_written, write_text_files
from reeltrace.sinks.series import split_into_files
from reeltrace.storage.filesystem import Folder
from reeltrace.storage.scratch import materialize

# Spreadsheet row limit, excluding the header row.
SHEET_ROWS = 1_048_575

_FILE_NAME = "report-%08d.csv"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "multiLine": True,
}


def _format_csv_line(values: list[Column]) -> Column:
    escaped = [
        F.replace(F.coalesce(value, F.lit("")), F.lit('"'), F.lit('""'))
        for value in values
    ]
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"\n'))


def write_ordered_csv(
    df: DataFrame,
    row_number_col: str,
    headers: dict[str, str],
    folder: str,
    rows_per_file: int = SHEET_ROWS,
) -> None:
    """Write the string columns in ``headers`` to ``report-00000001.csv`` and so on, overwriting the previous export.

    ``df`` must be materialized, with ``row_number_col`` consecutive from 1. Files sorted by name preserve that order.
    """
    target = Folder(df.sparkSession, folder)
    series = split_into_files(df, row_number_col, rows_per_file, target, _FILE_NAME)
    sections = (
        series.files.select(
            "file_name",
            F.lit(0),
            _format_csv_line([F.lit(header) for header in headers.values()]),
        ),
        series.rows.select(
            "file_name", "file_row", _format_csv_line([F.col(name) for name in headers])
        ),
    )
    lines = union_by_name(
        section.toDF("path", "position", "text") for section in sections
    )
    require_written(write_text_files(lines, target.uri, part_pieces=None))


def read_ordered_csv(
    spark: SparkSession, folder: str, schema: str, row_number_col: str
) -> DataFrame:
    """Read the output of ``write_ordered_csv``, prepending ``row_number_col``, the 1-based position across files."""
    # Multiline CSV files are not splittable, so the row ids within each file are consecutive.
    file_glob = _FILE_NAME.replace("%08d", "[0-9]" * 8)
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(f"{folder}/{file_glob}")
    indexed = materialize(
        df.selectExpr(
            "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _id"
        )
    )
    file_stats = indexed.groupBy("_file").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    # This unpartitioned window processes only one row per file.
    offsets = file_stats.select(
        "_file",
        (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_last_id")).alias(
            "_shift"
        ),
    )
    return indexed.join(offsets, "_file").selectExpr(
        f"_id + _shift AS {row_number_col}", *df.columns
    )
