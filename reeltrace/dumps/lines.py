"""Parse raw dump files into rows of fields and rejected records.

Files have no header, so the first non-blank line sets the expected field count. Lines with more fields are rejected
and lines with fewer are padded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.unl import is_blank, null_if_missing, split_fields, split_lines
from reeltrace.sources.dump_files import SHAPE_COLUMNS, DumpFiles
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import scratch_folder
from reeltrace.storage.versions import publish

TOO_WIDE = "too_wide"
REJECT_COLUMNS = ("reason", "field_count", "file_width", "raw_line")


def read_loose_dump_files(spark: SparkSession, data_dir: str) -> DumpFiles:
    """Read the loose (unarchived) dump files in a data folder."""
    return DumpFiles.from_table(FleetTables(spark, data_dir).table("dump_files"))


def read_lines(files: DumpFiles) -> DataFrame:
    """Return one row per non-blank line of the ``.unl`` files, plus one row with ``line_no`` 0 per skipped file.

    Each row has the file's metadata columns, ``line_no``, ``raw_line``, ``raw_fields`` and ``field_count``.
    ``file_width`` is the first line's field count, and ``kept_fields`` is one less if that line ends in a null field.
    ``reason`` is the rejection reason for the line or file, and is null for valid lines.
    """
    chunks = files.transform(
        lambda df: df.where("endswith(file_path, '.unl')")
    ).pieces()
    return (
        chunks.select(
            "*", F.posexplode_outer(split_lines("text")).alias("at", "raw_line")
        )
        .where(F.isnull("raw_line") | ~is_blank("raw_line"))
        .selectExpr(
            *files.described,
            *SHAPE_COLUMNS,
            "coalesce(lines_before + at + 1, 0) AS line_no",
            "raw_line",
        )
        .withColumn("raw_fields", split_fields("raw_line"))
        .selectExpr("*", "array_size(raw_fields) AS field_count")
        .selectExpr(
            "* EXCEPT (skipped)",
            f"if(field_count > file_width, '{TOO_WIDE}', skipped) AS reason",
        )
    )


def normalize_fields(raw_fields: Column) -> Column:
    """Pad or truncate a line's fields to ``kept_fields``, and convert empty fields and null markers to null."""
    padded = F.concat(raw_fields, F.expr("array_repeat('', kept_fields - field_count)"))
    return F.transform(
        F.slice(padded, 1, F.col("kept_fields")), lambda field: null_if_missing(field)
    )


def parse_rows(files: DumpFiles) -> DataFrame:
    """Parse every valid line into a ``fields`` array, regardless of table."""
    valid_lines = read_lines(files).where("reason IS NULL")
    return valid_lines.select(
        "file_path", "line_no", normalize_fields(F.col("raw_fields")).alias("fields")
    )


def list_rejects(files: DumpFiles) -> DataFrame:
    """Return every skipped file and rejected line with its rejection reason."""
    return (
        read_lines(files)
        .where("reason IS NOT NULL")
        .select("file_path", "line_no", *REJECT_COLUMNS)
    )


def dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered ``.unl`` files into arrays of string fields. Invalid files are skipped without raising."""
    return parse_rows(read_loose_dump_files(spark, data_dir))


def dump_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish rejected files and lines to a quarantine table at ``output``, so no input is silently dropped."""
    return publish(
        list_rejects(read_loose_dump_files(spark, data_dir)),
        output or scratch_folder(spark, "quarantine"),
    )
