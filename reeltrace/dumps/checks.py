"""Data quality checks for delivered dumps, and repair of malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.discovery import discover_table_files
from reeltrace.dumps.lines import (
    TOO_WIDE,
    normalize_fields,
    read_loose_dump_files,
    read_lines,
)
from reeltrace.dumps.schemas import (
    DUMP_NAME,
    DUMPED_TABLE,
    filter_dump_files,
    parse_schemas,
)
from reeltrace.functions.unl import SEPARATOR
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.layouts import FILES, FREE_TEXT_POSITIONS, JOBS, LOCATIONS, TASKS


def check_inputs(files: DumpFiles) -> DataFrame:
    """Return each dump's valid row counts per table, skipped file and rejected line counts, and a ``verdict``."""
    tables = {
        "file_rows": FILES,
        "location_rows": LOCATIONS,
        "job_rows": JOBS,
        "task_rows": TASKS,
    }
    conditions = {
        name: f"reason IS NULL AND table_name = '{table}'"
        for name, table in tables.items()
    }
    conditions |= {
        "skipped_files": "line_no = 0",
        "rejected_lines": f"reason = '{TOO_WIDE}'",
    }
    counts = (
        read_lines(discover_table_files(files))
        .groupBy(F.expr(DUMP_NAME))
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
    verdict_expr = """
        CASE
            WHEN file_rows = 0 OR location_rows = 0 THEN 'unusable'
            WHEN job_rows = 0 OR task_rows = 0 THEN 'partial'
            ELSE 'complete'
        END AS verdict
    """
    dumps = files.paths().selectExpr(DUMP_NAME).distinct()
    return (
        dumps.join(counts, "dump_name", "left").fillna(0).selectExpr("*", verdict_expr)
    )


def check_widths(files: DumpFiles) -> DataFrame:
    """Count the lines in each data file that have more or fewer delimiters than its DDL declares columns."""
    lines = read_lines(
        files.transform(lambda df: filter_dump_files(df, "unl", "unl"))
    ).where("line_no > 0")
    # Each file has few distinct field counts, so pre-aggregate the lines before joining with the schemas.
    width_counts = lines.groupBy(
        "file_path", *DUMPED_TABLE, F.expr("field_count - 1 AS separators")
    ).agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
    declared_widths = (
        parse_schemas(files)
        .groupBy(*DUMPED_TABLE)
        .agg(F.expr("int(count(*)) AS declared_columns"))
    )
    return (
        width_counts.join(declared_widths, DUMPED_TABLE, "left")
        .groupBy("file_path", *DUMPED_TABLE)
        .agg(
            F.sum("lines").alias("line_count"),
            F.max("declared_columns").alias("declared_columns"),
            F.expr("sum(lines * int(separators > declared_columns)) AS wide_lines"),
            F.expr("sum(lines * int(separators < declared_columns)) AS short_lines"),
            F.expr(
                "min_by(separators = declared_columns, first_line) AS first_line_fits"
            ),
        )
        .drop(*DUMPED_TABLE)
    )


def repair_lines(files: DumpFiles) -> DataFrame:
    """Repair lines with too many fields, assuming that the ``surplus`` delimiters belong to the free-text field."""
    cases = " ".join(
        f"WHEN '{table}' THEN {position}"
        for table, position in FREE_TEXT_POSITIONS.items()
    )
    wide_lines = (
        read_lines(discover_table_files(files))
        .where(f"reason = '{TOO_WIDE}'")
        .selectExpr(
            "*",
            "field_count - file_width AS surplus",
            f"CASE table_name {cases} END AS free_text",
        )
        .where("file_width > free_text")
    )
    repair_expr = f"""
        concat(
            slice(raw_fields, 1, free_text),
            array(array_join(slice(raw_fields, free_text + 1, surplus + 1), '{SEPARATOR}')),
            slice(raw_fields, free_text + surplus + 2, file_width)
        )
    """
    return wide_lines.select(
        "file_path",
        "line_no",
        "table_name",
        "surplus",
        normalize_fields(F.expr(repair_expr)).alias("fields"),
    )


def dump_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered dump contains the tables required by the audit."""
    return check_inputs(read_loose_dump_files(spark, data_dir))


def dump_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect extra delimiters, truncated lines, and first lines that make the reader infer the wrong column count."""
    return check_widths(read_loose_dump_files(spark, data_dir))


def dump_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows that were rejected because a name, path, error message or title contains a delimiter."""
    return repair_lines(read_loose_dump_files(spark, data_dir))
