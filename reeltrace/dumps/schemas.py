"""Parse the dumps' schema files (``create table`` DDL) into column metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.unl import (
    decode,
    is_blank,
    split_lines,
    without_byte_order_mark,
)
from reeltrace.operators.rows import first_per_key
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.tables import FleetTables

DUMP_NAME = "substring_index(file_path, '/', 1) AS dump_name"
DUMPED_TABLE = ["dump_name", "table_name"]

_COLUMN_LINE = r"(?s)\A  (.+) ([^ ]+),\z"
_DECLARED_LENGTH = r"\(([0-9]{1,18})\)\z"


def filter_dump_files(files: DataFrame, folder: str, extension: str) -> DataFrame:
    """Keep files whose full path matches ``DUMP/folder/TABLE.extension``, and add ``dump_name`` and ``table_name``."""
    table_name = F.regexp_extract(
        "file_path", rf"\A[^/]+/{folder}/([^/]+)\.{extension}\z", 1
    )
    return files.select("*", F.expr(DUMP_NAME), table_name.alias("table_name")).where(
        "table_name != ''"
    )


def parse_schemas(files: DumpFiles) -> DataFrame:
    """Return one row per column of each schema file, skipping files that are truncated or not valid UTF-8."""
    lines = split_lines(decode(without_byte_order_mark("file_bytes")))
    schema_files = filter_dump_files(files.whole, "tables", "txt").select(
        *DUMPED_TABLE, F.filter(lines, lambda line: ~is_blank(line)).alias("lines")
    )
    is_complete = F.expr("try_element_at(lines, -1) = ');'")
    column_lines = F.when(
        is_complete, F.filter("lines", lambda line: line.rlike(_COLUMN_LINE))
    )
    declared_type = F.regexp_extract("line", _COLUMN_LINE, 2)
    return schema_files.select(
        *DUMPED_TABLE, F.posexplode(column_lines).alias("field_position", "line")
    ).select(
        *DUMPED_TABLE,
        "field_position",
        F.regexp_extract("line", _COLUMN_LINE, 1).alias("column_name"),
        F.regexp_replace(declared_type, _DECLARED_LENGTH, "").alias("data_type"),
        F.regexp_extract(declared_type, _DECLARED_LENGTH, 1)
        .try_cast("long")
        .alias("max_length"),
    )


def declared_columns(files: DumpFiles) -> DataFrame:
    """Return the columns and ``file_path`` of each data file with a schema, keeping the first of duplicate names."""
    declared = first_per_key(
        parse_schemas(files), [*DUMPED_TABLE, "column_name"], "field_position"
    )
    return filter_dump_files(files.paths(), "unl", "unl").join(declared, DUMPED_TABLE)


def dump_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns of every table in each delivered dump."""
    return parse_schemas(
        DumpFiles.from_table(FleetTables(spark, data_dir).table("dump_files"))
    )
