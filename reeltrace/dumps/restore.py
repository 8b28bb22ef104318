"""Restore every dumped table with all its columns, cast to the types declared in its schema file."""

from collections import Counter
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.lines import normalize_fields, read_loose_dump_files, read_lines
from reeltrace.dumps.loading import QUARANTINE
from reeltrace.dumps.schemas import DUMPED_TABLE, declared_columns
from reeltrace.errors import ConfigurationError
from reeltrace.functions.base import bind_once
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import empty_dataframe, union_by_name
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import publish_tables_atomically

# Table schemas must be collected to the driver. They grow with server software releases, not with fleet size.
MAX_COLUMNS = 20_000

_VALUE_TYPE = """
    CASE data_type WHEN 'int' THEN 'integer' WHEN 'bigint' THEN 'integer' WHEN 'numeric' THEN 'decimal'
    WHEN 'bit' THEN 'boolean' WHEN 'datetime' THEN 'timestamp' ELSE 'text' END
"""

# SQL templates per type, where @ is the input: cast a string (null on failure), and convert a typed value to a number.
_CAST_TEMPLATES = {
    "integer": r"try_cast(regexp_substr(@, r'\A-?[0-9]+\z') AS bigint)",
    "decimal": r"""
        if(try_cast(regexp_extract(@, r'\A(-?[0-9]+)([.,][0-9]+)?\z') AS bigint) IS NULL, NULL,
           try_cast(replace(@, ',', '.') AS decimal(38, 19)))
    """,
    "boolean": "CASE @ WHEN 'True' THEN true WHEN 'False' THEN false END",
    "timestamp": r"""
        try_cast(regexp_substr(regexp_replace(@, r'\A(\d\d)/(\d\d)/(\d{4}) ', '$3-$2-$1 '),
                               r'\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z') AS timestamp_ntz)
    """,
    "text": "@",
}
_NUMERIC_VALUE_TEMPLATES = {
    "timestamp": "bigint(@ - TIMESTAMP_NTZ '1970-01-01 00:00:00')",
    "text": "NULL",
}

_COLUMN_KEY = ["file_path", "column_name"]
_PROFILE_SCHEMA = (
    "file_path string, row_count bigint, column_name string, value_type string, filled_count bigint, "
    "min_value double, max_value double"
)


class TypedColumn(NamedTuple):
    """A column of a restored table. A name declared with conflicting types gets one column per type."""

    column_name: str
    value_type: str


def restore_dumps(files: DumpFiles, output: str) -> DataFrame:
    """Publish one typed table per table name to ``output``, replacing the previous version, and profile the output.

    Each table is written to the folder given by ``table_folder``. It has ``file_path``, ``line_no`` and the columns of
    all its schema versions; duplicate names get a numeric suffix, as in ``Channel (2)``. Values that fail to cast are
    stored as null and listed in ``quarantine``, along with files without a schema, skipped files and lines with too
    many fields.

    Returns one row per file and column with row, non-null and invalid counts, and the numeric minimum and maximum.
    """
    spark = files.rows.sparkSession
    declared = materialize(
        declared_columns(files).selectExpr("*", f"{_VALUE_TYPE} AS value_type")
    )
    schemas = _collect_table_schemas(declared)
    lines = materialize(_read_cells(files, declared), "table_no")

    tables = {}
    rejects = [
        lines.where("reason IS NOT NULL").select(
            "file_path", "line_no", "reason", "raw_text"
        )
    ]
    for name, columns in schemas.items():
        table_rows = lines.where(
            (F.col("table_no") == F.hash(F.lit(name))) & (F.col("table_name") == name)
        )
        tables[table_folder(name)], invalid = _cast_rows(
            table_rows.where("reason IS NULL"), columns
        )
        rejects.append(invalid)
    schemaless_files = (
        files.paths()
        .where("endswith(file_path, '.unl')")
        .join(declared, "file_path", "left_anti")
    )
    rejects.append(
        schemaless_files.selectExpr(
            "*", "0L AS line_no", "'no_schema' AS reason", "string(NULL) AS column_name"
        )
    )
    published = publish_tables_atomically(
        spark, tables | {QUARANTINE: union_by_name(rejects)}, output
    )

    profiles = [
        _profile_table(published[table_folder(name)], columns)
        for name, columns in schemas.items()
    ]
    invalid = (
        published[QUARANTINE]
        .groupBy(*_COLUMN_KEY)
        .agg(F.count("*").alias("invalid_count"))
    )
    count_columns = ["row_count", "filled_count", "invalid_count"]
    return (
        declared.join(
            union_by_name([empty_dataframe(spark, _PROFILE_SCHEMA), *profiles]),
            [*_COLUMN_KEY, "value_type"],
            "left",
        )
        .join(invalid, _COLUMN_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *DUMPED_TABLE,
            "column_name",
            "value_type",
            *count_columns,
            "min_value",
            "max_value",
        )
    )


def table_folder(table_name: str) -> str:
    """Return the output folder name for a restored table, with special characters percent-encoded."""
    return f"table-{quote(table_name, safe=' ')}"


def dump_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore all delivered dump files as typed tables, and report the values that fail to cast."""
    return restore_dumps(
        read_loose_dump_files(spark, data_dir),
        output or scratch_folder(spark, "restored"),
    )


def _columns_by_table(declared: DataFrame) -> DataFrame:
    columns = F.sort_array(F.collect_set(F.struct(*TypedColumn._fields)))
    return declared.groupBy("table_name").agg(columns.alias("columns"))


def _collect_table_schemas(declared: DataFrame) -> dict[str, list[TypedColumn]]:
    if (
        declared.select("table_name", *TypedColumn._fields).distinct().count()
        > MAX_COLUMNS
    ):
        raise ConfigurationError(
            f"these dumps declare over {MAX_COLUMNS} different columns; restore them in groups"
        )
    return {
        name: list(map(TypedColumn._make, columns))
        for name, columns in _columns_by_table(declared).collect()
    }


def _read_cells(files: DumpFiles, declared: DataFrame) -> DataFrame:
    """Return all rejects, plus the valid lines of files that have a schema, with ``cells`` in target column order."""
    position_map = F.expr(
        "map_from_entries(collect_list(struct(struct(column_name, value_type), field_position))) AS own"
    )
    positions = lookup(
        declared.groupBy("file_path", "table_name").agg(position_map),
        _columns_by_table(declared),
        "table_name",
    )
    positions = positions.selectExpr(
        "file_path",
        "table_name",
        "transform(columns, key -> try_element_at(own, key)) places",
    )
    lines = read_lines(
        files.transform(partial(lookup, table=materialize(positions), on="file_path"))
    )
    cells = bind_once(
        normalize_fields(F.col("raw_fields")),
        lambda fields: F.transform("places", lambda i: F.get(fields, i)),
    )
    return (
        lines.where("places IS NOT NULL OR reason IS NOT NULL")
        .withColumns(
            {
                "cells": F.when(F.isnull("reason"), cells),
                "raw_text": F.expr("nvl2(reason, raw_line, NULL)"),
            }
        )
        .selectExpr(
            "file_path",
            "line_no",
            "reason",
            "raw_text",
            "cells",
            "table_name",
            "hash(table_name) AS table_no",
        )
    )


def _disambiguate_column_names(columns: list[TypedColumn]) -> list[str]:
    """Return column names that are unique ignoring case, as Parquet readers require."""
    names, name_counts = [], Counter()
    for name in ["file_path", "line_no", *(column.column_name for column in columns)]:
        while name_counts[name.lower()]:
            name_counts[name.lower()] += 1
            name = f"{name} ({name_counts[name.lower()]})"
        name_counts[name.lower()] = 1
        names.append(name)
    return names


def _cast_rows(
    df: DataFrame, columns: list[TypedColumn]
) -> tuple[DataFrame, DataFrame]:
    """Cast one table's values, returning the typed rows and a quarantine row for each failed cast."""
    cast_exprs = [
        _CAST_TEMPLATES[column.value_type].replace("@", f"cells[{i}]")
        for i, column in enumerate(columns)
    ]
    invalid_index_exprs = [
        f"if(cells[{i}] IS NOT NULL AND {expr} IS NULL, {i}, NULL)"
        for i, expr in enumerate(cast_exprs)
    ]
    invalid = df.selectExpr(
        "*", f"explode(array_compact(array({', '.join(invalid_index_exprs)}))) AS at"
    ).select(
        "file_path",
        "line_no",
        F.lit("invalid_value").alias("reason"),
        F.get("cells", "at").alias("raw_text"),
        F.get(F.lit([column.column_name for column in columns]), "at").alias(
            "column_name"
        ),
    )
    return (
        df.selectExpr("file_path", "line_no", *cast_exprs).toDF(
            *_disambiguate_column_names(columns)
        ),
        invalid,
    )


def _profile_table(table: DataFrame, columns: list[TypedColumn]) -> DataFrame:
    column_stats = []
    for i, column in enumerate(columns):
        numeric_expr = f"double({_NUMERIC_VALUE_TEMPLATES.get(column.value_type, '@').replace('@', f'c{i}')})"
        agg_exprs = [
            f"count(c{i}) AS filled_count",
            f"min({numeric_expr}) AS min_value",
            f"max({numeric_expr}) AS max_value",
        ]
        metadata = [
            F.lit(value).alias(field) for field, value in column._asdict().items()
        ]
        column_stats.append(F.struct(*metadata, *map(F.expr, agg_exprs)))
    by_file = table.toDF(
        "file_path", "line_no", *(f"c{i}" for i in range(len(columns)))
    ).groupBy("file_path")
    by_file = by_file.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    return by_file.select("file_path", "row_count", F.inline("columns"))
