"""Shared test helpers."""

import contextlib
import io
import math
import re
import warnings
import zipfile
from collections.abc import Iterable
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reeltrace.plain_sql import plain_sql
from reeltrace.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_args, **_kwargs):
    """Raise ``SimulatedCrash``. Patch a pipeline step with this to make it fail."""
    raise SimulatedCrash


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that fails the Spark task when evaluated."""
    return df.where("raise_error(concat('made to fail ', xxhash64(*))) IS NULL")


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan of ``df`` as text."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


def sum_operator_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the plan operators whose name starts with ``operator_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def read_sheet_rows(workbook: Path) -> list[list[str]]:
    """Return the first sheet's cell text by row. Fails if any workbook part is not well-formed XML."""
    with zipfile.ZipFile(workbook) as archive:
        xml_parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    return [
        ["".join(cell.itertext()) for cell in row]
        for row in xml_parts["xl/worksheets/sheet1.xml"][0]
    ]


def uri_to_path(uri: str) -> Path:
    """Convert a file URI to a local path."""
    return Path("/", uri.removeprefix("file:").lstrip("/"))


def write_tables(
    folder: Path, tables: dict[str, list[dict]], part: str = "rows"
) -> str:
    """Add a Parquet file named ``part`` to each given table in ``folder``. Omitted columns are written as null."""
    for name, rows in tables.items():
        columns = re.findall(r"(\w+) (\S+?)(?:, |$)", SCHEMAS[name])
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = folder / f"{name}.parquet" / f".{part}"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
        temp_path.rename(temp_path.with_name(f"{part}.parquet"))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table in ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under ``folder``."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def zipped(
    entries: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in entries:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(
    data_dir: str, query_name: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Run the named plain SQL query in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({plain_sql(query_name)}) WHERE {where}"
        ).fetchall()


def collect_sorted_rows(rows: DataFrame | Iterable, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, using floats only to break ties."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()

    def sort_key(row: tuple) -> tuple:
        return repr([0.0 if isinstance(value, float) else value for value in row]), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for float rounding."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(_values_match, row, exp_row)
        ), f"got {row}, expected {exp_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.dtypes == [
            (name, _SPARK_TYPES[str(data_type)])
            for name, data_type in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual_df, expected.fetchall())
