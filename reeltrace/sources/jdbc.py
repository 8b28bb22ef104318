"""JDBC lookups that Spark's JDBC source does not provide: primary keys, indexes and balanced partition bounds."""

import logging
import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Clauses that fetch one row at an offset: standard SQL first, then the common LIMIT/OFFSET form.
_OFFSET_CLAUSES = ("OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY", "LIMIT 1 OFFSET {}")

# Numbers, GUIDs, dates and simple strings, which round-trip in every database and need no escaping.
_PLAIN_VALUE = re.compile(r"[\w .:+-]+", re.ASCII)

# java.sql.Types codes for boolean and binary types, whose literal syntax differs between databases.
_TYPES_WITHOUT_LITERAL = (-7, -4, -3, -2, 16, 2004)


def connect(
    spark: SparkSession, url: str, options: dict[str, str]
) -> AbstractContextManager[JavaObject]:
    """Open a JDBC connection on the Spark driver, for metadata queries only."""
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    return closing(spark._jvm.java.sql.DriverManager.getConnection(url, properties))


def primary_key(connection: JavaObject, schema: str, table: str) -> list[str]:
    """Return the table's primary key columns in key order, or an empty list if it has no primary key."""
    with closing(
        connection.getMetaData().getPrimaryKeys(None, schema or None, table)
    ) as result:
        columns = {
            result.getInt("KEY_SEQ"): result.getString("COLUMN_NAME")
            for _ in iter(result.next, False)
        }
    return [columns[position] for position in sorted(columns)]


def indexed_columns(connection: JavaObject, schema: str, table: str) -> list[str]:
    """Return the leading column of each index on the table, unique indexes first and then by column name."""
    with closing(
        connection.getMetaData().getIndexInfo(None, schema or None, table, False, True)
    ) as result:
        entries = [
            (result.getBoolean("NON_UNIQUE"), result.getString("COLUMN_NAME"))
            for _ in iter(result.next, False)
            if result.getInt("ORDINAL_POSITION") == 1
            and result.getString("COLUMN_NAME")
        ]
    return [column for _, column in sorted(entries)]


def compute_partition_bounds(
    connection: JavaObject, source: str, column: str, num_partitions: int
) -> list[str]:
    """Return ascending SQL literals that split ``source`` on ``column`` into up to ``num_partitions`` balanced ranges.

    Each bound is found by a row offset from the previous one along the column's index, so string keys and sparse keys
    both work. If the database does not support offsets, log a warning and return no bounds.
    """
    with closing(connection.createStatement()) as statement:
        count_result = statement.executeQuery(f"SELECT COUNT({column}) FROM {source}")
        count_result.next()
        step = math.ceil(count_result.getLong(1) / num_partitions)
        for offset_clause in _OFFSET_CLAUSES:
            try:
                return list(
                    dict.fromkeys(
                        _scan_bounds(
                            statement,
                            source,
                            column,
                            offset_clause,
                            step,
                            num_partitions - 1,
                        )
                    )
                )
            except Py4JJavaError as error:
                last_error = error.java_exception
    log.warning("%s is read over one connection: %s", source, last_error)
    return []


def _scan_bounds(
    statement: JavaObject,
    source: str,
    column: str,
    offset_clause: str,
    step: int,
    count: int,
) -> Iterator[str]:
    predicate, offset = "IS NOT NULL", step
    for _ in range(count):
        query = f"SELECT {column} FROM {source} WHERE {column} {predicate} ORDER BY {column} {offset_clause.format(offset)}"
        result = statement.executeQuery(query)
        if (
            not result.next()
            or result.getMetaData().getColumnType(1) in _TYPES_WITHOUT_LITERAL
        ):
            return
        if _PLAIN_VALUE.fullmatch(value := result.getString(1)):
            literal = value if result.getMetaData().isSigned(1) else f"'{value}'"
            predicate, offset = f"> {literal}", step - 1
            yield literal
        else:
            offset += step
