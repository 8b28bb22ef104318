"""Tests for direct database snapshots, using embedded databases with synthetic data."""

import base64
import hashlib
import os
import random
import sqlite3
import uuid
import zipfile
from contextlib import closing
from datetime import date

import duckdb
import pytest
from reeltrace.extract.reconciliation import source_reconciliation
from reeltrace.sources.jdbc import connect
from reeltrace.sources.layouts import LAYOUTS
from reeltrace.sources.tables import RECORD_TABLES
from reeltrace.storage.versions import read_published
from tests.brute_force import read_sqlite_tables
from tests.support import assert_same_rows, read_rows, write_tables

DAY = date(2025, 4, 21)
IDS = ("file_id", "location_id", "job_id", "task_id")
LARGE_TABLES = ("Sparse", "Keyed", "Masked")

DERBY_CATALOG = """
    SELECT t.TABLENAME, c.COLUMNNUMBER, c.COLUMNNAME, CAST(c.COLUMNDATATYPE AS VARCHAR(128)) AS kind, 0 AS size
    FROM SYS.SYSTABLES t JOIN SYS.SYSCOLUMNS c ON c.REFERENCEID = t.TABLEID
    WHERE t.TABLETYPE = 'T'
"""


def select_outcomes(manifest_df):
    return manifest_df.selectExpr(
        "dump_name", "table_name", "outcome", "line_count", "error IS NOT NULL"
    )


def create_sqlite_database(script: str) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(script)
        return connection.serialize()


def build_unreadable_table_sql(name: str) -> str:
    ddl = f"CREATE VIRTUAL TABLE {name} USING absent_module()"
    catalog_entry = f"'table', '{name}', '{name}', 0, '{ddl}'"
    return f"PRAGMA writable_schema = ON; INSERT INTO sqlite_master VALUES ({catalog_entry});"


def build_numbered_insert_sql(table: str, select_list: str, row_count: int) -> str:
    numbers_cte = f"WITH RECURSIVE numbers(n) AS (SELECT 0 UNION ALL SELECT n + 1 FROM numbers LIMIT {row_count})"
    return f"{numbers_cte} INSERT INTO {table} SELECT {select_list} FROM numbers ORDER BY n * 7 % 10;"


def create_large_database(row_count: int) -> bytes:
    """Create tables keyed by a sparse rowid, a composite key and a shadowed rowid. Column N increases in key order."""
    return create_sqlite_database(f"""
        CREATE TABLE Sparse (N); CREATE INDEX Backwards ON Sparse (N DESC);
        CREATE TABLE Keyed (N, Kind text, PRIMARY KEY (Kind, N)) WITHOUT ROWID;
        CREATE TABLE Masked (N, RowId);
        {build_numbered_insert_sql("Sparse (rowid, N)", "n * n * n * n - 50, n", row_count)}
        {build_numbered_insert_sql("Keyed", "n, char(97 + n / 700)", row_count)}
        {build_numbered_insert_sql("Masked (oid, N, RowId)", "n, n, -n", row_count)}
        """)


def test_reconciliation_reports_discrepancies_and_unreadable_sources(
    spark, tmp_path, output
):
    script = """
        CREATE TABLE PlannedTasks (TITLE, Id, jobid);
        INSERT INTO PlannedTasks VALUES ('old', 'same', 'j'), ('a', ' SAME ', 'J '), ('a' || char(10), 'edited', NULL),
            ('a', 'new', 'j'), ('a', NULL, 'j'), ('a', ' ', 'j');
    """
    script += build_unreadable_table_sql("Jobs")
    loaded_tasks = [
        ("same", "outdated"),
        ("Same", "a"),
        ("edited", "a"),
        ("gone", "a"),
        ("", "a"),
    ]
    tables = {
        "server_databases": [
            {"server_id": 1, "db_bytes": create_sqlite_database(script)},
            {"server_id": 2},
        ],
        "planned_tasks": [
            {
                "row_seq": seq,
                "server_id": server,
                "task_id": key,
                "title": title,
                "job_id": "j",
                "duration_tc": "1:0:0",
            }
            for seq, (server, (key, title)) in enumerate(
                (server, row) for server in (1, 2, 3) for row in loaded_tasks
            )
        ],
        "capture_jobs": [{"row_seq": 1, "server_id": 1, "job_id": "j"}],
        "result_files": [{"row_seq": 1, "server_id": 1, "file_id": "f"}],
        "result_locations": [],
    }
    assert_same_rows(
        source_reconciliation(spark, write_tables(tmp_path / "data", tables), output),
        [
            (1, "PlannedTasks", "edited", "stale", ["job_id", "title"]),
            (1, "PlannedTasks", "new", "undelivered", []),
            (1, "PlannedTasks", "gone", "purged", []),
        ],
    )
    assert_same_rows(
        read_published(spark, output, "not_compared").drop("error"),
        [(1, "Jobs"), (2, None)],
    )


def test_fleet_reconciliation_matches_reference(spark, medium_data):
    def index_by_key(rows: list[dict], key: str) -> dict[str, dict]:
        normalized_ids = [
            {
                name: value and value.lower().strip()
                for name, value in row.items()
                if name in IDS
            }
            for row in rows
        ]
        return {
            ids[key]: row | ids
            for row, ids in zip(rows, normalized_ids, strict=True)
            if ids.get(key)
        }

    expected = []
    for server in read_rows(medium_data, "server_databases"):
        tables = read_sqlite_tables(server["db_bytes"])
        for table, key in (
            (table, key)
            for table, key in zip(LAYOUTS, IDS, strict=True)
            if table in tables
        ):
            column_map = {"id": key} | {
                binding.source_name.lower(): binding.name for binding in LAYOUTS[table]
            }
            source = index_by_key(
                [
                    {column_map[name]: row[name] for name in column_map if name in row}
                    for row in tables[table]
                ],
                key,
            )
            rows = sorted(
                read_rows(medium_data, RECORD_TABLES[table]),
                key=lambda row: row["row_seq"],
            )
            target = index_by_key(
                [row for row in rows if row["server_id"] == server["server_id"]], key
            )
            discrepancies = [
                (record_id, "undelivered", [])
                for record_id in source.keys() - target.keys()
            ]
            discrepancies += [
                (record_id, "purged", []) for record_id in target.keys() - source.keys()
            ]
            for record_id in source.keys() & target.keys():
                changed_columns = sorted(
                    name
                    for name, value in source[record_id].items()
                    if value != target[record_id][name]
                )
                discrepancies += [(record_id, "stale", changed_columns)] * bool(
                    changed_columns
                )
            expected += [
                (server["server_id"], table, *discrepancy)
                for discrepancy in discrepancies
            ]
    assert_same_rows(source_reconciliation(spark, medium_data), expected)
