"""Tests for dump exports: stored file contents, reruns, error handling and crash recovery."""

import hashlib
import zipfile
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reeltrace.errors import MissingInputError
from reeltrace.extract import end_to_end
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.versions import Versions
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    uri_to_path,
    fetch_sql_rows,
    stop,
    write_tables,
)

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def write_small_fleet(base_dir: Path, name: str, **table_overrides: list[dict]) -> str:
    dumps = [(1, MONDAY), (1, TUESDAY), (2, MONDAY)]
    base_rows = [
        {"row_seq": seq, "server_id": server, "dump_date": day}
        for seq, (server, day) in enumerate(dumps)
    ]
    catalog_entries = [
        (server, table) for server in (1, 2) for table in ("JobResultFiles", "Jobs")
    ]
    tables = {
        "result_files": [
            row | {"file_id": "f", "file_name": name} for row in base_rows
        ],
        "result_locations": [base_rows[0] | {"file_id": "f", "location_path": "a.mxf"}],
        "capture_jobs": [],
        "capture_servers": [{"server_id": 1, "client_name": "one"}],
        "source_tables": [
            {"server_id": server, "table_name": table, "table_type": "TABLE"}
            for server, table in catalog_entries
        ],
        "source_columns": [],
    }
    return write_tables(base_dir / name, tables | table_overrides)


def read_stored_text(uri: str) -> str:
    return uri_to_path(uri).read_bytes().decode()


def test_audit_through_dumps_matches_reference_with_chunked_reads(
    spark, odd_data, output
):
    report = end_to_end.audit_through_dumps(
        FleetTables(spark, odd_data).records, output, piece_bytes=500
    )
    assert_same_rows(report, fetch_sql_rows(odd_data, "export_and_audit"))


def test_end_to_end_run_reuses_export_after_crash_but_not_after_success(
    spark, tmp_path, output, monkeypatch
):
    exports = Versions(spark, f"{output}/dumps")
    first_data_dir = write_small_fleet(tmp_path, "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(end_to_end, "audit_dump_files", stop)
        end_to_end.export_and_audit(spark, first_data_dir, output)
    completed_export = exports.latest()
    assert (
        end_to_end.export_and_audit(spark, first_data_dir, output)
        .first()
        .nome_do_arquivo
        == "first"
    )
    assert exports.latest() == completed_export
    assert (
        end_to_end.export_and_audit(spark, write_small_fleet(tmp_path, "next"), output)
        .first()
        .nome_do_arquivo
        == "next"
    )


def test_end_to_end_run_raises_without_locations(spark, tmp_path, output):
    records = FleetTables(spark, write_small_fleet(tmp_path, "name")).records.where(
        "server_id = 2"
    )
    with pytest.raises(MissingInputError):
        end_to_end.audit_through_dumps(records, output)
    assert not Path(output).exists()
