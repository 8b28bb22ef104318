"""Tests for zipped dumps, checked against a reference implementation that unpacks them sequentially."""

import hashlib
import os
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltrace.dumps.archives import (
    ArchiveStore,
    archive_register,
    archive_unpack,
    unpack_current_archives,
    register_archives,
)
from reeltrace.dumps.audit import archive_audit, fleet_audit
from reeltrace.dumps.coverage import FIRST_WEEK, WEEKS, missing_dumps
from reeltrace.dumps.lines import list_rejects, parse_rows
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.folders import read_archive_folder
from reeltrace.sources.layouts import BOUND_COLUMNS
from reeltrace.sources.tables import RECORD_TABLES, FleetTables
from reeltrace.storage.scratch import materialize, scratch_folder, scratch_scope
from reeltrace.storage.versions import read_published
from tests.brute_force import classify_archives, parse_iso_date, unpacked_files
from tests.support import (
    assert_same_rows,
    uri_to_path,
    read_rows,
    fetch_sql_rows,
    write_files,
    write_tables,
    zipped,
)


def described(files):
    return [
        (
            file["file_path"],
            file["archive_id"],
            len(file["file_bytes"]),
            hashlib.sha256(file["file_bytes"]).hexdigest(),
        )
        for file in files
    ]


def find_invalid_archives(archives):
    return [
        (row["archive_id"], row["state"])
        for row in classify_archives(archives)
        if row["state"] in ("corrupt", "misnamed")
    ]


def test_archive_register_matches_reference(spark, any_data):
    columns = ("archive_id", "archive_name", "client_name", "dump_date", "state")
    expected = [
        (
            *[row[name] for name in columns],
            None if row["entries"] is None else len(row["entries"]),
        )
        for row in classify_archives(read_rows(any_data, "dump_archives"))
    ]
    assert_same_rows(archive_register(spark, any_data), expected)


def test_unpack_replaces_older_dumps_and_is_idempotent(
    spark, odd_data, tmp_path, output
):
    archives = read_rows(odd_data, "dump_archives")
    initial_dir = write_tables(tmp_path / "early", {"dump_archives": archives[:1]})
    assert_same_rows(
        archive_unpack(spark, initial_dir, output),
        described(unpacked_files(archives[:1])),
    )
    for _ in range(2):
        assert_same_rows(
            archive_unpack(spark, odd_data, output), described(unpacked_files(archives))
        )
    assert_same_rows(
        ArchiveStore(spark, output).bad_archives().select("archive_id", "fault"),
        find_invalid_archives(archives),
    )


def test_archive_audit_matches_audit_of_unpacked_files(
    spark, any_data, tmp_path, output
):
    archives = read_rows(any_data, "dump_archives")
    unpacked_dir = write_tables(
        tmp_path / "unpacked", {"dump_files": unpacked_files(archives)}
    )
    assert_same_rows(
        archive_audit(spark, any_data, output),
        fetch_sql_rows(unpacked_dir, "dump_audit"),
    )
    assert_same_rows(
        read_published(spark, f"{output}/bad_archives").select("archive_id", "fault"),
        find_invalid_archives(archives),
    )


def test_fleet_audit_matches_audit_of_unioned_sources(spark, any_data, tmp_path):
    archives = read_rows(any_data, "dump_archives")
    unpacked_dir = write_tables(
        tmp_path / "unpacked", {"dump_files": unpacked_files(archives)}
    )
    tables = {table: read_rows(any_data, table) for table in RECORD_TABLES.values()}
    loaded_rows = sorted(fetch_sql_rows(any_data, "dump_load")) + sorted(
        fetch_sql_rows(unpacked_dir, "dump_load")
    )
    for row_seq, (_, _, table, *values) in enumerate(loaded_rows, start=2**60):
        tables[RECORD_TABLES[table]].append(
            dict(zip(BOUND_COLUMNS, values, strict=True), row_seq=row_seq)
        )
    combined_dir = write_tables(tmp_path / "pooled", tables)
    assert_same_rows(
        fleet_audit(spark, any_data), fetch_sql_rows(combined_dir, "recording_audit")
    )


@pytest.mark.parametrize("piece_bytes", [1, 200])
def test_chunking_archive_entries_preserves_results(
    spark, odd_data, tmp_path, piece_bytes
):
    expected = unpacked_files(read_rows(odd_data, "dump_archives"))
    data_dir = write_tables(tmp_path, {"dump_files": expected})
    archives_df = FleetTables(spark, odd_data).table("dump_archives")
    chunks_df = materialize(
        unpack_current_archives(
            archives_df, register_archives(archives_df), piece_bytes
        )
    )
    last_chunks_df = chunks_df.where("is_last").select(
        "file_path", "archive_id", "byte_count", "sha256"
    )
    assert_same_rows(last_chunks_df, described(expected))
    files = DumpFiles.from_pieces(chunks_df)
    assert_same_rows(parse_rows(files), fetch_sql_rows(data_dir, "dump_rows"))
    assert_same_rows(list_rejects(files), fetch_sql_rows(data_dir, "dump_rejects"))


def test_most_recently_modified_valid_archive_is_current(spark, tmp_path):
    name = "São 2-2025-03-11.zip"
    files = {
        f"a/{name}": zipped([("new.unl", b"1|")]),
        f"b/{name}": zipped([("old.unl", b"2|")]),
        f"c/{name}": b"",
    }
    folder = write_files(tmp_path, files)
    os.utime(tmp_path / "b" / name, (1000, 1000))
    archives_df = read_archive_folder(spark, folder)
    register_df = register_archives(archives_df)
    assert_same_rows(
        register_df.select("state"), [("current",), ("replaced",), ("corrupt",)]
    )
    assert_same_rows(
        unpack_current_archives(archives_df, register_df).select("file_path"),
        [("São 2-2025-03-11/new.unl",)],
    )


def test_reads_hidden_archive_and_quarantines_unreadable_archive(spark, tmp_path):
    names = ["_lab-2025-03-10.zip", "gone-2025-03-10.zip"]
    archives_df = read_archive_folder(
        spark, write_files(tmp_path, dict.fromkeys(names, zipped([("a.unl", b"1|")])))
    )
    (tmp_path / names[1]).unlink()
    states_df = register_archives(archives_df).select("archive_name", "state")
    assert_same_rows(states_df, zip(names, ["current", "corrupt"], strict=True))


def test_replaced_and_misnamed_archives_are_validated_but_not_stored(
    spark, tmp_path, output
):
    names = {
        "outdated": "one-2025-03-10.zip",
        "current": "one-2025-03-10.zip",
        "misnamed": "one.zip",
    }
    archives = [
        {
            "archive_id": hour,
            "archive_name": name,
            "received_at": datetime(2025, 3, 10, hour),
        }
        | {"zip_bytes": zipped([("a.unl", content.encode())])}
        for hour, (content, name) in enumerate(names.items())
    ]
    with scratch_scope(spark):
        archive_unpack(
            spark, write_tables(tmp_path / "data", {"dump_archives": archives}), output
        )
        files = [
            *uri_to_path(scratch_folder(spark, "any")).parent.rglob("*.parquet"),
            *Path(output).rglob("*.parquet"),
        ]
        written_rows = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
    assert [row["file_bytes"] for row in written_rows if "file_bytes" in row] == [
        b"current"
    ]
    register_df = ArchiveStore(spark, output).register().select("state", "entry_count")
    assert_same_rows(register_df, [("replaced", 1), ("current", 1), ("misnamed", 1)])


def test_missing_dumps_matches_reference(spark, any_data):
    archives = [
        row
        for row in classify_archives(read_rows(any_data, "dump_archives"))
        if row["state"] == "current"
    ]
    paths = [row["file_path"] for row in read_rows(any_data, "dump_files")]
    expected = []
    for server in read_rows(any_data, "capture_servers"):
        client = server["client_name"]
        dump_dates = {
            row["dump_date"]
            for row in read_rows(any_data, "result_files")
            if row["server_id"] == server["server_id"]
        }
        dump_dates |= {
            row["dump_date"] for row in archives if row["client_name"] == client
        }
        suffixes = [
            path.removeprefix(f"{client}-")
            for path in paths
            if path.startswith(f"{client}-")
        ]
        dump_dates |= {
            parse_iso_date(suffix[:10]) for suffix in suffixes if suffix[10:11] == "/"
        } - {None}
        for monday in (FIRST_WEEK + timedelta(weeks=week) for week in range(WEEKS)):
            if not any(0 <= (dump_date - monday).days < 7 for dump_date in dump_dates):
                expected.append(
                    (
                        server["server_id"],
                        monday,
                        client,
                        max((d for d in dump_dates if d < monday), default=None),
                    )
                )
    assert_same_rows(missing_dumps(spark, any_data), expected)
