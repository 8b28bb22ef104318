"""Tests for incremental ingestion of dump files and ZIP archives from a folder on disk. All dumps are synthetic."""

import os
import tracemalloc
from datetime import timedelta
from pathlib import Path

import pytest

from reeltrace.commands import audit_inbox
from reeltrace.sources.folders import folder_entries
from reeltrace.streaming import inbox
from reeltrace.streaming.inbox import Inbox
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_rows,
    fetch_sql_rows,
    stop,
    write_files,
    write_tables,
    zipped,
)


def corrupt_preserving_metadata(file: Path) -> None:
    """Corrupt a file's contents while preserving its size and modification time."""
    original_stat = file.stat()
    file.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_subsequent_polls_read_only_new_files(spark, odd_data, tmp_path, output):
    rows = [
        row
        for row in read_rows(odd_data, "dump_files")
        if row["file_bytes"] is not None
    ]
    rows = [row for row in rows if row["file_path"].endswith(".unl")]
    inbox_dir = tmp_path / "inbox"
    for batch in (rows[::2], rows[1::2], []):
        write_files(inbox_dir, {row["file_path"]: row["file_bytes"] for row in batch})
        assert Inbox(spark, str(inbox_dir), output).poll() == len(batch)
        for file in inbox_dir.rglob("*.unl"):
            corrupt_preserving_metadata(file)

    ingested = Inbox(spark, str(inbox_dir), output)
    data_dir = write_tables(tmp_path / "table", {"dump_files": rows})
    expected_offsets = [
        (row["file_path"], 1 + index % 2) for index, row in enumerate(rows)
    ]
    assert_same_rows(ingested.files().select("file_path", "offset"), expected_offsets)
    expected = fetch_sql_rows(
        data_dir, "dump_load", "file_path, line_no, table_name, file_id, job_id"
    )
    loaded_df = ingested.loose().staged.where("destination != 'quarantine'")
    assert_same_rows(
        loaded_df.select("file_path", "line_no", "destination", "file_id", "job_id"),
        expected,
    )


def test_newer_files_replace_and_shadow_older_ones_after_crash(
    spark, tmp_path, output, monkeypatch
):
    def build_locations_zip(path: str) -> bytes:
        return zipped([("unl/JobResultFileLocations.unl", f"L|0|f||{path}|".encode())])

    initial_files = {
        "d/JobResultFiles.unl": b"f|old|\ngone|old|",
        "d/plannedtasks.unl": b"t|||0:5:0||||||||new|",
    }
    inbox_dir = write_files(
        tmp_path / "inbox",
        initial_files | {"one-2025-03-10.zip": build_locations_zip("old.mxf")},
    )
    assert Inbox(spark, inbox_dir, output).poll() == 3

    updated_files = {
        "d/JobResultFiles.unl": b"f|new|",
        "d/PlannedTasks.unl": b"u|",
        "notes.txt": b"",
    }
    write_files(
        tmp_path / "inbox",
        updated_files | {"one-2025-03-10.zip": build_locations_zip("newer.mxf")},
    )
    assert Inbox(spark, inbox_dir, output).poll(settled_for=timedelta(hours=1)) == 0
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(inbox, "_loose_rows", stop)
        Inbox(spark, inbox_dir, output).poll()
    report = audit_inbox(spark, inbox_dir, output, settled_seconds=0)
    assert_same_rows(
        report, [("f", "new", "newer.mxf", None, "0 GB", "0 seg", "DESCONHECIDO")]
    )
    assert Inbox(spark, inbox_dir, output).records().locations.count() == 1


def test_flat_folder_is_listed_in_constant_memory(tmp_path):
    for index in range(10_000):
        (tmp_path / f"{index}.unl").touch()
    tracemalloc.start()
    count = sum(1 for _ in folder_entries(f"file:{tmp_path}"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 10_000 and peak_bytes < 50_000
