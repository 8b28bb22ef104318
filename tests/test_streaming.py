"""Tests that streams match batch results after restarting, reprocessing a micro-batch and reading remaining input."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from reeltrace import commands
from reeltrace.sources.tables import RECORD_TABLES
from reeltrace.storage.versions import read_published
from reeltrace.streaming import feeds
from reeltrace.streaming.archives import (
    open_ingest_store,
    read_ingested_rejects,
    read_ingested_table,
    stream_archive_ingest,
)
from reeltrace.streaming.job_board import JobBoard
from reeltrace.streaming.monitors import stream_routing_alerts
from tests.brute_force import classify_archives, unpacked_files
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
    zipped,
)

OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture
def interrupted(spark, odd_data, tmp_path, output):
    def run_with_restart(command, tables, **options):
        rows = {table: read_rows(odd_data, table) for table in tables}
        landing = write_tables(
            tmp_path / "landing",
            {table: rows[table][::2] for table in tables},
            part="early",
        )
        command(spark, landing, output=output, **options)
        # Delete the commit log so the micro-batch appears uncommitted, simulating a crash right after the write.
        for commit_file in Path(output, "checkpoint", "commits").iterdir():
            commit_file.unlink()
        write_tables(
            tmp_path / "landing",
            {table: rows[table][1::2] for table in tables},
            part="late",
        )
        for late_file in Path(landing).glob("*/late.parquet"):
            os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
        return command(spark, landing, output=output, **options)

    return run_with_restart


@pytest.mark.parametrize(
    ("command", "tables", "statement"),
    [
        (commands.watch_report, RECORD_TABLES.values(), "recording_audit"),
        (commands.watch_jobs, ["capture_jobs"], "job_board"),
        (commands.watch_intake, ["result_locations"], "intake_windows"),
        (commands.watch_proxies, ["result_files", "result_locations"], "late_proxies"),
    ],
)
def test_restarted_stream_matches_batch_result(
    interrupted, odd_data, command, tables, statement
):
    assert_same_rows(interrupted(command, tables), fetch_sql_rows(odd_data, statement))


def test_replay_emits_each_row_once_without_shuffle(
    spark, small_data, output, monkeypatch
):
    plans = []
    batches = []
    original_writer = feeds.parquet_writer
    monkeypatch.setattr(
        feeds,
        "parquet_writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    (jobs_df,) = feeds.replay(spark, small_data, "capture_jobs")
    stream_writer = jobs_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    feeds.run_stream(spark, stream_writer, output, None)
    assert len(batches) == feeds.read_table_stream and all(batches)
    emitted_rows = [row for batch in batches for row in batch]
    assert_same_rows(
        emitted_rows, [row.values() for row in read_rows(small_data, "capture_jobs")]
    )
    assert plans and not any("Exchange" in plan for plan in plans)


def test_stream_tolerates_missing_landing_tables(spark, tmp_path, output):
    landing = write_tables(
        tmp_path / "landing", {"result_files": [{"row_seq": 1, "file_id": "F"}]}
    )
    assert_same_rows(
        commands.watch_report(spark, landing, output).select("id", "status"),
        [("f", "DESCONHECIDO")],
    )


def test_late_arriving_record_of_on_time_proxy_retracts_finding(
    spark, tmp_path, output
):
    created_at = datetime(2025, 3, 10, 8)
    landing = write_tables(
        tmp_path / "landing",
        {"result_files": [{"file_id": "F", "created_at": created_at}]},
    )
    assert_same_rows(
        commands.watch_proxies(spark, landing, output),
        [("f", created_at, None, "missing")],
    )
    proxy = {
        "file_id": "f ",
        "location_path": "proxy",
        "registered_at": created_at + timedelta(hours=6),
    }
    write_tables(tmp_path / "landing", {"result_locations": [proxy]})
    assert commands.watch_proxies(spark, landing, output).isEmpty()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output):
    def write_job_update(row_seq: int, status: str) -> str:
        job = {"row_seq": row_seq, "server_id": 1, "job_id": "j", "job_status": status}
        return write_tables(tmp_path / "landing", {"capture_jobs": [job]}, part=status)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            commands.watch_jobs,
            spark,
            write_job_update(1, "Running"),
            output,
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_job_update(2, "Completed")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), [(1, "Completed", 1, None)])


def assert_one_alert_per_misrouted_copy(alerts_df, data_dir):
    assert_same_rows(
        alerts_df.drop("alert_seq"),
        fetch_sql_rows(
            data_dir, "routing_audit", "file_key, location_path, codec, workflow"
        ),
    )
    location_rows = fetch_sql_rows(
        data_dir, "keyed_locations", "file_key, location_path, row_seq"
    )
    assert set(
        collect_sorted_rows(alerts_df, "file_key", "location_path", "alert_seq")
    ) <= set(location_rows)


def test_replay_emits_one_alert_per_misrouted_copy(spark, small_data):
    assert_one_alert_per_misrouted_copy(
        stream_routing_alerts(spark, small_data), small_data
    )


def test_restart_does_not_duplicate_alerts(interrupted, odd_data):
    assert_one_alert_per_misrouted_copy(
        interrupted(commands.watch_routing, ["result_locations"], data_dir=odd_data),
        odd_data,
    )


def compute_expected_ingest(data_dir, work_dir):
    archives = read_rows(data_dir, "dump_archives")
    unpacked_dir = write_tables(
        work_dir / "unpacked", {"dump_files": unpacked_files(archives)}
    )
    loaded = fetch_sql_rows(
        unpacked_dir, "dump_load", "split_part(file_path, '/', 1) || '.zip', table_name"
    )
    counts = [
        (
            row["client_name"],
            row["dump_date"],
            table,
            row["archive_id"],
            loaded.count((row["archive_name"], table)),
        )
        for row in classify_archives(archives)
        if row["state"] == "current"
        for table in RECORD_TABLES
    ]
    return unpacked_dir, counts


def test_archive_replay_matches_expected_row_counts(spark, small_data, tmp_path):
    _, expected_counts = compute_expected_ingest(small_data, tmp_path)
    assert_same_rows(stream_archive_ingest(spark, small_data), expected_counts)


def test_archives_are_ingested_exactly_once_across_restart(
    spark, interrupted, odd_data, tmp_path, output
):
    unpacked_dir, expected_counts = compute_expected_ingest(odd_data, tmp_path)
    assert_same_rows(
        interrupted(commands.watch_archives, ["dump_archives"]), expected_counts
    )
    store = open_ingest_store(spark, output)
    assert_same_rows(
        read_ingested_table(store, "PlannedTasks").select(
            "file_path", "line_no", "task_id", "title"
        ),
        fetch_sql_rows(
            unpacked_dir,
            "dump_load",
            "file_path, line_no, task_id, title",
            "table_name = 'PlannedTasks'",
        ),
    )
    discovered = {
        path for (path,) in fetch_sql_rows(unpacked_dir, "dump_discovery", "file_path")
    }
    rejects = [
        row
        for row in fetch_sql_rows(
            unpacked_dir, "dump_rejects", "file_path, line_no, reason"
        )
        if row[0] in discovered
    ]
    assert_same_rows(
        read_ingested_rejects(store).select("file_path", "line_no", "reason"), rejects
    )


def test_ingested_tables_prune_date_partitions_and_drop_superseded_rows(
    spark, tmp_path, output
):
    for archive_id in range(4):
        archive = {
            "archive_id": archive_id,
            "archive_name": "one-2025-03-10.zip",
            "received_at": datetime(2025, 3, 10, archive_id),
            "zip_bytes": zipped([("unl/Jobs.unl", b"job %d|" % archive_id)]),
        }
        landing = write_tables(
            tmp_path / "landing", {"dump_archives": [archive]}, part=str(archive_id)
        )
        commands.watch_archives(spark, landing, output)
    assert_same_rows(
        read_published(spark, output, "rows").select("job_id"), [("job 3",)]
    )
    single_day_df = read_ingested_table(open_ingest_store(spark, output), "Jobs").where(
        "dump_date = DATE '2025-03-10'"
    )
    assert re.search(
        "PartitionFilters: .*dump_date.* = 2025-03-10",
        get_physical_plan(single_day_df, "formatted"),
    )


def test_job_board_updates_aggregates_on_status_changes(spark, tmp_path, output):
    def make_timestamp(hour: int | None) -> datetime | None:
        return hour and datetime(2025, 3, 9, hour, 30, 0, 123456)

    server_id = 2**62 + 1
    # Each micro-batch is (input rows, expected changes, expected board). The fifth compacts the first four.
    batches = [
        (
            [
                (1, "a", "Running", 1),
                (2, "b", "Running", 3),
                (3, "c", "Running", None),
                (4, "d", "Running", 2),
            ],
            [
                ("Running", 1, 1),
                ("Running", 2, 1),
                ("Running", 3, 1),
                ("Running", None, 1),
            ],
            [("Running", 4, 3)],
        ),
        (
            [(7, "B ", None, 4), (6, "b", "Failed", 9)],
            [("Running", 3, -1), (None, 4, 1)],
            [("Running", 3, 2), (None, 1, 4)],
        ),
        (
            [(5, "b", "Running", 8), (8, "a", "Running", 1), (9, None, "Failed", 1)],
            [],
            [("Running", 3, 2), (None, 1, 4)],
        ),
        (
            [(10, "b", "Done", 5)],
            [(None, 4, -1), ("Done", 5, 1)],
            [("Running", 3, 2), ("Done", 1, 5)],
        ),
        (
            [(11, "d", "Done", 5)],
            [("Running", 2, -1), ("Done", 5, 1)],
            [("Running", 2, 1), ("Done", 2, 5)],
        ),
        (
            [(12, "a", "Done", 1), (13, "b", "Done", 2)],
            [("Running", 1, -1), ("Done", 1, 1), ("Done", 5, -1), ("Done", 2, 1)],
            [("Running", 1, None), ("Done", 3, 5)],
        ),
    ]
    for batch_id, (rows, expected_changes, expected_board) in enumerate(batches):
        jobs = [
            {
                "row_seq": seq,
                "server_id": server_id,
                "job_id": job,
                "job_status": status,
                "updated_at": make_timestamp(hour),
            }
            for seq, job, status, hour in rows
        ]
        landing = write_tables(
            tmp_path / "landing", {"capture_jobs": jobs}, part=str(batch_id)
        )
        expected = [
            (server_id, status, count, make_timestamp(hour))
            for status, count, hour in expected_board
        ]
        assert_same_rows(commands.watch_jobs(spark, landing, output), expected)
        expected = [
            (server_id, status, make_timestamp(hour), delta)
            for status, hour, delta in expected_changes
        ]
        assert_same_rows(JobBoard(spark, output).last_changes(), expected)
    assert len(list(Path(output).glob("board/*/state/log-earlier"))) == 1
