"""Tests for the publishing and incremental jobs: idempotency, crash recovery and missing input."""

import csv
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from reeltrace.errors import MissingInputError
from reeltrace.jobs.changelog import dump_changelog, get_records_as_of
from reeltrace.jobs.live_report import LiveReport
from reeltrace.jobs.reports import (
    export_report,
    export_workbooks,
    read_report_versions,
    recording_audit,
    store_report_version,
)
from reeltrace.jobs.upserts import (
    BATCH_STARTS,
    build_batch_filters,
    merge_copies,
    merge_job_statuses,
)
from reeltrace.plans.report import HEADERS
from reeltrace.sources.tables import RECORD_TABLES, FleetTables
from reeltrace.storage import skipping
from reeltrace.storage.merged import MergedTable
from reeltrace.storage.skipping import SortedRows
from reeltrace.storage.versions import read_published
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    sum_operator_metric,
    read_rows,
    read_sheet_rows,
    fetch_sql_rows,
    stop,
    write_tables,
)

ONE_FILE = [{"row_seq": 5, "file_id": "F", "file_name": "Jornal.mxf"}]
ONE_LOCATION = [{"row_seq": 5, "file_id": "f", "location_path": "a.mxf"}]


def test_audit_raises_and_writes_nothing_without_locations(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, {"result_files": ONE_FILE, "result_locations": []}
    )
    with pytest.raises(MissingInputError, match="locations"):
        recording_audit(spark, data_dir, output)
    assert not Path(output).exists()


def test_audit_succeeds_without_jobs_and_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"result_files": ONE_FILE, "result_locations": ONE_LOCATION}
    )
    assert_same_rows(
        recording_audit(spark, data_dir),
        [("f", "Jornal.mxf", "a.mxf", None, "0 GB", "0 seg", "DESCONHECIDO")],
    )


def test_csv_export_replaces_previous_export_with_sorted_rows(
    spark, small_data, odd_data, output, many_partitions
):
    export_report(FleetTables(spark, small_data).records, output, file_rows=10)
    Path(output, "notes.txt").write_text("keep")
    expected = sorted(fetch_sql_rows(odd_data, "report_export"))
    assert_same_rows(
        export_report(FleetTables(spark, odd_data).records, output, file_rows=40),
        expected,
    )

    actual = []
    for file in sorted(Path(output).rglob("*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream)
        assert header == list(HEADERS.values())
        assert len(rows) <= 40
        actual += rows
    assert actual == [[value or "" for value in row[1:]] for row in expected]
    assert Path(output, "notes.txt").read_text() == "keep"


def test_xlsx_export_replaces_previous_export_with_sorted_rows(
    spark, small_data, odd_data, output, many_partitions
):
    export_workbooks(FleetTables(spark, small_data).records, output, workbook_rows=10)
    expected = sorted(fetch_sql_rows(odd_data, "report_export"))
    exported_df = export_workbooks(
        FleetTables(spark, odd_data).records, output, workbook_rows=40
    )
    assert_same_rows(exported_df.drop("workbook"), expected)
    actual = []
    for workbook in sorted(Path(output).iterdir()):
        header, *rows = read_sheet_rows(workbook)
        assert header == list(HEADERS.values())
        assert len(rows) <= 40
        actual += rows
    assert actual == [[value or "" for value in row[1:]] for row in expected]


def test_xlsx_export_round_trips_markup_and_control_characters(spark, tmp_path, output):
    name = "=<a> &amp; _x0041_ _x0042\x01\x00\r\n\uffff"
    tables = {
        "result_files": [ONE_FILE[0] | {"file_name": name}],
        "result_locations": ONE_LOCATION,
    }
    records = FleetTables(spark, write_tables(tmp_path, tables)).records
    assert export_workbooks(records, output).first().nome_do_arquivo == name
    (workbook,) = Path(output).iterdir()
    assert (
        read_sheet_rows(workbook)[1][1]
        == "=<a> &amp; _x005F_x0041_ _x005F_x0042_x0001__x0000_\r\n_xFFFF_"
    )


def test_rerun_overwrites_only_its_own_report_version(spark, tmp_path, output):
    def store_version(
        epoch_seconds: int, name: str, locations: list[dict]
    ) -> int | None:
        tables = {
            "result_files": [ONE_FILE[0] | {"file_name": name}],
            "result_locations": locations,
        }
        records = FleetTables(spark, write_tables(tmp_path / name, tables)).records
        return store_report_version(
            records, datetime.fromtimestamp(epoch_seconds, UTC), output
        )

    assert [
        store_version(1, "a", ONE_LOCATION),
        store_version(2, "b", ONE_LOCATION),
        store_version(1, "c", ONE_LOCATION),
        store_version(3, "d", []),
    ] == [1, 2, 1, None]
    assert_same_rows(
        read_report_versions(spark, output).select("run_id", "nome_do_arquivo"),
        [(1, "c"), (2, "b")],
    )


@pytest.mark.parametrize(
    ("merge", "source", "statement"),
    [
        (merge_job_statuses, "capture_jobs", "job_status_upsert"),
        (merge_copies, "result_locations", "copy_inventory"),
    ],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, odd_data, output, merge, source, statement
):
    first, second, third = build_batch_filters(BATCH_STARTS)
    for batch_filter in (third, first, third, second):
        table = merge(
            FleetTables(spark, odd_data).table(source).where(batch_filter), output
        )
    assert_same_rows(table.read(), fetch_sql_rows(odd_data, statement))


def test_changelog_replay_reconstructs_latest_snapshot_per_server(
    spark, small_data, output
):
    dump_changelog(spark, small_data, output)
    as_of_date = BATCH_STARTS[1]
    rows = [
        row
        for row in read_rows(small_data, "capture_jobs")
        if row["dump_date"] <= as_of_date
    ]
    latest_dump_dates = dict(
        sorted((row["server_id"], row["dump_date"]) for row in rows)
    )
    expected = {
        (row["server_id"], key): (row["job_status"], row["updated_at"])
        for row in sorted(rows, key=lambda row: row["row_seq"])
        if row["dump_date"] == latest_dump_dates[row["server_id"]]
        and (key := (row["job_id"] or "").lower().strip())
    }
    replayed_df = get_records_as_of(
        read_published(spark, output, "capture_jobs"), as_of_date
    )
    assert (
        expected
        and {row[:2]: (row.job_status, row.updated_at) for row in replayed_df.collect()}
        == expected
    )


def test_live_report_recovers_from_crash_during_incremental_refresh(
    spark, odd_data, output, monkeypatch
):
    records = FleetTables(spark, odd_data).records
    first, second, third = (
        records.where(batch_filter)
        for batch_filter in build_batch_filters(BATCH_STARTS)
    )
    LiveReport(spark, output).apply(first, 1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LiveReport, "_refresh", stop)
        LiveReport(spark, output).apply(second, 2)

    report = LiveReport(spark, output)
    assert report.last_batch() == 1
    for batch_id, batch in [(1, first), (2, second), (3, third), (3, third)]:
        report.apply(batch, batch_id)
    assert_same_rows(report.read(), fetch_sql_rows(odd_data, "audit_upsert"))


def test_late_arriving_task_or_job_updates_existing_recording(spark, tmp_path, output):
    batches = [
        {"result_files": ONE_FILE},
        {
            "planned_tasks": [
                {"row_seq": 1, "title": "JORNAL", "job_id": "J", "duration_tc": "0:5:0"}
            ]
        },
        {"capture_jobs": [{"row_seq": 1, "job_id": "j", "job_status": "Completed"}]},
    ]
    report = LiveReport(spark, output)
    history = []
    for batch_id, batch in enumerate(batches, start=1):
        data_dir = write_tables(
            tmp_path / str(batch_id), dict.fromkeys(RECORD_TABLES.values(), []) | batch
        )
        report.apply(FleetTables(spark, data_dir).records, batch_id)
        history += map(
            tuple,
            report.read()
            .select("status", "duracao", "added_in", "changed_in")
            .collect(),
        )
    assert history == [
        ("DESCONHECIDO", "0 seg", 1, 1),
        ("PENDENTE", "5 min", 1, 2),
        ("FINALIZADO", "5 min", 1, 3),
    ]


def test_late_arriving_earliest_file_row_retracts_task_match(spark, tmp_path, output):
    batches = [
        {
            "result_files": ONE_FILE,
            "planned_tasks": [
                {"row_seq": 1, "title": "jornal", "duration_tc": "0:5:0"}
            ],
        },
        {"result_files": [{"row_seq": -9, "file_id": "f", "file_name": "other"}]},
        {"planned_tasks": [{"row_seq": 2, "title": "jornal", "duration_tc": "0:7:0"}]},
    ]
    report = LiveReport(spark, output)
    for batch_id, batch in enumerate(batches, start=1):
        data_dir = write_tables(
            tmp_path / str(batch_id), dict.fromkeys(RECORD_TABLES.values(), []) | batch
        )
        report.apply(FleetTables(spark, data_dir).records, batch_id)
    assert_same_rows(
        report.read(),
        [("f", "other", None, None, "0 GB", "0 seg", "DESCONHECIDO", 1, 2)],
    )


def test_sparse_batch_with_scattered_keys_scans_fraction_of_state(
    spark, tmp_path, output, monkeypatch
):
    def make_batch(name: str, **tables: list[dict]):
        return FleetTables(
            spark,
            write_tables(
                tmp_path / name, dict.fromkeys(RECORD_TABLES.values(), []) | tables
            ),
        ).records

    def spy_candidates(sorted_rows: SortedRows, keys):
        candidates_df = original_candidates(sorted_rows, keys)
        lookups.append(
            (
                sum_operator_metric(candidates_df, "Scan parquet", "numOutputRows"),
                sorted_rows.rows.count(),
            )
        )
        return candidates_df

    lookups = []
    original_candidates = SortedRows.candidates
    monkeypatch.setattr(SortedRows, "candidates", spy_candidates)
    monkeypatch.setattr(skipping, "GROUP_ROWS", 256)
    ids = [hashlib.sha256(b"%d" % index).hexdigest() for index in range(50_000)]
    key_cols = ("file_id", "file_name", "title", "job_id")
    rows = [
        {"row_seq": seq, "location_path": "old.mp4"} | dict.fromkeys(key_cols, key)
        for seq, key in enumerate(ids)
    ]
    report = LiveReport(spark, output)
    report.apply(make_batch("first", **dict.fromkeys(RECORD_TABLES.values(), rows)), 1)

    completed_jobs = [
        row | {"row_seq": 10**6 + row["row_seq"], "job_status": "Completed"}
        for row in rows[:8]
    ]
    batch = make_batch(
        "second",
        capture_jobs=completed_jobs,
        result_locations=[rows[8] | {"location_path": "new.mxf"}],
    )
    report.apply(batch, 2)
    assert len(lookups) == 3 and all(
        0 < scanned_rows < 0.05 * total_rows for scanned_rows, total_rows in lookups
    )

    changed_df = (
        report.read()
        .where("changed_in = 2")
        .select("id", "local_alta_qualidade", "status")
    )
    assert_same_rows(
        changed_df,
        [
            *((key, None, "FINALIZADO") for key in ids[:8]),
            (ids[8], "new.mxf", "PENDENTE"),
        ],
    )
    assert report.read().count() == len(ids)


def test_batch_too_dense_for_row_group_skipping_shuffles_fraction_of_state(
    spark, tmp_path, output, monkeypatch, many_partitions
):
    def make_batch(name: str, **tables: list[dict]):
        return FleetTables(
            spark,
            write_tables(
                tmp_path / name, dict.fromkeys(RECORD_TABLES.values(), []) | tables
            ),
        ).records

    def spy_merge(table: MergedTable, rows):
        shuffled_row_counts.append(
            sum_operator_metric(rows, "Exchange", "shuffleRecordsWritten")
        )
        return original_merge(table, rows)

    ids = [hashlib.sha256(b"%d" % index).hexdigest() for index in range(20_000)]
    key_cols = ("file_id", "file_name", "title", "job_id")
    rows = [
        {"row_seq": seq, "location_path": "old.mp4"} | dict.fromkeys(key_cols, key)
        for seq, key in enumerate(ids)
    ]
    report = LiveReport(spark, output)
    report.apply(make_batch("first", **dict.fromkeys(RECORD_TABLES.values(), rows)), 1)

    shuffled_row_counts = []
    original_merge = MergedTable.merge
    monkeypatch.setattr(MergedTable, "merge", spy_merge)
    completed_jobs = [
        row | {"row_seq": 10**6 + row["row_seq"], "job_status": "Completed"}
        for row in rows[:1000]
    ]
    report.apply(make_batch("second", capture_jobs=completed_jobs), 2)
    assert len(shuffled_row_counts) == 4 and max(shuffled_row_counts) < 10 * len(
        completed_jobs
    )

    changed_df = (
        report.read().where("changed_in = 2").select("id", "status", "added_in")
    )
    assert_same_rows(changed_df, [(key, "FINALIZADO", 1) for key in ids[:1000]])
    assert report.read().count() == len(ids)
