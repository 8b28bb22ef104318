"""End-to-end CLI tests, from argument parsing to published output."""

import re
from datetime import date

import pytest

from reeltrace.cli import build_parser, main
from reeltrace.storage.versions import read_published
from tests.support import assert_same_rows, fetch_sql_rows, write_files, zipped

DUMP = {
    "unl/JobResultFiles.unl": b"F|a.mxf|\r\n",
    "unl/JobResultFileLocations.unl": b"L|1073741824|f||a.mxf|\r\n",
}


def test_options_match_command_parameters():
    parse = build_parser().parse_args
    export_args = parse(
        "snapshot-export --data-dir d --output o --day 2025-03-10 --resume".split()
    )
    assert (export_args.client, export_args.day, export_args.resume) == (
        None,
        date(2025, 3, 10),
        True,
    )
    assert parse(
        "audit-upsert --data-dir d --output o --batch-starts 2025-01-02".split()
    ).batch_starts == [date(2025, 1, 2)]
    with pytest.raises(SystemExit):
        parse("recording-audit --data-dir d".split())


def test_event_trace_filters_by_phrase(spark, odd_data, output):
    assert (
        main(
            [
                "event-trace",
                "--data-dir",
                odd_data,
                "--phrase",
                "Novo CLYPE",
                "--result",
                output,
            ],
            spark,
        )
        == 0
    )
    expected = fetch_sql_rows(
        odd_data, "matched_recordings", "file_key", "contains(file_name, 'clype')"
    )
    assert_same_rows(
        read_published(spark, output).select("file_key").distinct(), expected
    )


@pytest.mark.parametrize(
    ("command", "files"),
    [
        ("audit-folder", DUMP),
        ("audit-zips", {"one-2025-03-10.zip": zipped(DUMP.items())}),
    ],
)
def test_folder_audit_publishes_report(spark, tmp_path, output, command, files):
    assert (
        main(
            [
                command,
                "--folder",
                write_files(tmp_path / "in", files),
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        read_published(spark, f"{output}/report").select("id", "tamanho"),
        [("f", "1,00 GB")],
    )


def test_batch_is_merged_into_all_stored_tables(spark, odd_data, output, capsys):
    assert (
        main(
            [
                "merge-batch",
                "--data-dir",
                odd_data,
                "--number",
                "1",
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        read_published(spark, f"{output}/copies"),
        fetch_sql_rows(odd_data, "copy_inventory"),
    )
    assert_same_rows(
        read_published(spark, f"{output}/job_statuses"),
        fetch_sql_rows(odd_data, "job_status_upsert"),
    )
    assert main(["list-versions", "--folder", f"{output}/audit/report"], spark) == 0
    assert re.search(r"v00000001-\w+\| *live", capsys.readouterr().out)


def test_missing_input_exits_with_error_message(spark, tmp_path, output, capsys):
    assert (
        main(
            ["recording-audit", "--data-dir", str(tmp_path), "--output", output], spark
        )
        == 1
    )
    assert "there is no table" in capsys.readouterr().err
