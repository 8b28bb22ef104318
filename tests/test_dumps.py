"""Tests for reading unzipped dump files. All dumps, including the corrupted ones, are synthetic."""

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reeltrace.commands import folder_spreadsheet
from reeltrace.dumps.audit import audit_dump_files, compare_bindings, dump_spreadsheet
from reeltrace.dumps.checks import check_inputs, check_widths, repair_lines
from reeltrace.dumps.lines import list_rejects, parse_rows
from reeltrace.dumps.links import discover_links
from reeltrace.dumps.loading import load_dumps, publish_tables
from reeltrace.dumps.restore import restore_dumps, table_folder
from reeltrace.errors import MissingInputError
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.folders import list_folder, read_dump_folder, read_listed_files
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.versions import read_published
from tests.brute_force import unpacked_files
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    read_sheet_rows,
    fetch_sql_rows,
    write_files,
    write_tables,
    zipped,
)

TASK_ID_PREFIX = "aaaaaaaa-0000-0000-0000-00000000000"
EXAMPLE_DUMP = {
    "JobResultFiles_1.unl": [
        f"F1|REC_{TASK_ID_PREFIX.upper()}1.mxf|",
        " f2 |Jornal.MP4|",
        f"F3|{TASK_ID_PREFIX}2.mov|",
        "F4|avulso.avi|",
        "|Jornal.mxf|",
    ],
    "JobResultFiles_2.unl": [
        "f1|duplicado.mp4|",
        f"F5|x {TASK_ID_PREFIX}9.mp4|",
        "F6|a|b|",
    ],
    "JobResultFileLocations.unl": [
        r"L1|1073741824|f1||\ilhas\MXF\a.mxf|",
        r"L2|134217728|F1||\mam\proxy\a.mp4|",
        r"L3|2147483648|F1||\live\h264_alta\a.mp4|",
        r"L4|134217728|F2||\live\b.mp4|",
        r"L5|abc|F3||\workflow\c.mxf|",
        r"L6|402653184|F5||\clip\e.mp4|",
        r"L7|999|F404||\master\z.mxf|",
        r"L8|1073741824|||\master\n.mxf|",
    ],
    "jobs.unl": ["J1||||||||Running|", "J2||||||||completed|", "j1||||||||Completed|"],
    "PlannedTasks.unl": [
        f"{TASK_ID_PREFIX}1|||01:02:03:50||J1||||||Final|",
        "T3|||00:10:00||J1||||||jornal|",
        "T4|||00:05:30||J2||||||JORNAL.mxf|",
        f"{TASK_ID_PREFIX}2|||||||||||Sem job|",
        f"T5|||02:00:00||J1||||||{TASK_ID_PREFIX}2|",
        f"T6|||00:00:02.50||J1||||||x {TASK_ID_PREFIX}9|",
    ],
}
EXPECTED_REPORT = [
    (
        "f1",
        f"REC_{TASK_ID_PREFIX.upper()}1.mxf",
        r"\ilhas\MXF\a.mxf",
        r"\mam\proxy\a.mp4",
        "2,00 GB",
        "1 hora e 2 min",
        "FINALIZADO",
    ),
    ("f2", "Jornal.MP4", r"\live\b.mp4", None, "0,12 GB", "5 min", "PENDENTE"),
    (
        "f3",
        f"{TASK_ID_PREFIX}2.mov",
        None,
        r"\workflow\c.mxf",
        "0 GB",
        "0 seg",
        "PENDENTE",
    ),
    ("f4", "avulso.avi", None, None, "0 GB", "0 seg", "DESCONHECIDO"),
    (None, "Jornal.mxf", None, None, "0 GB", "5 min", "PENDENTE"),
    ("f5", f"x {TASK_ID_PREFIX}9.mp4", None, None, "0,38 GB", "2 seg", "FINALIZADO"),
]


def create_example_dump(spark, without: str = "") -> DumpFiles:
    files = [
        (name, "\r\n".join(lines).encode("utf-8-sig"))
        for name, lines in EXAMPLE_DUMP.items()
        if name != without
    ]
    files.append(("JobResultFiles_3.unl", "F7|ação|".encode("latin-1")))
    return DumpFiles(
        spark.createDataFrame(files, "file_path string, file_bytes binary")
    )


def test_audit_publishes_report_and_preserves_it_after_failed_run(spark, output):
    assert_same_rows(
        audit_dump_files(create_example_dump(spark), output), EXPECTED_REPORT
    )
    assert_same_rows(
        read_published(spark, f"{output}/quarantine"),
        [
            ("JobResultFiles_2.unl", 3, "too_wide", 4, 3, "F6|a|b|"),
            ("JobResultFiles_3.unl", 0, "bad_encoding", None, None, None),
        ],
    )
    with pytest.raises(MissingInputError, match="locations"):
        audit_dump_files(
            create_example_dump(spark, without="JobResultFileLocations.unl"), output
        )
    assert_same_rows(read_published(spark, f"{output}/report"), EXPECTED_REPORT)


@pytest.mark.parametrize(
    ("absent", "statuses"),
    [
        ("jobs.unl", {"PENDENTE", "DESCONHECIDO"}),
        ("PlannedTasks.unl", {"DESCONHECIDO"}),
    ],
)
def test_audit_succeeds_without_optional_tables(spark, output, absent, statuses):
    assert {
        row.status
        for row in audit_dump_files(
            create_example_dump(spark, without=absent), output
        ).collect()
    } == statuses


def test_reload_overwrites_tables_and_preserves_empty_table_columns(spark, output):
    publish_tables(load_dumps(create_example_dump(spark)), output)
    assert read_published(spark, output, "Jobs").count() == 3
    publish_tables(load_dumps(create_example_dump(spark, without="jobs.unl")), output)
    jobs_df = read_published(spark, output, "Jobs")
    assert jobs_df.isEmpty()
    assert jobs_df.columns == [
        "file_path",
        "line_no",
        "job_id",
        "job_status",
        "start_timecode",
        "stop_timecode",
    ]


@pytest.mark.parametrize(
    "whole_up_to", [10**6, 300], ids=["whole files", "split files"]
)
def test_folder_source_matches_table_source(spark, odd_data, tmp_path, whole_up_to):
    rows = [
        row
        for row in read_rows(odd_data, "dump_files")
        if row["file_bytes"] is not None
    ]
    data_dir = write_tables(tmp_path / "table", {"dump_files": rows})
    folder = write_files(
        tmp_path / "as delivered", {row["file_path"]: row["file_bytes"] for row in rows}
    )
    files = read_dump_folder(spark, folder, whole_up_to)
    assert_same_rows(parse_rows(files), fetch_sql_rows(data_dir, "dump_rows"))
    assert_same_rows(list_rejects(files), fetch_sql_rows(data_dir, "dump_rejects"))
    loaded_df = publish_tables(
        load_dumps(files, by_name=True), str(tmp_path / "loaded")
    )
    assert_same_rows(loaded_df, fetch_sql_rows(data_dir, "dump_load_by_name"))


def test_chunking_large_binary_values_preserves_results(spark, odd_data):
    files = DumpFiles.from_table(
        FleetTables(spark, odd_data).table("dump_files"), piece_bytes=150
    )
    assert not files.whole.where("length(file_bytes) > 300").isEmpty()
    assert_same_rows(parse_rows(files), fetch_sql_rows(odd_data, "dump_rows"))
    assert_same_rows(check_inputs(files), fetch_sql_rows(odd_data, "dump_input_check"))
    assert_same_rows(check_widths(files), fetch_sql_rows(odd_data, "dump_width_check"))
    assert_same_rows(repair_lines(files), fetch_sql_rows(odd_data, "dump_line_repair"))


def test_large_file_is_split_across_partitions_in_single_scan(spark, tmp_path):
    large_content = b"".join(b"%d|\r\n" % number for number in range(1, 3001))
    rows = [
        {"file_path": "Large.unl", "file_bytes": large_content},
        {"file_path": "Small.unl", "file_bytes": b"1|"},
    ]
    files_df = FleetTables(spark, write_tables(tmp_path, {"dump_files": rows})).table(
        "dump_files"
    )
    parsed_df = parse_rows(DumpFiles.from_table(files_df, piece_bytes=500))
    assert get_physical_plan(parsed_df).count("FileScan") == 1
    lines = parsed_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(lines) == 3001 and all(
        line.fields == [str(line.line_no)] for line in lines
    )
    assert len({line.task for line in lines if line.file_path == "Large.unl"}) >= 6


def test_unreadable_file_is_fully_quarantined_regardless_of_size(spark, tmp_path):
    files = {
        "d/Small.unl": b"1|",
        "d/Large.unl": b"1|\r\n" * 100,
        "_lab-2025-03-10/unl/.Jobs.unl": b"2|",
    }
    listing = list_folder(spark, write_files(tmp_path, files))
    (tmp_path / "d/Small.unl").unlink()
    (tmp_path / "d/Large.unl").write_bytes(b"1|\r\n" * 50)
    dump_files = read_listed_files(listing, piece_bytes=30)
    expected_rejects = [("d/Small.unl", "unreadable"), ("d/Large.unl", "unreadable")]
    assert_same_rows(
        list_rejects(dump_files).select("file_path", "reason"), expected_rejects
    )
    assert_same_rows(
        parse_rows(dump_files), [("_lab-2025-03-10/unl/.Jobs.unl", 1, ["2"])]
    )


def create_dump(spark, files: dict[str, str]) -> DumpFiles:
    rows = [(f"d-2025-03-10/{path}", text.encode()) for path, text in files.items()]
    return DumpFiles(spark.createDataFrame(rows, "file_path string, file_bytes binary"))


def build_table_ddl(*columns: str) -> str:
    return "create table T (\n" + "".join(f"  {column},\n" for column in columns) + ");"


def test_shifted_id_column_yields_missed_and_spurious_recordings(spark):
    schema = build_table_ddl("Site int", "Id nvarchar", "FileName nvarchar")
    files = create_dump(
        spark,
        {"tables/JobResultFiles.txt": schema, "unl/JobResultFiles.unl": "7|f1|a.mxf|"},
    )
    assert_same_rows(
        compare_bindings(files),
        [
            ("f1", "a.mxf", "missed", [], None, "DESCONHECIDO"),
            ("7", "f1", "spurious", [], "DESCONHECIDO", None),
        ],
    )


def test_infers_foreign_keys_to_columns_unique_within_each_dump(spark):
    schemas = {"tables/Jobs.txt": build_table_ddl("Id int", "Kind int")}
    schemas["tables/Tasks.txt"] = build_table_ddl("Of int", "Of bit")
    dumps = {
        "one": schemas
        | {
            "unl/Jobs.unl": "a|a|\nB|a|\nc|a|a|",
            "unl/Tasks.unl": " A|x|\na|y|\nNULL|\nz|",
        },
        "two": schemas | {"unl/Jobs.unl": "b|a|\nd|a|", "unl/Undeclared.unl": "a|"},
    }
    rows = [
        (f"{dump}/{path}", text.encode())
        for dump, files in dumps.items()
        for path, text in files.items()
    ]
    files = DumpFiles(
        spark.createDataFrame(rows, "file_path string, file_bytes binary")
    )
    assert_same_rows(
        discover_links(files), [("Tasks", "Of", "Jobs", "Id", 2, 1, 0.5, 1.0)]
    )


def test_partly_zipped_dump_writes_workbook_with_fallback_name_on_path_conflict(
    spark, tmp_path, output
):
    files = {name: "\r\n".join(lines).encode() for name, lines in EXAMPLE_DUMP.items()}
    files["b-2025-03-10.zip"] = zipped(
        [(name, files.pop(name)) for name in ("JobResultFiles_2.unl", "jobs.unl")]
    )
    Path(output, "planilha_organizada-00000001.xlsx", "in the way").mkdir(parents=True)
    rows = sorted(
        folder_spreadsheet(spark, write_files(tmp_path / "in", files), output).collect()
    )
    assert [row[:-1] for row in rows] == [
        (number, *row) for number, row in enumerate(EXPECTED_REPORT, start=1)
    ]
    assert re.fullmatch(r"planilha_organizada_\d{10}-00000001\.xlsx", rows[0].workbook)
    assert read_sheet_rows(Path(output, rows[0].workbook))[1:] == [
        [value or "" for value in row] for row in EXPECTED_REPORT
    ]


def test_spreadsheet_orders_unzipped_files_before_archives(spark, odd_data, tmp_path):
    sources = {
        "1": read_rows(odd_data, "dump_files"),
        "2": unpacked_files(read_rows(odd_data, "dump_archives")),
    }
    all_files = [
        row | {"file_path": f"{prefix}/{row['file_path']}"}
        for prefix, rows in sources.items()
        for row in rows
    ]
    report = fetch_sql_rows(
        write_tables(tmp_path, {"dump_files": all_files}), "dump_audit"
    )
    expected = [[value or None for value in row] for row in report]
    assert_same_rows(dump_spreadsheet(spark, odd_data).drop("report_row"), expected)


def test_no_workbook_is_written_without_locations(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="locations"):
        folder_spreadsheet(
            spark, write_files(tmp_path / "in", {"JobResultFiles.unl": b"f|a|"}), output
        )
    assert not any(Path(output).rglob("*.xlsx"))


def test_restore_casts_values_and_quarantines_invalid_data(spark, output):
    columns = (
        "line_no int",
        "At datetime",
        "Rate numeric",
        "rate bit",
        "Rate ntext",
        "A.b nchar(4)",
    )
    lines = [
        "-7|09/03/2025 02:30:00|29,97|True|x| a |",
        "9223372036854775808|2025-02-30 00:00:00|1.|true|",
        "1|2|3|4|5|6|7|8|",
    ]
    files = {
        "tables/_T.txt": build_table_ddl(*columns),
        "unl/_T.unl": "\n".join(lines),
        "unl/Bare.unl": "1|",
    }
    epoch_seconds = (datetime(2025, 3, 9, 2, 30) - datetime(1970, 1, 1)).total_seconds()
    assert_same_rows(
        restore_dumps(create_dump(spark, files), output).drop(
            "dump_name", "table_name"
        ),
        [
            ("line_no", "integer", 2, 1, 1, -7.0, -7.0),
            ("At", "timestamp", 2, 1, 1, epoch_seconds, epoch_seconds),
            ("Rate", "decimal", 2, 1, 1, 29.97, 29.97),
            ("rate", "boolean", 2, 1, 1, 1.0, 1.0),
            ("A.b", "text", 2, 1, 0, None, None),
        ],
    )
    assert read_published(spark, output, table_folder("_T")).where(
        "line_no = 1"
    ).first().asDict() == {
        "file_path": "d-2025-03-10/unl/_T.unl",
        "line_no": 1,
        "A.b": " a ",
        "At": datetime(2025, 3, 9, 2, 30),
        "Rate": Decimal("29.97"),
        "line_no (2)": -7,
        "rate (2)": True,
    }
    reason_counts_df = (
        read_published(spark, output, "quarantine").groupBy("reason").count()
    )
    assert_same_rows(
        reason_counts_df, [("invalid_value", 4), ("too_wide", 1), ("no_schema", 1)]
    )
