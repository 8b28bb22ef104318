"""Tests for the column functions against hand-computed expected values."""

import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reeltrace.functions import paths, quantities, text, unl

GUID = "aaaaaaaa-0000-0000-0000-000000000001"

CASES = {
    text.normalize_key: {
        " AbC\t": "abc",
        "\xa0É\x1f": "é",
        "ΟΔΟΣ": "οδος",
        "a b": "a b",
        " ": "",
        None: None,
    },
    text.clean_name: {
        " Final.MXF ": "final",
        "a.mp4.riptmp": "a",
        "my.movie.mp4": "myie",
        "a.m.mp4xf": "a",
        "a.m.mxfp4": "a.mp4",
        "a .avi": "a",
        "a.wav": "a.wav",
        ".mp4": "",
        None: "",
    },
    text.embedded_guid: {
        f"REC_{{{GUID.upper()}}}.mxf": GUID,
        f"ff{GUID}ff": GUID,
        GUID.replace("-", ""): None,
        None: None,
    },
    quantities.timecode_seconds: {
        "01:02:03:50": 3723.5,
        "01;02;03;25": 3723.25,
        "14:30:00": 52200,
        " 00:01:00 ": 60,
        "00:00:01.50": 1.5,
        "00:00:01.5": 1.05,
        "00:00:01.500": 6,
        "00:00:01.5000000": 50001,
        "1.02:00:00": 3672,
        "00:00:01.2.3": 1.02,
        "00:99:99": 6039,
        "-1:30:00": -1800,
        **dict.fromkeys(
            [
                "00:00:01.",
                "10:30",
                "36000000000",
                "aa:00:00",
                "1d:00:00",
                "nan:00:00",
                "3e10:0:0",
                None,
            ],
            0,
        ),
    },
    quantities.clock_seconds: {
        "01:02:03;50": 3723.5,
        "1:02:03:50": None,
        "01:02:03": None,
        "01:02:03:50\n": None,
    },
    quantities.duration_label: {
        0.0: "0 seg",
        0.5: "0 seg",
        1.5: "2 seg",
        2.5: "2 seg",
        59.5: "1 min",
        119.0: "1 min",
        3599.5: "1 hora",
        3659.0: "1 hora",
        3660.0: "1 hora e 1 min",
        7200.0: "2 horas",
        52200.0: "14 horas e 30 min",
        90000.0: "25 horas",
        -5.0: "59 min",
        None: "0 seg",
    },
    quantities.size_bytes: {
        "1024": 1024,
        "1e3": 1000,
        " -.5\t": -0.5,
        **dict.fromkeys(["1,5", "abc", "7d", "NaN", "Infinity", "1e999", "", None], 0),
    },
    quantities.size_label: {
        0.0: "0 GB",
        1.0: "0,00 GB",
        -1.0: "0,00 GB",
        134217728.0: "0,12 GB",
        402653184.0: "0,38 GB",
        -402653184.0: "-0,38 GB",
        80745385165.0: "75,20 GB",
        1099511627776.0: "1024,00 GB",
        None: "0 GB",
    },
    paths.location_class: {
        "\\live\\MP4_ALTA\\a.mp4": "ALTA",
        "\\live\\a.mp4": "ALTA",
        "\\proxy\\master.mxf": "BAIXA",
        "\\workflow\\a.mxf": "BAIXA",
        "\\clip\\falta.mov": "ALTA",
        "\\clip\\a.mp4": "OUTRA",
        None: "OUTRA",
    },
    paths.whole_word_class: {
        "\\workflow\\a.mxf": "ALTA",
        "\\x\\mamãe.mov": "BAIXA",
        "\\clip\\falta.mov": "OUTRA",
    },
    paths.workflow: {
        "/n/LIVE/clip/a": "Live",
        " clip\\a": "Clip",
        "\\clipes\\ingest": "OUTRA",
        None: "OUTRA",
    },
    paths.codec: {
        "a.MXF ": "MXF",
        ".mp4": "MP4",
        "mp4": "OUTRA",
        "a.mxf.riptmp": "OUTRA",
        "a.mp4\\": "OUTRA",
        None: "OUTRA",
    },
    paths.directories: {
        "\\\\NAS\\a//b \\c.mxf": ["nas", "a", "b "],
        "c.mxf": [],
        "a\\": ["a"],
        "": [],
    },
    unl.split_lines: {
        "a\r\nb\nc\r\r\nd\x85e": ["a", "b", "c", "", "d\x85e"],
        "a\n": ["a", ""],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    df = spark.createDataFrame([(value,) for value in CASES[function]], ["value"])
    results = df.select("value", function("value"), function(F.col("value"))).collect()
    assert {value: by_name for value, by_name, _ in results} == CASES[function]
    assert all(by_name == by_column for _, by_name, by_column in results)


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_unl_line_serializes_each_type_independently_of_time_zone(spark):
    df = spark.createDataFrame(
        [
            (
                "a\r\nb|",
                -7,
                True,
                Decimal("0.50"),
                datetime(2025, 3, 9, 2, 30, 0, 999999),
                date(2025, 1, 2),
                b"\0" * 60,
            )
        ]
        + [(None,) * 7],
        "`odd.name` string, n int, flag boolean, rate decimal(5,2), at timestamp_ntz, day date, blob binary",
    )
    assert [
        line for (line,) in df.select(unl.unl_line(df.schema.fields)).collect()
    ] == [
        f"a b||-7|True|0.50|2025-03-09 02:30:00|2025-01-02|{'A' * 80}|",
        "|||||||",
    ]
