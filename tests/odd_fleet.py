"""Synthetic fleet data in which nearly every row is an edge case. The corrupted files are synthetic too."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from reeltrace.sources.layouts import LAYOUTS
from tests.support import zipped

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"

SERVERS = [-3, 1, 1, 1, 2, 10, 5_000_000_000]
DUMP_DATES = [
    date(2025, 3, 9),
    date(2025, 3, 23),
    date(2025, 3, 24),
    date(2025, 3, 31),
    date(2025, 4, 7),
    date(2025, 5, 1),
]
TITLES = [
    *["Novo clipe"] * 6,
    *[
        "NOVO CLIPE.mxf",
        "Novo clip",
        "Nuvo clipe 2",
        "Taça Velmorim final",
        "TAÇA VELMORIM",
        "taça  velmorim",
    ],
    *[
        "Tac\N{COMBINING CEDILLA}a Velmorim",
        "Jornal 🎥 da noite",
        "Jornal 🎬 da noite",
        "my.movie",
        "a.m.mxfp4",
    ],
    *[
        "NA",
        "",
        " ",
        ".mp4",
        None,
        'um, "dois"\\',
        "a|b",
        "linha\r\nquebrada",
        "só\rretorno",
        "#N/A\nN/A",
        f"{BOM}marca",
    ],
    *[f"Série episódio {number}" for number in range(8, 24)],
]
DURATIONS = [
    *[
        "00:10:00:00",
        "01:00:00;50",
        "00:00:59.50",
        "00:59:59:50",
        "2:00:00",
        "00:00:02.50",
        "00:30:00",
    ]
    * 4,
    *[
        "00:00:01.5",
        "00:00:01.",
        "00:00:.5",
        "0:0:1.2.x",
        "1.5:0:0",
        "1e1:0:0",
        "0:0:1e1.5e1",
        "0:0:1 . 5",
        "0:0:1.5:2.5",
    ],
    *[
        f"{NBSP}1: 2\t:3 ",
        "-0:00:05",
        "-1:30:00",
        "+1:+1:+1",
        "10:30",
        "1:2:3:4:5",
        "1:2:3:",
        "1d:0:0",
        "nan:0:0",
    ],
    *[
        "1e999:0:0",
        "1e999:-1e999:0",
        "23999999999:0:0",
        "24000000000:0:0",
        "0:0:0:0.0001",
        "1 1:0:0",
        "١:0:0",
        "",
        None,
    ],
]
SIZES = [
    *[
        "134217728",
        "402653184",
        "1073741824",
        "80745385165",
        "5000000",
        "7000000",
        "1.2e+09",
    ]
    * 3,
    *[
        "1",
        "-1",
        "-2147483648",
        "0",
        "-0",
        ".5",
        "5.",
        " 12 ",
        "12\n",
        f"{NBSP}12",
        "+7",
        "1,5",
        "7d",
        "0x10",
        "1_0",
    ],
    *["NaN", "inf", "1e999", "1e", "", None],
]
FOLDERS = [
    *[
        "\\\\nas1\\ingest\\master\\",
        "\\\\nas1\\mam\\proxy\\",
        "\\\\nas2\\live\\",
        "\\\\nas2\\edicao\\",
    ]
    * 2,
    *[
        "//NAS1/Ingest/Master/",
        "\\\\nas1\\workflow\\",
        "\\\\nas2\\clipes\\falta\\",
        "\\\\nas2\\clip\\live\\\\x\\",
        "",
    ],
    *[
        " clip\\",
        "\\\\nas3\\100%_a\\",
        "\\\\nas3\\100xya\\",
        "\\\\nas3\\mamãe\\",
        "\\\\nas3" + "\\fundo" * 30 + "\\",
    ],
]
FILE_EXTENSIONS = [
    ".mxf",
    ".mxf",
    ".mp4",
    ".mp4",
    ".MP4 ",
    ".mov",
    ".mxf.riptmp",
    ".RIPTMP\t",
    "",
]
STATUSES = ["Completed"] * 8 + [
    "Running",
    "Running",
    "Scheduled",
    "Failed",
    "Aborted",
    "completed",
    "Completed ",
    "",
    None,
]
TIMECODES = [
    "10:00:00:00",
    "10:30:00;12",
    "23:59:59:99",
    "00:00:01:00",
    "99:99:99:99",
    "1:00:00:00",
    "10:00:00:00\n",
    None,
]


def _make_guid(kind: int, number: int) -> str:
    return f"abcdef{kind:02d}-0000-4000-a000-{number:012d}"


class _FleetRandom(random.Random):
    def identifier(self, kind: int, pool_size: int) -> str | None:
        guid = _make_guid(kind, 0 if self.random() < 0.2 else self.randrange(pool_size))
        return self.choice(
            [guid] * 16
            + [
                guid.upper(),
                f" {guid}\t",
                f"{NBSP}{guid}\x1f",
                f"{guid}\n",
                "",
                " ",
                None,
            ]
        )

    def moment(self) -> datetime | None:
        # 2025-03-09 02:30 falls in the DST gap of the session time zone.
        start = self.choice([datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 30)])
        offset = timedelta(
            hours=self.choice([0, 0, 1, 6, 12, 24, 48, 96, 168]),
            microseconds=self.choice([0, 0, 0, 1]),
        )
        return self.choice([start + offset] * 12 + [None])

    def origins(self, count: int) -> list[dict]:
        return [
            {
                "row_seq": row_seq,
                "server_id": self.choice(SERVERS),
                "dump_date": self.choice(DUMP_DATES),
            }
            for row_seq in self.sample(range(-100, 5 * count), count)
        ]


def _generate_records(rng: _FleetRandom) -> dict[str, list[dict]]:
    pick = rng.choice
    tasks = [
        origin
        | {
            "task_id": rng.identifier(2, 90),
            "channel_no": pick([1, 1, 2, -1, None]),
            "planned_start": rng.moment(),
            "duration_tc": DURATIONS[index % len(DURATIONS)],
            "task_kind": pick(["Live", "Clip", None]),
            "job_id": rng.identifier(3, 70),
            "profile_name": pick(["MXF_HD50", "mxf_hd50", None]),
            "operator_code": pick(["op1", "op2", "", None]),
            "created_at": rng.moment(),
            "is_recurring": pick([True, False, None]),
            "notes": pick([None] * 8 + ["a\nb", "x|y", "null", "\r"]),
            "title": pick(
                [pick(TITLES)] * 4 + [f"REC_{_make_guid(2, rng.randrange(12))}"]
            ),
        }
        for index, origin in enumerate(rng.origins(220))
    ]
    jobs = [
        origin
        | {
            "job_id": rng.identifier(3, 62),
            "created_at": rng.moment(),
            "updated_at": rng.moment(),
            "priority_no": pick([-1, 2, None]),
            "job_status": pick(STATUSES),
            "error_text": pick([None] * 8 + ["disco|cheio", "erro\r\ngrave", "N/A"]),
            "is_manual": pick([True, False, None]),
            "frame_rate": pick(
                [
                    Decimal("25.00"),
                    Decimal("0.50"),
                    Decimal("0.00"),
                    Decimal("-999.99"),
                    None,
                ]
            ),
            "start_timecode": pick(TIMECODES),
            "stop_timecode": pick(TIMECODES),
        }
        for origin in rng.origins(200)
    ]

    def generate_file_name() -> str | None:
        stem = pick(
            [
                pick(TITLES),
                f"REC_{_make_guid(2, rng.randrange(pick([12, 100]))).upper()}",
            ]
            * 3
            + ["Novo clype"]
        )
        return None if stem is None else stem + pick(FILE_EXTENSIONS)

    files = [
        origin
        | {
            "file_id": rng.identifier(1, 140),
            "file_name": generate_file_name(),
            "created_at": rng.moment(),
        }
        for origin in rng.origins(260)
    ]
    locations = [
        origin
        | {
            "location_id": rng.identifier(4, 40),
            "file_size": pick(SIZES),
            "file_id": rng.identifier(1, 160),
            "registered_at": rng.moment(),
            "location_path": pick(
                [f"{pick(FOLDERS)}v{rng.randrange(4)}{pick(FILE_EXTENSIONS)}"] * 15
                + ["", " ", None]
            ),
        }
        for origin in rng.origins(520)
    ]
    return {
        "planned_tasks": tasks,
        "capture_jobs": jobs,
        "result_files": files,
        "result_locations": locations,
    }


def _generate_data_file(rng: _FleetRandom, table: str) -> bytes | None:
    pick = rng.choice
    generators = {
        "file_id": lambda: rng.identifier(1, 30),
        "task_id": lambda: rng.identifier(2, 20),
        "job_id": lambda: rng.identifier(3, 10),
        "file_name": lambda: pick([pick(TITLES), _make_guid(2, rng.randrange(20))]),
        "file_size": lambda: pick(SIZES),
        "location_path": lambda: pick(FOLDERS) + "v" + pick(FILE_EXTENSIONS),
        "job_status": lambda: pick(STATUSES),
        "duration_tc": lambda: pick(DURATIONS),
        "title": lambda: pick(TITLES),
    }
    lines = []
    for _ in range(rng.randrange(3, 12)):
        fields = [
            pick(["", "x", "NULL", '"', "a\x85b\N{LINE SEPARATOR}c\fd"])
            for _ in range(LAYOUTS[table][-1].position + 1)
        ]
        for position, _, name in LAYOUTS[table]:
            fields[position] = generators.get(name, lambda: pick(TIMECODES))() or ""
        line = "|".join(fields)
        lines.append(
            pick(
                [line + "|"] * 12
                + [
                    line,
                    line + "|NA",
                    line + "|a||b|",
                    line[:9],
                    "",
                    " \t",
                    NBSP,
                    "NA",
                    "|",
                ]
            )
        )
    text = pick([BOM, BOM, "", BOM * 2]) + "".join(
        line + pick(["\r\n"] * 4 + ["\n", "\r"]) for line in lines
    )
    corrupted_variants = [
        text.rstrip().encode(),
        text.encode("utf-16"),
        text.encode() + b"\xc3",
        BOM.encode() + b" \r\n",
        b"",
        None,
    ]
    return pick([text.encode()] * 18 + corrupted_variants)


def _generate_schema_file(rng: _FleetRandom, table: str) -> bytes | None:
    names = [f"Extra {position}" for position in range(LAYOUTS[table][-1].position + 1)]
    for position, name, _ in LAYOUTS[table]:
        names[position] = name
    names = rng.choice(
        [
            names,
            names,
            [" Novo ", *names],
            names[::-1] + names,
            [name.lower() for name in names],
            [],
        ]
    )
    types = [
        "int",
        "nvarchar(64)",
        "numeric(5,2)",
        "(7)",
        "x(007)",
        f"image({'9' * 19})",
        "a(1)(2)",
        "int,",
    ] * 4 + [""]
    lines = [
        f"create table {table} (",
        *[f"  {name} {rng.choice(types)}," for name in names],
        "",
        ");",
        " ",
    ]
    content = (BOM + "\r\n".join(lines)).encode()
    return rng.choice([content] * 8 + [content[:-8], content + b"\xff", None])


def _generate_dump(rng: _FleetRandom) -> dict[str, bytes | None]:
    entries = {"unl/Channels.unl": b"1|a|\r\n2|b|c|\r\n"}
    for table in LAYOUTS:
        file_names = [f"{table}.unl"] * 6 + [
            f"{table.lower()}.unl",
            f"{table}History.unl",
            f"old/{table.lower()}_1.unl",
        ]
        for name in rng.sample(
            [
                *file_names,
                f"{table}.UNL",
                f"{table}.unl.bak",
                f"{table} - Cópia+1%.unl",
            ],
            2,
        ):
            entries[f"unl/{name}"] = _generate_data_file(rng, table)
        entries[f"tables/{table}.txt"] = _generate_schema_file(rng, table)
    return entries


def _generate_deliveries(rng: _FleetRandom) -> dict[str, list[dict]]:
    dumps = [
        "cap-1-2025-03-09",
        "cap-1-2025-03-16",
        "cap-1-2025-02-30",
        "São 2-2025-04-20",
        "a/b-2025-03-17",
        "solto",
    ]
    files = {
        f"{dump}/{name}": content
        for dump in dumps
        for name, content in _generate_dump(rng).items()
    }
    files |= {
        "jobs.unl": _generate_data_file(rng, "Jobs"),
        "leia-me": b"",
        "vazio/unl/Jobs.unl": b"",
        "vazio/unl/jobs.unl": b"1|",
    }

    def generate_archive(compression: int = 8) -> bytes:
        entries = [
            (name.replace("/", rng.choice("/\\")), content or b"")
            for name, content in _generate_dump(rng).items()
        ]
        edge_case_entries = [
            ("unl/", b""),
            ("tables\\", b""),
            ("/etc/Jobs.unl", b"1|"),
            ("unl\\..\\Jobs.unl", b"1|"),
            ("a..b", b""),
        ]
        return zipped(
            [("unl\\Channels.unl", b"superseded"), *entries, *edge_case_entries],
            compression,
        )

    archives = [
        *[("cap-1-2025-03-24.zip", generate_archive()) for _ in range(4)],
        ("cap-1-2025-03-24.zip", generate_archive()[:-30]),
        (
            "cap-1-2025-04-01.zip",
            generate_archive(compression=0).replace(b"2|b|c|", b"2|b|X|"),
        ),
        *[("cap-1-2025-04-08.zip", content) for content in (None, b"", b"not a zip")],
        ("São 2-2025-03-11.zip", generate_archive(compression=0)),
        ("vazio-2025-03-11.zip", zipped([])),
        ("nobody-2025-03-11-2025-03-12.zip", generate_archive(compression=12)),
        *[
            (name, generate_archive())
            for name in (
                "cap-1-2025-02-30.zip",
                "-2025-03-11.zip",
                "cap-1-2025-03-11.ZIP",
            )
        ],
        *[
            (name, zipped([]))
            for name in (
                "a/b-2025-03-11.zip",
                "cap-1-2025-03-11.zip\n",
                "cap-1-0000-01-01.zip",
            )
        ],
        ("copia.zip", None),
    ]
    archive_ids = rng.sample(range(100), len(archives))
    return {
        "dump_files": [
            {
                "file_path": path,
                "received_at": datetime(2025, 4, 1),
                "file_bytes": content,
            }
            for path, content in files.items()
        ],
        "dump_archives": [
            {
                "archive_id": archive_id,
                "archive_name": name,
                "received_at": datetime(2025, 4, 1 + index // 2),
                "zip_bytes": content,
            }
            for index, (archive_id, (name, content)) in enumerate(
                zip(archive_ids, archives, strict=True)
            )
        ],
    }


def _generate_catalog(rng: _FleetRandom) -> dict[str, list[dict]]:
    tables, columns = [], []
    for server_id in [-3, 1, 2, 5_000_000_000, 77, 78]:
        for table in [*LAYOUTS, "jobs", "Presets", "../100% fora" + "a" * 300]:
            key = {"server_id": server_id, "table_name": table}
            if rng.random() < 0.9:
                tables.append(
                    key | {"table_type": rng.choice(["TABLE"] * 10 + ["VIEW", "table"])}
                )
            layout = {position: name for position, name, _ in LAYOUTS.get(table, ())}
            names = [
                layout.get(position, f"Campo {position}")
                for position in range(max(layout, default=1) + 1)
            ]
            names = rng.choice(
                [names] * 3 + [["ID", *names, "Id"], names[::-1], names[:-1], []]
            )
            for position, name in enumerate(names):
                data_type, max_length = rng.choice(
                    [("nvarchar", 64)] * 40
                    + [
                        (None, None),
                        (None, 5),
                        ("image", 2**31),
                        ("ntext", 2**31 - 1),
                        ("x", -1),
                    ]
                )
                column = {"ordinal_position": 3 * position + 1, "column_name": name}
                columns.append(
                    key | column | {"data_type": data_type, "max_length": max_length}
                )
    rng.shuffle(columns)
    return {"source_tables": tables, "source_columns": columns}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every fleet table, keyed by table name."""
    rng = _FleetRandom(seed)
    servers = [
        (1, "cap-1", "norte"),
        (2, "São 2", "norte"),
        (-3, "10", None),
        (77, "a/b", "sul"),
        (78, "mudo", "sul"),
    ]
    rules = [
        ("MXF", "\\Ingest\\Master\\"),
        ("MXF", "/100%_a/"),
        ("MP4", "\\live\\"),
        ("MP4", "\\mam\\"),
        ("MP4", "\\mam\\"),
    ]
    return {
        **_generate_records(rng),
        **_generate_deliveries(rng),
        **_generate_catalog(rng),
        "capture_servers": [
            {
                "server_id": server_id,
                "client_name": client,
                "site_name": site,
                "delivery": "database",
            }
            for server_id, client, site in servers
        ],
        "routing_rules": [
            {"rule_id": 9 - index, "codec": codec, "allowed_dir": folder}
            for index, (codec, folder) in enumerate(rules)
        ],
    }
