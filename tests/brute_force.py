"""Brute-force reference implementations of logic that SQL cannot express."""

import io
import os
import re
import sqlite3
import zipfile
from collections.abc import Iterable
from contextlib import closing, suppress
from datetime import date


def edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance between two strings, or some value above ``limit`` if it exceeds the limit."""
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left or not right:
        return len(left + right)
    if limit == 0 or abs(len(left) - len(right)) > limit:
        return limit + 1
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the undirected graph defined by ``edges``."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def _entries(content: bytes | None) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        entries = [
            (entry.filename.replace("\\", "/"), archive.read(entry))
            for entry in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return None
    return [(name, data) for name, data in entries if not name.endswith("/")]


def parse_iso_date(text: str) -> date | None:
    """Parse ``text`` as a yyyy-mm-dd date, returning None if it is invalid."""
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def classify_archives(archives: list[dict]) -> list[dict]:
    """Return each archive with its ``entries``, ``client_name``, ``dump_date`` and ``state`` added."""
    classified, seen_names = [], set()
    for archive in sorted(
        archives, key=lambda row: (row["received_at"], row["archive_id"]), reverse=True
    ):
        name = archive["archive_name"]
        entries = _entries(archive["zip_bytes"])
        match = re.fullmatch(r"([^/\\]+)-(.{10})\.zip", name)
        dump_date = match and parse_iso_date(match[2])
        if entries is None or dump_date is None:
            state = "corrupt" if entries is None else "misnamed"
        else:
            state = "replaced" if name in seen_names else "current"
            seen_names.add(name)
        classified.append(
            archive
            | {
                "entries": entries,
                "client_name": dump_date and match[1],
                "dump_date": dump_date,
                "state": state,
            }
        )
    return classified


def unpacked_files(archives: list[dict]) -> list[dict]:
    """Return the files of the current archives as rows of the dump files table, each with its ``archive_id``."""
    files = {}
    for archive in classify_archives(archives):
        for name, data in archive["entries"] if archive["state"] == "current" else []:
            if not name.startswith("/") and "/../" not in f"/{name}/":
                path = f"{archive['archive_name'][:-4]}/{name}"
                files[path] = archive | {"file_path": path, "file_bytes": data}
    return list(files.values())


def read_sqlite_tables(content: bytes | None) -> dict[str, list[dict]]:
    """Return the rows of each fully readable user table in a SQLite file, as dicts keyed by lower-case column name."""
    tables = {}
    with closing(sqlite3.connect(":memory:")) as connection, suppress(sqlite3.Error):
        connection.deserialize(content or b"no database")
        for (name,) in connection.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        ).fetchall():
            with suppress(sqlite3.Error):
                cursor = connection.execute(f'SELECT * FROM "{name}"')
                columns = [column[0].lower() for column in cursor.description]
                tables[name] = [dict(zip(columns, row, strict=True)) for row in cursor]
    return {
        name: rows for name, rows in tables.items() if not name.startswith("sqlite_")
    }
