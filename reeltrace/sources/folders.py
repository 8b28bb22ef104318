"""Read dump files and archives from a folder.

Listing and reading both run on executors. Spark's built-in file sources would hold every path on the driver, hide
names that start with ``_`` or ``.``, ignore empty files, and either fail on an unreadable file or skip it silently.
"""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reeltrace.errors import MissingInputError
from reeltrace.operators.rows import spread, union_by_name
from reeltrace.session import tune_session
from reeltrace.sources.dump_files import CHUNK_BYTES, DumpFiles, to_arrow_batches
from reeltrace.storage.filesystem import (
    Folder,
    mounted_path,
    open_in_task,
    with_retries,
)
from reeltrace.storage.scratch import materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_SEARCH_BYTES = 64 * 1024

# Matches Hadoop checksum files and temporary files that are still being written.
_AUXILIARY_FILE_PATTERN = re.compile(r"\..*\.(crc|tmp)")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files under ``folder`` breadth-first, with ``file_path``, ``uri``, ``length`` and ``modified_at`` (UTC)."""
    tune_session(spark)
    root = Folder(spark, folder)
    if not root.has(""):
        raise MissingInputError(f"there is no folder {root.uri}")
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    levels = []
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    while not folders.isEmpty():
        levels.append(
            materialize(
                folders.mapInArrow(partial(_list_entries, root.task_uri), schema)
            )
        )
        folders = spread(
            levels[-1]
            .where("is_folder")
            .selectExpr("concat(file_path, '/') AS file_path"),
            "file_path",
        )
    files = union_by_name(levels).where("NOT is_folder")
    return files.select(
        "file_path",
        F.concat(F.lit(f"{root.uri}/"), "file_path").alias("uri"),
        "length",
        "modified_at",
    )


def read_listed_files(
    listing: DataFrame, *metadata_cols: str, piece_bytes: int = CHUNK_BYTES
) -> DumpFiles:
    """Read the files in ``listing`` (``file_path``, ``uri`` and ``length``), propagating ``metadata_cols``.

    Data files are read in parallel byte ranges of ``piece_bytes``. If any range fails, the whole file is treated as
    unreadable. Files other than data and schema files are not opened and are treated as empty.
    """
    ranges = listing.selectExpr(
        "file_path",
        *metadata_cols,
        "uri",
        "if(endswith(file_path, '.unl') OR endswith(file_path, '.txt'), length, 0) AS length",
        f"if(endswith(file_path, '.unl'), {piece_bytes}, length + 1) AS step",
    ).selectExpr("*", "explode(sequence(0, greatest(length - 1, 0) div step)) AS piece")
    schema = StructType(list(ranges.drop("uri", "length", "step").schema))
    schema.add("is_last", "boolean").add("file_bytes", "binary")
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_arrow_batches(
            (chunk for row in rows for chunk in _read_chunk(row)), arrow_schema
        )

    return DumpFiles.from_pieces(
        materialize(spread(ranges, "uri", "piece").mapInArrow(read_chunks, schema)),
        *metadata_cols,
    )


def read_dump_folder(
    spark: SparkSession, folder: str, piece_bytes: int = CHUNK_BYTES
) -> DumpFiles:
    """Read all files under ``folder``, keyed by relative path, including empty and unreadable ones."""
    return read_listed_files(list_folder(spark, folder), piece_bytes=piece_bytes)


def as_archives(listing: DataFrame) -> DataFrame:
    """Convert a file ``listing`` to archive rows, using the modification time as ``received_at``."""
    return listing.selectExpr(
        "xxhash64(file_path, length, modified_at) AS archive_id",
        "substring_index(file_path, '/', -1) AS archive_name",
        "modified_at AS received_at",
        "uri AS zip_uri",
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one archive row for each file under ``folder``."""
    return as_archives(list_folder(spark, folder))


def _list_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        {
            "file_path": folder + name,
            "is_folder": is_folder,
            "length": length,
            "modified_at": modified_ns // 1000,
        }
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        for name, is_folder, length, modified_ns in folder_entries(f"{root}/{folder}")
        if not _AUXILIARY_FILE_PATTERN.fullmatch(name)
    )
    return to_arrow_batches(entries, _ENTRY_SCHEMA)


def folder_entries(uri: str) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(name, is_folder, length, mtime_ns)`` for each direct child of a folder.

    Mounted folders are scanned lazily. For other storage, Arrow can only return the full listing at once.
    """
    if local_path := mounted_path(uri):
        with with_retries(partial(os.scandir, local_path)) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    yield entry.name, entry.is_dir(), entry.stat().st_size, entry.stat().st_mtime_ns
        return
    filesystem, path = open_in_task(uri)
    for info in with_retries(
        partial(filesystem.get_file_info, arrow_fs.FileSelector(path))
    ):
        yield info.base_name, info.type == arrow_fs.FileType.Directory, info.size or 0, info.mtime_ns or 0


def _read_chunk(row: dict) -> list[dict]:
    """Read the chunk for one byte range. Returns an empty list if no line starts within the range."""
    start = row["piece"] * row["step"]
    end = (row["piece"] + 1) * row["step"]
    try:
        content, end = with_retries(
            partial(_read_lines_starting_in, row["uri"], start, end, row["length"])
        )
    except OSError:
        content = None
    return (
        []
        if start and content == b""
        else [row | {"is_last": end >= row["length"], "file_bytes": content}]
    )


def _read_lines_starting_in(
    uri: str, start: int, end: int, length: int
) -> tuple[bytes, int]:
    if not length:
        return b"", 0
    filesystem, path = open_in_task(uri)
    with filesystem.open_input_file(path) as file:
        start, end = _find_line_start(file, start, length), _find_line_start(
            file, end, length
        )
        content = file.read_at(end - start, start)
    if len(content) < end - start:
        raise OSError(f"{uri} is shorter than when it was listed")
    return content, end


def _find_line_start(file: pa.NativeFile, offset: int, length: int) -> int:
    """Return the byte position of the first line starting at or after ``offset``, or ``length`` if there is none."""
    if offset == 0:
        return 0
    for pos in range(offset - 1, length - 1, _SEARCH_BYTES):
        if match := _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, pos)):
            return min(pos + match.end(), length)
    return length
