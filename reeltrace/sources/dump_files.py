"""Normalize dump files from any source into text chunks, the dump reader's input format.

Each chunk contains complete lines and the file-level metadata needed to parse them, so any task can process it
independently. A small file has a single chunk.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrace.functions.base import column_function, bind_once
from reeltrace.functions.unl import (
    SEPARATOR,
    decode,
    first_filled_line,
    null_if_missing,
    split_lines,
    without_byte_order_mark,
)
from reeltrace.operators.rows import spread
from reeltrace.storage.scratch import materialize

CHUNK_BYTES = 8 * 1024 * 1024

# A file's skip reason or, if it is not skipped, the field count of its first line and the number of fields to keep.
SHAPE_COLUMNS = ("skipped", "file_width", "kept_fields")

_FAULT_SQL = (
    "CASE WHEN file_bytes IS NULL THEN 'unreadable' WHEN %s THEN 'bad_encoding' END"
)
_ROW_BYTES = 256


@dataclass(frozen=True)
class DumpFiles:
    """Dump files stored one per row in ``rows``, with ``file_path`` and ``file_bytes`` (null if unreadable).

    Any other columns are file metadata and are propagated to the file's lines.
    """

    rows: DataFrame
    piece_bytes: int = CHUNK_BYTES

    @staticmethod
    def from_table(
        dump_files: DataFrame, piece_bytes: int = CHUNK_BYTES
    ) -> "DumpFiles":
        """Create an instance from a table with one row per file."""
        return DumpFiles(dump_files.select("file_path", "file_bytes"), piece_bytes)

    @staticmethod
    def from_pieces(chunks: DataFrame, *metadata_cols: str) -> "DumpFiles":
        """Create an instance from a materialized table of files already split at line boundaries.

        ``piece`` orders a file's chunks starting at 0, and ``is_last`` marks the final one. ``metadata_cols`` names
        the columns to propagate.
        """
        return _ChunkedFiles(
            chunks.select("file_path", *metadata_cols, "piece", "is_last", "file_bytes")
        )

    @property
    def whole(self) -> DataFrame:
        """The files whose full content is in a single row, which is always the case for schema files."""
        return self.rows

    @property
    def described(self) -> list[str]:
        """The names of the file metadata columns, including ``file_path``."""
        return [name for name in self.whole.columns if name != "file_bytes"]

    def paths(self) -> DataFrame:
        """Return one row per file with its ``file_path``."""
        return self.rows.select("file_path")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "DumpFiles":
        """Apply ``func``, which filters files or adds metadata based on their path."""
        return replace(self, rows=func(self.rows))

    def pieces(self) -> DataFrame:
        """Return each chunk's ``text`` and ``lines_before``, with its file's ``SHAPE_COLUMNS`` and metadata columns.

        A skipped file has exactly one chunk with null text, and no other text. The task that scans a file only splits
        it; the chunks are then repartitioned across all tasks.
        """
        decoded = self.rows.withColumn(
            "texts", _texts("file_bytes", self.piece_bytes)
        ).withColumns(
            {
                "fault": F.expr(_FAULT_SQL % "exists(texts, text -> text IS NULL)"),
                "head": _first_nonblank_line("texts"),
                "line_ends": _count_line_breaks_except_last_chunk("texts"),
            }
        )
        chunks = _with_shape(decoded).selectExpr(
            "*", "posexplode_outer(nvl2(skipped, NULL, texts)) AS (piece, text)"
        )
        offset_sql = "aggregate(slice(line_ends, 1, piece), 0L, (total, count) -> total + count) AS lines_before"
        return spread(
            chunks.selectExpr(*self.described, *SHAPE_COLUMNS, offset_sql, "text"),
            "file_path",
            "lines_before",
        )


class _ChunkedFiles(DumpFiles):
    """Dump files whose ``rows`` are materialized chunks. Cross-chunk metadata comes from one summary row per chunk."""

    @property
    def whole(self) -> DataFrame:
        return self.rows.where("piece = 0 AND is_last").drop("piece", "is_last")

    def paths(self) -> DataFrame:
        return self.rows.where("piece = 0").select("file_path")

    def pieces(self) -> DataFrame:
        content = F.when(
            F.col("piece") == 0, without_byte_order_mark("file_bytes")
        ).otherwise(F.col("file_bytes"))
        decoded = self.rows.withColumn("text", decode(content)).withColumns(
            {
                "fault": F.expr(_FAULT_SQL % "text IS NULL"),
                "head": first_filled_line("text"),
                "lines_before": F.expr("0L"),
            }
        )
        running_window = Window.partitionBy("file_path").orderBy("piece")
        file_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        file_context = F.struct(
            F.max("fault").over(file_window).alias("fault"),
            F.first(F.expr("nullif(head, '')"), ignorenulls=True)
            .over(file_window)
            .alias("head"),
            (F.sum("line_ends").over(running_window) - F.col("line_ends")).alias(
                "lines_before"
            ),
        )
        multi_chunk_rows = decoded.where("piece > 0 OR NOT is_last").withColumn(
            "line_ends", _count_line_breaks("text")
        )
        chunk_metadata = materialize(
            multi_chunk_rows.select("file_path", "piece", file_context.alias("in_file"))
        )
        enriched = decoded.join(
            chunk_metadata, ["file_path", "piece"], "left"
        ).withColumns(
            {
                name: F.coalesce(f"in_file.{name}", name)
                for name in ("fault", "head", "lines_before")
            }
        )
        text_sql = (
            "CASE WHEN skipped IS NULL THEN text WHEN piece > 0 THEN '' END AS text"
        )
        return _with_shape(enriched).selectExpr(
            *self.described, *SHAPE_COLUMNS, "lines_before", text_sql
        )


def split_at_line_boundaries(
    stream: BinaryIO, piece_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(chunk, is_last)`` pairs from ``stream``, each chunk holding about ``piece_bytes`` of complete lines."""
    buffer = stream.read(piece_bytes)
    while block := stream.read(piece_bytes):
        # A trailing CR may be the first half of a CRLF.
        boundary = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        if boundary:
            yield buffer[:boundary], False
        buffer = buffer[boundary:] + block
    yield buffer, True


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``rows`` into Arrow batches, flushing when row overhead plus any ``file_bytes`` reaches ``CHUNK_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("file_bytes") or b"") + _ROW_BYTES
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


@column_function
def _texts(file_bytes: Column, piece_bytes: int) -> Column:
    """Split a file after the first line break from each multiple of ``piece_bytes``. Invalid UTF-8 chunks are null."""

    def split_into_chunks(content: Column) -> Column:
        end = F.coalesce(F.length(content), F.lit(0)) + 1

        def find_chunk_start(pos: Column) -> Column:
            # Latin-1 decodes any byte to exactly one character, so character and byte positions match.
            lookahead = F.decode(
                F.substring(content, pos, piece_bytes + 1), "ISO-8859-1"
            )
            match_pos = F.regexp_instr(lookahead, F.lit(r"\n|\r(?=[^\n])"))
            return F.when(pos == 1, pos).otherwise(
                bind_once(match_pos, lambda offset: F.when(offset > 0, pos + offset))
            )

        def decode_chunks(starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, F.size(starts)), end)
            return F.zip_with(
                starts,
                ends,
                lambda start, stop: decode(F.substring(content, start, stop - start)),
            )

        starts = F.transform(
            F.sequence(F.lit(1), end, F.lit(piece_bytes)), find_chunk_start
        )
        return bind_once(F.array_distinct(F.array_compact(starts)), decode_chunks)

    # Bind once, because each reference to a binary column inside a lambda would copy the whole file.
    return bind_once(without_byte_order_mark(file_bytes), split_into_chunks)


@column_function
def _first_nonblank_line(texts: Column) -> Column:
    return F.aggregate(
        texts,
        F.lit(""),
        lambda acc, text: F.when(acc != "", acc).otherwise(first_filled_line(text)),
    )


@column_function
def _count_line_breaks(text: Column) -> Column:
    return F.array_size(split_lines(text)) - 1


@column_function
def _count_line_breaks_except_last_chunk(texts: Column) -> Column:
    return F.transform(
        F.slice(texts, 1, F.size(texts) - 1), lambda text: _count_line_breaks(text)
    )


def _with_shape(df: DataFrame) -> DataFrame:
    """Derive ``SHAPE_COLUMNS`` from ``head``, the first non-blank line. Files with a ``fault`` are marked skipped."""
    ends_in_null = null_if_missing("last_field").isNull().cast("int")
    return (
        df.selectExpr("*", "coalesce(fault, if(head != '', NULL, 'empty')) AS skipped")
        .selectExpr(
            "*",
            f"substring_index(head, '{SEPARATOR}', -1) AS last_field",
            f"if(skipped IS NULL, length(head) - length(replace(head, '{SEPARATOR}')) + 1, NULL) AS file_width",
        )
        .withColumn("kept_fields", F.col("file_width") - ends_in_null)
    )
