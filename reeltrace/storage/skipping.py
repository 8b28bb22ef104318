"""A Parquet layout optimized for data skipping on key lookups.

Rows are sorted by a hash of their key and stored in small row groups, each with a Bloom filter on that hash. A lookup
pushes its key hashes down to the scan, and Parquet skips row groups based on min/max statistics and Bloom filters.
The number of row groups grows with the table, so unlike a fixed set of buckets they are not all read by every batch.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.joins import null_safe_semi_join
from reeltrace.operators.rows import union_by_name
from reeltrace.storage.filesystem import Folder
from reeltrace.storage.versions import read_folders

KEY_HASH = "key_hash"
GROUP_ROWS = 8192

# Parquet probes a row group's Bloom filter with every lookup hash, so this must be far below 1 / batch size.
_FALSE_POSITIVE_RATE = 1e-6

_TYPICAL_ROW_BYTES = 40
_CELLS_PER_GROUP = 64
_MASKS_PER_GROUP = 256
_MAX_CELL_BITS = 20
_MAX_RANGES = 32


def write_sorted(rows: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Write ``rows`` to a new ``folder`` for lookups by ``keys``, sorted on an added ``KEY_HASH`` without a shuffle."""
    write_options = {
        # Keys are mostly hexadecimal strings, which Snappy fails to compress.
        "compression": "zstd",
        "parquet.block.row.count.limit": GROUP_ROWS,
        f"parquet.enable.dictionary#{KEY_HASH}": False,
        f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
        f"parquet.bloom.filter.expected.ndv#{KEY_HASH}": GROUP_ROWS,
        f"parquet.bloom.filter.fpp#{KEY_HASH}": _FALSE_POSITIVE_RATE,
    }
    rows.withColumn(KEY_HASH, F.xxhash64(*keys)).sortWithinPartitions(
        KEY_HASH
    ).write.options(**write_options).parquet(folder)


@dataclass(frozen=True)
class SortedRows:
    """Rows written by ``write_sorted``, with an estimated row group count in ``row_groups``."""

    rows: DataFrame
    row_groups: int

    @classmethod
    def read(cls, spark: SparkSession, schema: str, folders: list[str]) -> "SortedRows":
        """Read the rows in ``folders``. ``schema`` must not include the hash column."""
        stored_bytes = sum(Folder(spark, folder).size_of("") for folder in folders)
        row_groups = len(folders) + stored_bytes // (GROUP_ROWS * _TYPICAL_ROW_BYTES)
        return cls(
            read_folders(spark, f"{schema}, {KEY_HASH} bigint", folders), row_groups
        )

    def __add__(self, other: "SortedRows") -> "SortedRows":
        """Union two tables with the same key, so that one lookup covers both."""
        return SortedRows(
            union_by_name([self.rows, other.rows]), self.row_groups + other.row_groups
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, which must have the key columns in order and is evaluated twice."""
        rows = (
            null_safe_semi_join(self.candidates(keys), keys)
            if self.row_groups
            else self.rows
        )
        return rows.drop(KEY_HASH)

    def covering(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows from ``matching`` without shuffling the table.

        Use this before a join or aggregation on the key to avoid shuffling the rows twice. Each lookup hash sets one
        bit in its cell's bitmask. There are a few bits per stored row, so false positives scale with the batch size,
        not the table size. The bitmasks are broadcast and capped at about a million, regardless of the number of keys.
        """
        if not self.row_groups:
            return self.rows.drop(KEY_HASH)
        cell = F.shiftright(KEY_HASH, self._shift(_MASKS_PER_GROUP))
        bit = F.expr(f"shiftleft(1L, int({KEY_HASH} & 63))")
        hashes_df = keys.select(F.xxhash64(*keys.columns).alias(KEY_HASH))
        masks_df = hashes_df.groupBy(cell.alias("_cell")).agg(
            F.bit_or(bit).alias("_mask")
        )
        join_condition = (cell == F.col("_cell")) & (
            bit.bitwiseAND(F.col("_mask")) != 0
        )
        return (
            self.candidates(keys)
            .join(F.broadcast(masks_df), join_condition, "left_semi")
            .drop(KEY_HASH)
        )

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return the rows that pass the pushed-down hash filter: all matches for ``keys``, plus any false positives.

        The hash space is divided into cells, many per row group and at most about a million. Only one row per cell is
        collected to the driver, regardless of the number of keys.
        """
        shift = self._shift(_CELLS_PER_GROUP)
        cells = keys.select(F.xxhash64(*keys.columns).alias("wanted")).groupBy(
            F.shiftright("wanted", shift)
        )
        cells = cells.agg(F.expr("if(min(wanted) = max(wanted), min(wanted), NULL)"))
        return self.rows.where(build_hash_filter(dict(cells.collect()), shift))

    def _shift(self, cells_per_group: int) -> int:
        return 64 - min(
            (self.row_groups * cells_per_group).bit_length(), _MAX_CELL_BITS
        )


def build_hash_filter(cells: dict[int, int | None], shift: int) -> str:
    """Build a SQL predicate that matches every lookup hash.

    ``cells`` maps ``hash >> shift`` to the cell's only hash, or to None if it has several. Single hashes go into an IN
    list, and multi-hash cells become ranges. Ranges are merged across the smallest gaps until at most ``_MAX_RANGES``
    remain, covering any hashes in between. The predicate stays small but becomes less selective for denser batches.
    """
    dense_cells = sorted(cell for cell, key_hash in cells.items() if key_hash is None)
    gaps = [
        (end, start)
        for end, start in itertools.pairwise(dense_cells)
        if start > end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [*dense_cells[:1], *itertools.chain(*widest_gaps), *dense_cells[-1:]]
    ranges = [
        range(first, last + 1)
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    ]

    predicates = [
        f"({KEY_HASH} >= {r.start << shift}L AND {KEY_HASH} <= {(r.stop << shift) - 1}L)"
        for r in ranges
    ]
    if single_hashes := sorted(
        key_hash
        for cell, key_hash in cells.items()
        if not any(cell in r for r in ranges)
    ):
        predicates.append(
            f"{KEY_HASH} IN ({', '.join(f'{key_hash}L' for key_hash in single_hashes)})"
        )
    return " OR ".join(predicates) or "false"
