"""A merge-on-read table whose upsert cost scales with the batch size, not the table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltrace.operators.rows import last_per_key
from reeltrace.storage.skipping import SortedRows, write_sorted
from reeltrace.storage.versions import Version, Versions, read_folders


class MergedTable:
    """A table with one row per key, stored as Parquet segments that are compacted as they accumulate.

    Keys are GUIDs, so a sizeable batch touches every file of the table, and copy-on-write would rewrite all of them.
    A merge therefore writes only the batch, and a read combines the few segments that have not been compacted yet.
    For a table that serves key lookups, pass the lookup columns as ``sort_by``; see ``skipping``.

    ``combine`` reduces rows to one per key. It must be commutative, associative and idempotent, like "keep the highest
    ``row_seq``". Batches can then arrive in any order and be replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_at: int = 4,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._combine = combine
        self._fold_at = fold_at
        self._sort_by = sort_by

    @classmethod
    def keeping_last(
        cls,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: list[str],
        order_by: str,
        **options,
    ):
        """Create a table that keeps the row with the highest ``order_by`` value for each key."""
        return cls(
            spark, root, schema, lambda df: last_per_key(df, keys, order_by), **options
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Atomically upsert ``df``, which must have the table's columns. Return the batch with one row per key."""
        with self._versions.draft() as folder:
            self._write(self._combine(df.selectExpr(*self._columns)), folder)
        if segments_to_compact := self._versions.due_for_folding(self._fold_at):
            self._fold(segments_to_compact)
        return read_folders(self._spark, self._schema, [folder])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``matching``, which must have the ``sort_by`` columns."""
        segments = self._versions.live()
        df = (
            self._rows(segments)
            if matching is None
            else self.segments().matching(matching.select(*self._sort_by))
        )
        return self._combine(df) if len(segments) > 1 else df

    def segments(self) -> SortedRows:
        """Return a snapshot of the stored rows, at most one per segment and key. Later merges do not affect it."""
        return SortedRows.read(
            self._spark,
            self._schema,
            [segment.uri for segment in self._versions.live()],
        )

    def compact(self) -> None:
        """Compact the table into a single segment, which any Parquet reader can read directly."""
        segments = self._versions.live()
        if len(segments) > 1:
            self._fold(segments)

    def _rows(self, segments: list[Version]) -> DataFrame:
        return read_folders(
            self._spark, self._schema, [segment.uri for segment in segments]
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        if self._sort_by:
            write_sorted(df, self._sort_by, folder)
        else:
            df.write.parquet(folder)

    def _fold(self, segments: list[Version]) -> None:
        df = self._combine(self._rows(segments))
        if self._sort_by:
            # Compacted segments hold most of the rows and live longest, so range partitioning is worth the shuffle.
            df = df.repartitionByRange(F.xxhash64(*self._sort_by), *df.columns)
        with self._versions.draft(replaces_from=segments[0].number) as folder:
            self._write(df, folder)
