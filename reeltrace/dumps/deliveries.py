"""Versioned storage for rows from deliveries, such as archives or files, where newer ones can replace older ones."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import last_per_key
from reeltrace.session import run_concurrently
from reeltrace.storage.filesystem import parquet_writer
from reeltrace.storage.versions import Version, Versions, read_folders, read_partitioned

IS_CURRENT = "state = 'current'"


class DeliveryStore:
    """A registry of deliveries, plus the data rows of those that were current on arrival.

    The first column of ``registry_schema`` is the delivery key, which the data rows also contain. A delivery is
    registered with its ``state`` on arrival, and again if it later becomes ``replaced``. Reads exclude replaced rows
    immediately. Rows are partitioned by ``partition_by`` and sorted by ``cluster_by``.

    Each commit atomically adds one version folder. Folders are compacted as they accumulate, which permanently removes
    replaced rows and keeps commit cost from growing with the history.
    """

    FOLD_AT = 4

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry_schema: str,
        schema: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._register_schema = StructType.fromDDL(registry_schema)
        self._key = self._register_schema.names[0]
        self._schema = schema
        self._partition_by = list(partition_by)
        self._cluster_by = cluster_by

    def offset(self) -> int:
        """Return the latest version number, which starts at 0 and increases with every commit."""
        return max((version.number for version in self._versions.live()), default=0)

    def entries(self) -> DataFrame:
        """Return all registry entries. A delivery that was current and later replaced may have two."""
        return self._entries([version.uri for version in self._versions.live()])

    def register(self) -> DataFrame:
        """Return one row per delivery with its latest ``state``."""
        return last_per_key(self.entries(), self._key, "state")

    def rows(self) -> DataFrame:
        """Return the data rows of the current deliveries."""
        return self._current_rows(self._versions.live())

    def commit(
        self, entries: DataFrame, build_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``entries`` to the registry, and store the rows that ``build_rows`` returns for the current ones."""
        with self._versions.draft() as folder:
            self._write(entries, build_rows, folder)
        if versions_to_compact := self._versions.due_for_folding(self.FOLD_AT):
            self._fold(versions_to_compact)

    def compact(self) -> None:
        """Compact all live versions into one folder, dropping replaced rows."""
        if len(live_versions := self._versions.live()) > 1:
            self._fold(live_versions)

    def _entries(self, folders: list[str]) -> DataFrame:
        return read_folders(
            self._spark,
            self._register_schema,
            [f"{folder}/register" for folder in folders],
        )

    def _current_rows(self, versions: list[Version]) -> DataFrame:
        replaced_paths = [f"{version.uri}/replaced" for version in versions]
        replaced_ids = read_folders(
            self._spark, self._register_schema[:1], replaced_paths
        )
        df = read_partitioned(
            self._spark, self._schema, [f"{version.uri}/rows" for version in versions]
        )
        return lookup(df, replaced_ids, self._key, "left_anti").select(*df.columns)

    def _write(
        self,
        entries: DataFrame,
        build_rows: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> None:
        entries.select(*self._register_schema.names).write.parquet(f"{folder}/register")
        entries = self._entries([folder])
        # Store the few replaced ids separately so Spark knows their size and can broadcast them on read, avoiding a
        # shuffle.
        replaced_ids = entries.where("state = 'replaced'").select(self._key)
        writers = [
            partial(replaced_ids.write.parquet, f"{folder}/replaced"),
            lambda: self._write_rows(build_rows(entries.where(IS_CURRENT)), folder),
        ]
        run_concurrently(self._spark, writers)

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
            df = df.sortWithinPartitions(*self._partition_by, *self._cluster_by)
        parquet_writer(df).parquet(
            f"{folder}/rows", partitionBy=self._partition_by or None
        )

    def _fold(self, versions: list[Version]) -> None:
        with self._versions.draft(replaces_from=versions[0].number) as folder:
            entries = self._entries([version.uri for version in versions])
            self._write(entries, lambda _current: self._current_rows(versions), folder)
