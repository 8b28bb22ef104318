"""Versioned outputs that are replaced atomically, without modifying the data that readers are using.

Spark's ``overwrite`` empties a folder before it writes, so a failed run would destroy the last good result. Instead,
each run writes a new numbered folder and then commits a journal entry listing the live folders. Readers use the latest
entry, so read cost does not grow with the history. No folder is renamed, so this also works on object stores.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltrace.errors import MissingInputError
from reeltrace.operators.rows import empty_dataframe, union_by_name
from reeltrace.session import run_concurrently
from reeltrace.storage.filesystem import Folder
from reeltrace.storage.journal import Journal

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A committed write."""

    number: int
    name: str
    uri: str


class Versions:
    """The numbered versions in an output folder. Supports one writer at a time; on conflict, the later commit fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, root)
        self._journal = Journal(spark, f"{self.folder.uri}/_journal")

    @contextmanager
    def draft(self, replaces_from: int | None = None) -> Iterator[str]:
        """Yield the folder for a new version, and commit it if the context exits without an error.

        The version is appended to the live versions, replacing those numbered ``replaces_from`` and higher if given.
        """
        number = self._journal.length() + 1
        first_replaced = number if replaces_from is None else replaces_from
        retained_names = [
            version.name
            for version in self._live_after(number - 1)
            if version.number < first_replaced
        ]
        name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder.uri}/{name}"
        self._journal.write(number, [*retained_names, name])

    def replacement(self) -> AbstractContextManager[str]:
        """Return a draft that replaces all previous versions."""
        return self.draft(replaces_from=0)

    def live(self) -> list[Version]:
        """Return the committed versions that have not been replaced, oldest first."""
        return self._live_after(self._journal.length())

    def latest(self) -> Version:
        """Return the most recently committed version."""
        live = self.live()
        if not live:
            raise MissingInputError(f"nothing has been published in {self.folder.uri}")
        return live[-1]

    def superseded(self) -> list[str]:
        """Return the replaced and abandoned folders, which a retention policy may delete once their readers finish."""
        live = {version.name: version.number for version in self.live()}
        latest_number = max(live.values(), default=0)
        versions = {
            name: int(match[1])
            for name in self.folder.glob("v*")
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(name))
        }
        return [
            name
            for name, number in versions.items()
            if name not in live and number <= latest_number
        ]

    def due_for_folding(self, min_versions: int, subfolder: str = "") -> list[Version]:
        """Return the latest versions that are due for compaction, or none if fewer than ``min_versions`` qualify.

        A version is compacted only when newer ones total at least half its size, so a row is rewritten O(log n) times.
        Pass ``subfolder`` if only that part of each version would be rewritten.
        """
        live = self.live()
        sizes = (
            [self.folder.size_of(f"{version.name}/{subfolder}") for version in live]
            if len(live) >= min_versions
            else []
        )
        for start in range(len(sizes) - min_versions + 1):
            if 2 * sum(sizes[start + 1 :]) >= sizes[start]:
                return live[start:]
        return []

    def _live_after(self, commit: int) -> list[Version]:
        names = self._journal.entry(commit, [])
        return [
            Version(
                int(_VERSION_FOLDER_PATTERN.fullmatch(name)[1]),
                name,
                f"{self.folder.uri}/{name}",
            )
            for name in names
        ]


def read_folders(
    spark: SparkSession, schema: StructType | str, folders: list[str]
) -> DataFrame:
    """Read the Parquet data in ``folders``, or return an empty DataFrame if the list is empty."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


def read_partitioned(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    """Like ``read_folders``, but for individually partitioned folders, which Spark cannot read in a single scan."""
    return union_by_name(
        [
            empty_dataframe(spark, schema),
            *(spark.read.schema(schema).parquet(folder) for folder in folders),
        ]
    )


def publish(rows: DataFrame, root: str, *partition_by: str) -> DataFrame:
    """Atomically replace the table at ``root`` with ``rows``, and return a DataFrame that reads the new version."""
    spark = rows.sparkSession
    with Versions(spark, root).replacement() as folder:
        rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)


def publish_tables_atomically(
    spark: SparkSession, tables: dict[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Publish several named tables in one commit, so that readers see either all the new tables or all the old ones."""
    with Versions(spark, root).replacement() as folder:
        run_concurrently(
            spark,
            [
                partial(rows.write.parquet, f"{folder}/{name}")
                for name, rows in tables.items()
            ],
        )
    return {
        name: spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        for name, rows in tables.items()
    }


def read_published(spark: SparkSession, root: str, name: str = "") -> DataFrame:
    """Read the latest table published at ``root``. ``name`` selects one of several tables published together."""
    return spark.read.parquet(f"{Versions(spark, root).latest().uri}/{name}")
