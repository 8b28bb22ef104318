"""Incremental ingestion of a landing folder to which servers copy their dumps, as standalone ``.unl`` files or ZIPs.

Spark's file stream source tracks every seen path in a single process and never reprocesses a path. Here the paths are
tracked in a table, so their number is unbounded, and a redelivered file replaces its earlier rows.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.audit import union_records
from reeltrace.dumps.deliveries import IS_CURRENT, DeliveryStore
from reeltrace.dumps.discovery import find_shadowed_files
from reeltrace.dumps.loading import BOUND_SCHEMA, LoadedDumps, bind_dumps
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import union_by_name
from reeltrace.sources.folders import as_archives, list_folder, read_listed_files
from reeltrace.sources.tables import Records
from reeltrace.storage.scratch import materialize, scratch_scope
from reeltrace.streaming.archives import bound_rows, open_ingest_store

_FILES_SCHEMA = (
    "delivery_id string, file_path string, uri string, length bigint, modified_at timestamp_ntz, offset bigint, "
    "state string"
)
_IS_ZIP_EXPR = "endswith(lower(file_path), '.zip')"
_LINEAGE_COLUMNS = ("file_path", "line_no")


class Inbox:
    """The rows of all dumps ever ingested from ``folder``, stored at ``output``.

    A file is identified by its path, length and modification time, and each poll commits its files under a new offset.
    Ingested files may be deleted from the folder; their rows are retained.
    """

    def __init__(self, spark: SparkSession, folder: str, output: str):
        self._spark = spark
        self._folder = folder
        schema = f"delivery_id string, {BOUND_SCHEMA}"
        self._files = DeliveryStore(
            spark,
            f"{output}/files",
            _FILES_SCHEMA,
            schema,
            ["destination"],
            _LINEAGE_COLUMNS,
        )
        self._archives = open_ingest_store(spark, f"{output}/archives")

    def poll(self, settled_for: timedelta = timedelta()) -> int:
        """Ingest new and modified files, without opening any others, and return their count.

        A file modified within ``settled_for`` may still be being copied, so it is deferred to a later poll. An
        interrupted poll is safe to retry: the offset is committed last, and an archive is never loaded twice.
        """
        with scratch_scope(self._spark):
            listed_df = list_folder(self._spark, self._folder).where(
                f"endswith(file_path, '.unl') OR {_IS_ZIP_EXPR}"
            )
            if settled_for:
                listed_df = listed_df.where(
                    f"modified_at < TIMESTAMP_NTZ '{datetime.now(UTC) - settled_for:%F %T}'"
                )
            ingested_df = self.files()
            offset = self._files.offset() + 1
            new_df = listed_df.join(
                ingested_df, ["file_path", "length", "modified_at"], "left_anti"
            ).selectExpr(
                "*",
                f"concat({offset}, '/', file_path) AS delivery_id",
                f"{offset}L AS offset",
                "'current' AS state",
            )
            new_df = materialize(new_df)
            file_count, archive_count = new_df.agg(
                F.count("*"), F.count_if(F.expr(_IS_ZIP_EXPR))
            ).first()
            if archive_count:
                self._archives.add(as_archives(new_df.where(_IS_ZIP_EXPR)), bound_rows)
            if file_count:
                replaced_df = ingested_df.join(
                    new_df, "file_path", "left_semi"
                ).withColumn("state", F.lit("replaced"))
                self._files.commit(union_by_name([new_df, replaced_df]), _loose_rows)
        return file_count

    def files(self) -> DataFrame:
        """Return the latest delivery of every ingested file, with the ``offset`` of the poll that ingested it."""
        return self._files.register().where(IS_CURRENT).drop("state")

    def loose(self) -> LoadedDumps:
        """Return the lines of standalone files, excluding lower-case file names shadowed by a properly cased one."""
        shadowed_df = materialize(find_shadowed_files(self.files().select("file_path")))
        return LoadedDumps(
            lookup(self._files.rows(), shadowed_df, "file_path", "left_anti"),
            _LINEAGE_COLUMNS,
        )

    def zipped(self) -> LoadedDumps:
        """Return the lines of the current archives."""
        return LoadedDumps(self._archives.rows(), _LINEAGE_COLUMNS)

    def records(self) -> Records:
        """Return the four record tables: rows from standalone files, followed by rows from archives."""
        return union_records(self.loose(), self.zipped())


def _loose_rows(files: DataFrame) -> DataFrame:
    return bind_dumps(
        read_listed_files(files.where(f"NOT {_IS_ZIP_EXPR}"), "delivery_id")
    ).staged
