"""Streaming ingestion of zipped dumps into the four record tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.archives import ArchiveStore
from reeltrace.dumps.deliveries import IS_CURRENT
from reeltrace.dumps.lines import REJECT_COLUMNS
from reeltrace.dumps.loading import BOUND_SCHEMA, QUARANTINE, bind_dumps
from reeltrace.functions.unl import parse_dump_name
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.layouts import LAYOUTS
from reeltrace.storage.scratch import materialize, scratch_folder, scratch_scope
from reeltrace.streaming.feeds import replay, run_stream

_DUMP_KEY = ("client_name", "dump_date")
_LINEAGE_COLUMNS = (*_DUMP_KEY, "archive_id", "file_path", "line_no")
_SCHEMA = f"client_name string, dump_date date, archive_id bigint, {BOUND_SCHEMA}"


def open_ingest_store(spark: SparkSession, output: str) -> ArchiveStore:
    """Open the record tables and quarantine at ``output``, partitioned by dump date and sorted by table and client."""
    return ArchiveStore(
        spark,
        output,
        _SCHEMA,
        ["dump_date"],
        ["destination", "client_name", "file_path", "line_no"],
    )


def ingest_archives(
    archives_df: DataFrame, output: str, every: str | None = None
) -> ArchiveStore:
    """Ingest a stream of archives into the store at ``output``.

    For each dump, the latest received archive takes precedence regardless of read order. No archive is loaded twice.
    """
    spark = archives_df.sparkSession
    store = open_ingest_store(spark, output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            store.add(batch_df, bound_rows)

    run_stream(
        spark, archives_df.writeStream.foreachBatch(process_batch), output, every
    )
    return store


def bound_rows(unpacked: DataFrame) -> DataFrame:
    """Parse the ``.unl`` files in ``unpacked`` into rows for the store returned by ``open_ingest_store``."""
    dump = parse_dump_name(F.substring_index("file_path", "/", 1))
    files_df = unpacked.where("endswith(file_path, '.unl')").withColumns(
        {name: dump[name] for name in _DUMP_KEY}
    )
    return bind_dumps(
        DumpFiles.from_pieces(materialize(files_df), *_DUMP_KEY, "archive_id")
    ).staged


def read_ingested_table(store: ArchiveStore, name: str) -> DataFrame:
    """Read the record table ``name`` as loaded from the current archives."""
    return (
        store.rows()
        .where(F.col("destination") == name)
        .select(*_LINEAGE_COLUMNS, *(binding.name for binding in LAYOUTS[name]))
    )


def read_ingested_rejects(store: ArchiveStore) -> DataFrame:
    """Read the quarantined rows of the current archives: skipped entries and lines with too many fields."""
    return (
        store.rows()
        .where(F.col("destination") == QUARANTINE)
        .select(*_LINEAGE_COLUMNS, *REJECT_COLUMNS)
    )


def count_ingested_rows(store: ArchiveStore) -> DataFrame:
    """Count the stored rows for each current archive and record table."""
    counts_df = (
        store.rows()
        .groupBy("archive_id", F.expr("destination AS table_name"))
        .agg(F.expr("count(*) loaded_rows"))
    )
    expected_df = (
        store.register()
        .where(IS_CURRENT)
        .withColumn("table_name", F.explode(F.lit(list(LAYOUTS))))
    )
    return expected_df.join(counts_df, ["archive_id", "table_name"], "left").selectExpr(
        *_DUMP_KEY,
        "table_name",
        "archive_id",
        "coalesce(loaded_rows, 0) AS loaded_rows",
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered archives as a stream, and return the row counts per dump and record table."""
    (archives_df,) = replay(spark, data_dir, "dump_archives")
    return count_ingested_rows(
        ingest_archives(archives_df, scratch_folder(spark, "ingested"))
    )
