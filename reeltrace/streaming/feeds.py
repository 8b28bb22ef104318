"""Read the fleet's tables as streams, and run checkpointed streaming queries."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reeltrace.session import apply_default_settings, run_concurrently, tune_session
from reeltrace.sources.tables import SCHEMAS, FleetTables
from reeltrace.storage.filesystem import Folder, parquet_writer
from reeltrace.storage.scratch import scratch_folder

FILES_PER_INCREMENT = 1000
read_table_stream = 3

# State never expires, so store it off-heap in RocksDB and checkpoint only the changes from each micro-batch.
replay_tables = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch(
    spark: SparkSession, landing_dir: str, table: str, files: int = FILES_PER_INCREMENT
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir/TABLE.parquet``, at most ``files`` per micro-batch."""
    tune_session(spark)
    # By default Spark ignores files modified more than a week before the newest one, which could skip late deliveries.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files, maxFileAge="36500d"
    )
    # The braces make the path a glob pattern, so the folder does not have to exist before its first file arrives.
    return reader.parquet(f"{landing_dir}/{{{table}}}.parquet")


def replay(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    increments: int = read_table_stream,
) -> list[DataFrame]:
    """Replay static tables as streams, emitting each row once.

    Rows are split by hash into ``increments`` micro-batches, regardless of event time or load order.
    """
    fleet = FleetTables(spark, data_dir)
    landing_dir = scratch_folder(spark, "landing")

    def stage_as_stream(table: str) -> DataFrame:
        df = fleet.table(table)
        folder = f"{landing_dir}/{table}.parquet"
        # One scan per micro-batch avoids shuffling the table and keeps similar rows together for better compression.
        for batch_index in range(increments):
            batch_df = df.where(
                F.pmod(F.hash(df.columns[0]), increments) == batch_index
            )
            parquet_writer(batch_df).parquet(folder, mode="append", compression="zstd")
        num_files = len(Folder(spark, folder).glob("*.parquet"))
        return watch(spark, landing_dir, table, math.ceil(num_files / increments))

    return run_concurrently(
        spark, [partial(stage_as_stream, table) for table in tables]
    )


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> None:
    """Process all available data and stop, or keep running if ``every`` is a trigger interval like ``"1 minute"``."""
    apply_default_settings(spark, replay_tables)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()
