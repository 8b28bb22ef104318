"""Streaming version of the main report."""

from pyspark.sql import DataFrame, SparkSession

from reeltrace.jobs.live_report import LiveReport
from reeltrace.operators.rows import union_by_name
from reeltrace.plans.report import REPORT_COLUMNS
from reeltrace.sources.layouts import LAYOUTS
from reeltrace.sources.tables import RECORD_TABLES, Records
from reeltrace.storage.scratch import scratch_folder
from reeltrace.streaming.feeds import replay, run_stream

_COLUMNS = {
    table: ["row_seq", *[binding.name for binding in bindings]]
    for table, bindings in LAYOUTS.items()
}


def maintain_report(
    streams: Records, output: str, every: str | None = None
) -> DataFrame:
    """Apply each micro-batch of the four ``streams`` to the report at ``output``, and return that report.

    The streams run as one query, so that they share one sequence of micro-batches and the report has a single writer.
    """
    spark = streams.files.sparkSession
    report = LiveReport(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            tables = {
                name: batch_df.where(f"table_name = '{name}'").select(*_COLUMNS[name])
                for name in LAYOUTS
            }
            report.apply(Records.from_tables(tables), batch_id + 1)
        finally:
            batch_df.unpersist()

    tagged_df = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", *_COLUMNS[name])
        for name, df in streams.tables().items()
    )
    run_stream(spark, tagged_df.writeStream.foreachBatch(process_batch), output, every)
    return report.read().select(*REPORT_COLUMNS)


def stream_recording_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the four record tables as streams and return the resulting live report."""
    streams = dict(
        zip(
            RECORD_TABLES, replay(spark, data_dir, *RECORD_TABLES.values()), strict=True
        )
    )
    return maintain_report(
        Records.from_tables(streams), scratch_folder(spark, "live-report")
    )
