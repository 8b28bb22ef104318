"""Corpus table schemas and DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.operators.joins import lookup
from reeltrace.session import apply_default_settings, tune_session
from reeltrace.storage.scratch import materialize, scratch_folder, scratch_scope

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def configure_corpus_session(spark: SparkSession) -> None:
    """Apply the library and corpus defaults without overriding existing session settings."""
    tune_session(spark)
    # A corpus is dominated by one large column, so vectored reads do not help and would allocate a buffer per thread.
    apply_default_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    configure_corpus_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold`` of ``num_folds``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def unit_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic value in [0, 1), so that a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def typed_literal(value: list | dict, kind: str) -> Column:
    """Convert a list or dict to one literal of SQL type ``kind``. ``lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting Python workers on the executors, as ``createDataFrame`` would."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the estimated size is at most ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the texts on the other side of the join. Larger inputs use a regular shuffle join.
    """
    materialized = materialize(rows)
    size_bytes = materialized.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (
        F.broadcast(materialized)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else materialized
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    path = scratch_folder(spark, "result")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. Rows with a null id are kept."""
    return docs.join(
        broadcast_if_small(excluded.select("doc_id")), "doc_id", "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the greatest row, in struct order, per non-null ``doc_id``. Only rows with duplicate ids are regrouped."""
    duplicate_ids = broadcast_if_small(
        docs.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_rows = lookup(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicate_ids,
        "doc_id",
        "left_semi",
    )
    deduplicated = (
        duplicate_rows.groupBy("doc_id").agg(F.max("row").alias("row")).select("row.*")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Other values are ignored, and conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
