"""Exact deduplication of documents streamed from Parquet files, using only built-in Spark operators.

For each digest, Spark's RocksDB state store keeps the id and *locator* (file and row index) of the first document seen,
without expiry. Texts remain in the source files. When a later document matches a known digest, both texts are fetched
by locator and compared byte for byte, so even a hash collision cannot merge two different texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.errors import MissingInputError
from reeltrace.functions.base import any_of
from reeltrace.llm.corpus import typed_literal, broadcast_if_small
from reeltrace.operators.joins import lookup, null_safe_lookup
from reeltrace.session import apply_default_settings, tune_session
from reeltrace.storage.scratch import materialize, scratch_folder, scratch_scope
from reeltrace.storage.versions import Version, Versions, read_folders
from reeltrace.streaming.feeds import FILES_PER_INCREMENT, run_stream

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = "doc_id long, locator struct<file: string, row: long>, digest string, first_id long, variant string"
_COMPACTION_THRESHOLD = 4

# Limits on the file hash buckets and id ranges in the scan filter, regardless of how many texts a micro-batch fetches.
_FILE_HASH_BUCKETS = 65_536
_ID_RANGES = 64

# All state stores on an executor share one memory budget, regardless of partition count, and do not preallocate disk.
_BOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` in lowercase hexadecimal."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DuplicateLedger:
    """Incrementally deduplicates the files at ``source``, a directory or glob, and stores its state under ``output``.

    Ingested files must not be modified or deleted, as locators point into them. Texts are compared in full after
    ``normalize_whitespace``, so null equals the empty string. Only ``doc_id`` and ``text`` are read.
    """

    spark: SparkSession
    source: str
    output: str
    digest: Callable[[Column], Column] = sha256

    def update(
        self, every: str | None = None, files_per_increment: int = FILES_PER_INCREMENT
    ) -> None:
        """Ingest all unprocessed files and return, or keep running with the trigger interval ``every``."""
        tune_session(self.spark)
        apply_default_settings(self.spark, _BOUNDED_STATE_CONF)
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA)
        source_df = reader.options(
            maxFilesPerTrigger=files_per_increment, maxFileAge="36500d"
        ).parquet(self.source)
        new_docs = _select_with_locator(source_df).select(
            "doc_id", "locator", self.digest(F.col("text")).alias("digest")
        )
        # Order by micro-batch timestamp first, so the document stored in the state for a digest never changes.
        occurrence = F.struct(
            F.current_timestamp().alias("seen_at"), "doc_id", "locator"
        )
        state = (
            new_docs.withColumn("first", occurrence)
            .groupBy("digest")
            .agg(F.min("first").alias("first"))
        )
        changes = new_docs.unionByName(state, allowMissingColumns=True)
        run_stream(
            self.spark,
            changes.writeStream.outputMode("update").foreachBatch(self._record),
            self.output,
            every,
        )

    def entries(self) -> DataFrame:
        """Return one row per document seen: ``doc_id``, ``locator``, ``digest`` and the ``first_id`` with that digest.

        ``variant`` holds the text if it differs from that first document's (a hash collision), and is null otherwise.
        """
        return _entries(self.spark, self._segments().live())

    def groups(self) -> DataFrame:
        """Return each document with its ``digest``, duplicate ``group_size`` and the group's lowest id as ``keep_id``.

        Exactly one row per group is ``kept``. Every row counts, including repeated ones. Ties on id are broken by file
        and row, and a null id is kept only if the group has no other. The result does not depend on arrival order, and
        is empty if there are no files.
        """
        return self._grouped(self.entries()).drop("locator")

    def kept_documents(self) -> DataFrame:
        """Return the source rows that ``groups`` marks as kept, with all columns and their original text.

        Files not yet ingested by ``update`` are excluded. At least one source file must exist, but it may have no rows.
        """
        entries = self.entries()
        source_df = self.spark.read.parquet(self.source)
        rows = source_df.select(
            F.struct("*").alias("record"), _locator(source_df).alias("locator")
        )
        ingested_files = broadcast_if_small(entries.select("locator.file").distinct())
        duplicate_locators = broadcast_if_small(
            self._grouped(entries).where("NOT kept").select("locator")
        )
        ingested_rows = rows.join(
            ingested_files, F.col("locator.file") == F.col("file"), "left_semi"
        )
        return ingested_rows.join(duplicate_locators, "locator", "left_anti").select(
            "record.*"
        )

    @staticmethod
    def _grouped(entries: DataFrame) -> DataFrame:
        entries = entries.withColumn(
            "rank", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "locator")
        )
        group_keys = ["digest", "variant"]
        group_stats = entries.groupBy(*group_keys).agg(
            F.min("rank").alias("keeper"), F.count("*").alias("group_size")
        )
        return null_safe_lookup(entries, group_stats, group_keys).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "locator",
        )

    def _segments(self) -> Versions:
        return Versions(self.spark, f"{self.output}/ledger")

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger and compact the small segments before it. Replays are idempotent."""
        spark = changes.sparkSession
        segments = self._segments()
        next_batch_id = max((segment.number for segment in segments.live()), default=0)
        if next_batch_id < batch_id:
            raise MissingInputError(
                f"the ledger in {self.output} lacks earlier increments; start on a new output"
            )
        with scratch_scope(spark):
            # State is committed only when the batch is consumed, so a replayed batch must be consumed too.
            changes = materialize(changes)
            if next_batch_id > batch_id:
                return
            first_occurrences = changes.where("first IS NOT NULL").selectExpr(
                "digest", "first.doc_id AS first_id", "first.locator AS first_locator"
            )
            new_docs = materialize(
                lookup(
                    changes.where("first IS NULL").drop("first"),
                    first_occurrences,
                    "digest",
                )
            )
            collisions = self._collisions(new_docs.where("locator != first_locator"))
            entries = new_docs.join(broadcast_if_small(collisions), "locator", "left")
            segments_to_compact = segments.due_for_folding(_COMPACTION_THRESHOLD)
            with segments.draft(
                replaces_from=(
                    segments_to_compact[0].number if segments_to_compact else None
                )
            ) as folder:
                _entries(spark, segments_to_compact).unionByName(
                    entries.drop("first_locator")
                ).write.parquet(folder)

    def _collisions(self, digest_matches: DataFrame) -> DataFrame:
        """Return the ``locator`` and text (as ``variant``) of each match that differs from its digest's first text."""
        locators = digest_matches.selectExpr(
            "stack(2, doc_id, locator, first_id, first_locator) AS (doc_id, locator)"
        )
        texts = materialize(fetch_texts(self.source, locators))
        originals = texts.selectExpr("locator AS first_locator", "text AS original")
        text_pairs = lookup(
            digest_matches.join(texts, "locator", "left"), originals, "first_locator"
        )
        is_collision = "coalesce(text != original, raise_error('a file that arrived earlier has changed or gone'))"
        return text_pairs.where(is_collision).selectExpr("locator", "text AS variant")


def fetch_texts(source: str, locators: DataFrame) -> DataFrame:
    """Read ``doc_id``, ``locator`` and normalized ``text`` from ``source`` for each of ``locators(doc_id, locator)``.

    A file is opened only if its path hashes to the same bucket as a requested file. Within a file, Parquet skips row
    groups and pages outside the requested id ranges, which is most effective when files are sorted by id.
    """
    locators = broadcast_if_small(locators.select("doc_id", "locator").distinct())
    source_df = locators.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(source)
    return _select_with_locator(source_df.where(_build_pushdown_filter(locators))).join(
        locators.select("locator"), "locator", "left_semi"
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every document with the size of its exact-duplicate group and the id of the document to keep."""
    # The braces turn the path into a glob, which a streaming source accepts for a single file as well as a directory.
    ledger = DuplicateLedger(
        spark,
        f"{data_dir}/{{documents}}.parquet",
        output or scratch_folder(spark, "duplicates"),
    )
    ledger.update()
    return ledger.groups().withColumnRenamed("digest", "text_sha256")


def _entries(spark: SparkSession, segments: list[Version]) -> DataFrame:
    return read_folders(spark, _LEDGER_SCHEMA, [segment.uri for segment in segments])


def _build_pushdown_filter(locators: DataFrame) -> Column:
    """Build a bounded-size pushdown predicate that matches at least every row in ``locators``."""

    def file_bucket(path_column: str) -> Column:
        return F.pmod(F.xxhash64(path_column), F.lit(_FILE_HASH_BUCKETS))

    doc_id = F.col("doc_id")
    quantiles = F.approx_percentile(
        doc_id, [range_index / _ID_RANGES for range_index in range(1, _ID_RANGES)]
    )
    buckets, boundaries = locators.agg(
        F.collect_set(file_bucket("locator.file")), quantiles
    ).first()
    range_index = F.size(
        F.filter(
            typed_literal(boundaries or [], "array<long>"),
            lambda boundary: boundary < doc_id,
        )
    )
    ranges = (
        locators.groupBy(doc_id.isNull(), range_index)
        .agg(F.min(doc_id), F.max(doc_id))
        .take(_ID_RANGES + 1)
    )
    range_filters = [
        doc_id.isNull() if is_null_id else doc_id.between(low, high)
        for is_null_id, _, low, high in ranges
    ]
    file_filter = F.array_contains(
        typed_literal(buckets, "array<long>"), file_bucket("_metadata.file_path")
    )
    return file_filter & any_of([F.lit(False), *range_filters])


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _select_with_locator(source_df: DataFrame) -> DataFrame:
    return source_df.select(
        "doc_id",
        _locator(source_df).alias("locator"),
        normalize_whitespace(F.col("text")).alias("text"),
    )
