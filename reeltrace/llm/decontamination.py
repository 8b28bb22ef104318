"""Detect benchmark contamination in training documents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.llm.corpus import materialize_and_clean_up, read_table
from reeltrace.llm.positional_index import (
    build_index,
    find_phrases,
    indexed_documents,
    extract_terms,
)
from reeltrace.operators.joins import lookup
from reeltrace.storage.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_DOCUMENT_KEY = ["segment", "ordinal"]


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``terms`` per sliding window of ``window_words`` words. A shorter item is one window."""
    start_positions = f"sequence(1, greatest(1, size(words) - {window_words - 1}))"
    return (
        benchmark.select("item_id", extract_terms(F.col("text")).alias("words"))
        .where("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({start_positions}, at -> slice(words, at, {window_words}))) AS terms",
        )
    )


def measure_overlap(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap between each document in ``index`` and ``benchmark(item_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids`` (sorted as strings),
    ``spans`` (matched word ranges, end-exclusive) and ``contaminated`` (there is a match, and at least ``percent``
    percent of the words are covered). A match may contain up to ``slop`` intervening words.

    Every indexed row produces one result, even with a null or duplicate id. Null and empty texts have no words: such a
    document is clean and such an item matches nothing. Duplicate items count once. An item with a null id counts
    towards ``n_hit`` but is not listed. With an empty benchmark every document is clean. Texts are never truncated,
    and other columns are ignored.
    """
    windows = benchmark_windows(benchmark, window_words)
    phrases = materialize(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = materialize(find_phrases(index, phrases, slop))

    phrase_items = (
        lookup(windows, phrases, "terms", "inner")
        .selectExpr("phrase_id", "string(item_id) AS item_id")
        .distinct()
    )
    matched_items = (
        lookup(
            matches.select(*_DOCUMENT_KEY, "phrase_id").distinct(),
            phrase_items,
            "phrase_id",
            "inner",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        indexed_documents(index)
        .join(
            _merge_hit_spans(matches).join(matched_items, _DOCUMENT_KEY),
            _DOCUMENT_KEY,
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``measure_overlap`` on ``docs(doc_id, text)`` using a temporary index that is deleted afterwards."""
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: measure_overlap(build_index(docs), benchmark, **options),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the words and items that each document shares with the benchmark."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans. Each window partition holds one document's matches."""
    by_start = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.when(F.col("start") <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("stretch", F.sum("opens").over(by_start))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.expr("sum(end - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
        )
    )
