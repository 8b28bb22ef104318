"""The command registry for ``python -m reeltrace.llm``, and entry points that take more than a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm import sharding
from reeltrace.llm.corpus import read_table
from reeltrace.llm.decontamination import benchmark_contamination
from reeltrace.llm.exact_duplicates import DuplicateLedger, exact_duplicate_groups
from reeltrace.llm.language import language_predictions
from reeltrace.llm.main_text import main_texts
from reeltrace.llm.mixing import raked_mixture
from reeltrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from reeltrace.llm.positional_index import (
    build_index,
    find_phrases,
    indexed_documents,
    read_index,
    extract_terms,
)
from reeltrace.llm.quality import quality_scores
from reeltrace.llm.ranked_search import (
    DEFAULT_TOP_K,
    benchmark_rankings,
    build_search_index,
    read_search_index,
    search,
)
from reeltrace.llm.spelling import (
    MIN_COUNT,
    MIN_LENGTH,
    group_variants,
    word_occurrences,
)
from reeltrace.llm.surrogates import surrogate_texts
from reeltrace.llm.toxicity import toxicity_scores
from reeltrace.llm.url_filter import filter_urls, train_url_model


def index_corpus(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write a positional index to a new folder, and return the indexed documents with their word counts."""
    return indexed_documents(
        build_index(read_table(spark, data_dir, "documents"), output)
    )


def search_index(
    spark: SparkSession, index: str, phrase: str, slop: int = 0
) -> DataFrame:
    """Find all occurrences of a phrase in a stored index, allowing up to ``slop`` intervening words."""
    phrases = spark.range(1).select(
        F.col("id").alias("phrase_id"), extract_terms(F.lit(phrase)).alias("terms")
    )
    return find_phrases(read_index(spark, index), phrases, slop).select(
        "doc_id", "start", "end"
    )


def index_for_ranking(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write a ranked search index to a new folder, and return document and term counts per segment."""
    index = build_search_index(read_table(spark, data_dir, "documents"), output)
    return index.where("n_terms IS NOT NULL").selectExpr(
        "segment", "df AS n_docs", "n_terms"
    )


def rank_documents(
    spark: SparkSession, index: str, query: str, results: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top documents for a query from a stored index, ranked by BM25."""
    queries = spark.range(1).select(
        F.col("id").alias("query_id"), F.lit(query).alias("text")
    )
    return (
        search(read_search_index(spark, index), queries, results)
        .drop("query_id")
        .orderBy("rank")
    )


def word_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1, if one exists."""
    return group_variants(
        word_occurrences(read_table(spark, data_dir, "documents")),
        min_length,
        min_count,
    )


def judge_urls(spark: SparkSession, data_dir: str, labelled: str) -> DataFrame:
    """Allow or block each page using rules and a model trained on a CSV file with the header ``url,verdict``."""
    training_df = spark.read.csv(
        labelled, "url string, verdict string", header=True, mode="FAILFAST"
    )
    return filter_urls(
        read_table(spark, data_dir, "pages"), train_url_model(training_df)
    )


def watch_duplicates(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Update exact-duplicate groups incrementally as Parquet files of documents arrive in a folder."""
    ledger = DuplicateLedger(spark, folder, output)
    ledger.update(every)
    return ledger.groups()


def drop_copies(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest new Parquet files from a folder, and return all documents ingested so far, deduplicated by text."""
    ledger = DuplicateLedger(spark, folder, output)
    ledger.update()
    return ledger.kept_documents()


def drop_near_copies(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SimilarityConfig.shingle_words,
    percent: int = SimilarityConfig.percent,
) -> DataFrame:
    """Deduplicate the documents, keeping one complete row per near-duplicate group."""
    return drop_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, percent),
    )


def publish_shards(
    spark: SparkSession, data_dir: str, output: str, shards: int = sharding.SHARDS
) -> DataFrame:
    """Rebalance the slot map in the output folder, write the documents to their shards, and count rows per shard."""
    docs = read_table(spark, data_dir, "documents")
    slot_map = sharding.SlotMapStore(spark, f"{output}/slot-map").rebalance(
        sharding.measure_records(docs), shards
    )
    return (
        sharding.write_shards(docs, slot_map, f"{output}/shards")
        .groupBy("shard")
        .count()
    )


COMMANDS = {
    "Pages and words": (main_texts, word_variants),
    "Duplicates": (
        exact_duplicate_groups,
        watch_duplicates,
        drop_copies,
        near_duplicate_groups,
        drop_near_copies,
    ),
    "Benchmarks and phrases": (benchmark_contamination, index_corpus, search_index),
    "Ranked search": (benchmark_rankings, index_for_ranking, rank_documents),
    "Filters": (
        language_predictions,
        quality_scores,
        toxicity_scores,
        judge_urls,
        surrogate_texts,
    ),
    "Mixing and sharding": (raked_mixture, sharding.balanced_shards, publish_shards),
}
