"""Exact top-k search with BM25 ranking.

The index is partitioned by document into segments of a few megabytes, so frequent terms do not cause skew. A search
shuffles only the posting lists of the query terms. Each task scores its segments using corpus-wide statistics, carries
its score thresholds across segments, and emits its local top-k documents.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltrace.errors import ConfigurationError
from reeltrace.functions.base import any_of
from reeltrace.llm.batches import (
    sizes_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    rebatch,
    split_words,
    build_word_byte_mask,
)
from reeltrace.llm.corpus import (
    ascii_lower,
    broadcast_if_small,
    deduplicate_by_id,
    read_table,
    configure_corpus_session,
)
from reeltrace.llm.top_k import (
    Postings,
    TopKCollector,
    accumulate_postings,
    traverse_postings,
)
from reeltrace.operators.rows import spread
from reeltrace.storage.scratch import materialize, scratch_folder

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DEFAULT_TOP_K = 50

SEGMENT_BYTES = 8 * 1024 * 1024
SEGMENT_DOCUMENTS = 32_768

# Queries are processed in blocks of roughly this many terms in total, to bound per-task memory.
BLOCK_TERMS = 50_000

# A posting list is considered long if it covers more than this fraction of its segment's documents.
LONG_SHARE = 0.25

# Sentinel term under which each segment stores its document ids and lengths. Every query block includes it.
_ALL_DOCUMENTS_TERM = ""

# With more terms than this, nearly every index page matches, so predicate pushdown no longer helps.
_MAX_PUSHED_TERMS = 64
_PAGE_ROWS = 2000

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "docs": pa.list_(pa.int32()),
        "tfs": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "n_terms": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation and ``b_percent`` controls document length normalization.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_freq: Column, n_docs: int) -> Column:
        """Return the IDF weight of a term that occurs in ``doc_freq`` of ``n_docs`` documents, in thousandths."""
        return F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * doc_freq + 1)))

    def norms(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return the document length norms, in hundredths. Intermediate products may exceed 64 bits."""
        scaled = [self.b_percent * length * n_docs // n_terms for length in lengths]
        return 100 - self.b_percent + np.array(scaled, np.int64)

    def saturation(self, tfs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturation factor for each term frequency in ``tfs``, in millionths."""
        return 1_000_000_000 * tfs // (1000 * tfs + self.k1_tenths * norms)


def build_search_index(
    docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the inverted index of ``docs(doc_id, text)`` to a new ``folder`` and return it.

    Terms are the matches of ``TERM`` after ASCII lowercasing, with no limit on text length. Rows with a null id or no
    terms, including null and empty texts, are skipped. Rows are deduplicated by id, keeping the greatest text. Other
    columns are ignored, and empty input produces an empty index.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    postings = texts.mapInArrow(
        partial(_index_partition, segment_bytes), from_arrow_schema(_INDEX_SCHEMA)
    )
    postings.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(folder)
    return read_search_index(docs.sparkSession, folder)


def read_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by ``build_search_index``: one row per segment and term, sorted by term per segment."""
    configure_corpus_session(spark)
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(folder)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    model: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each query in ``queries(query_id, text)``.

    The output columns are ``query_id``, ``rank``, ``doc_id`` and ``score``. Queries can be any length, and repeated
    terms count once. Only positive scores are ranked, with ties broken by ascending ``doc_id``. Queries with a null id
    or no indexed terms return no rows. Rows that share an id are merged into one query. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ConfigurationError("a search must ask for at least one document")
    query_terms = _group_queries_by_term(queries, block_terms)
    terms = broadcast_if_small(query_terms.select("term").distinct())
    if len(term_rows := terms.take(_MAX_PUSHED_TERMS + 1)) <= _MAX_PUSHED_TERMS:
        index = index.where(
            any_of([F.lit(False), *(F.col("term") == row.term for row in term_rows)])
        )

    stats = (
        index.join(terms, "term")
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("n_terms").alias("n_terms"))
    )
    stats = materialize(stats)
    n_docs, n_terms = stats.where(F.col("term") == _ALL_DOCUMENTS_TERM).select(
        "df", "n_terms"
    ).first() or (0, 0)
    weights = stats.select("term", model.weight(F.col("df"), n_docs).alias("weight"))
    weighted = query_terms.join(weights, "term").where(
        (F.col("weight") > 0) | (F.col("term") == _ALL_DOCUMENTS_TERM)
    )

    postings = index.join(broadcast_if_small(weighted), "term").drop(
        "term", "df", "n_terms"
    )
    postings = spread(postings, "block", "segment").sortWithinPartitions(
        "block", "segment"
    )
    hits = postings.mapInArrow(
        partial(_rank_partition, k, model, n_docs, n_terms),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents per benchmark item, to find paraphrases that exact n-gram matching misses."""
    index = build_search_index(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "search-index")
    )
    items = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    return search(index, items).withColumnRenamed("query_id", "item_id")


def _group_queries_by_term(queries: DataFrame, block_terms: int) -> DataFrame:
    """Hash queries into blocks and collect the ``query_ids`` for each ``block`` and ``term``."""
    terms = F.array_append(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), 0),
        _ALL_DOCUMENTS_TERM,
    )
    pairs = queries.select(
        F.col("query_id").cast("long"), F.explode(terms).alias("term")
    )
    pairs = materialize(pairs.dropna().distinct())
    block = F.pmod(
        F.xxhash64("query_id"), F.lit(math.ceil(pairs.count() / block_terms) or 1)
    )
    return materialize(
        pairs.groupBy(block.alias("block"), "term").agg(
            F.collect_list("query_id").alias("query_ids")
        )
    )


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    term_byte_mask = build_word_byte_mask(TERM)
    first_segment = TaskContext.get().partitionId() << 32
    for segment, docs in enumerate(
        rebatch(batches, segment_bytes, SEGMENT_DOCUMENTS), start=first_segment
    ):
        yield from _index_segment(segment, docs, term_byte_mask)


def _index_segment(
    segment: int, docs: pa.RecordBatch, term_byte_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    vocabulary, codes, bounds = split_words(docs["text"], term_byte_mask)
    doc_ids = docs["doc_id"].to_numpy()[np.diff(bounds) > 0]
    bounds = np.unique(bounds)
    n_docs = len(doc_ids)
    if not n_docs:
        return
    metadata = {
        "df": n_docs,
        "tfs": np.diff(bounds).tolist(),
        "doc_ids": doc_ids.tolist(),
        "n_terms": len(codes),
    }
    yield pa.RecordBatch.from_pylist(
        [{"segment": segment, "term": _ALL_DOCUMENTS_TERM} | metadata], _INDEX_SCHEMA
    )

    order = pc.sort_indices(vocabulary).to_numpy()
    pairs, tfs = np.unique(
        np.argsort(order)[codes] * n_docs + bounds_to_parent_indices(bounds),
        return_counts=True,
    )
    doc_freqs = np.bincount(pairs // n_docs)
    offsets = pa.array(sizes_to_bounds(doc_freqs), pa.int32())
    columns = [
        np.full(len(doc_freqs), segment),
        vocabulary.take(order).cast(pa.binary()).view(pa.string()),
        doc_freqs,
        *(
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (pairs % n_docs, tfs)
        ),
        *(
            pa.nulls(len(doc_freqs), _INDEX_SCHEMA.field(name).type)
            for name in ("doc_ids", "n_terms")
        ),
    ]
    yield from pa.table(columns, schema=_INDEX_SCHEMA).to_batches(
        max_chunksize=10 * _PAGE_ROWS
    )


def _rank_partition(
    k: int, model: Bm25, n_docs: int, n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block_slices in itertools.groupby(
        _split_by_block_and_segment(batches), itemgetter(0)
    ):
        rankings = defaultdict(partial(TopKCollector, k))
        for _, segment_slices in itertools.groupby(block_slices, itemgetter(1)):
            _rank_segment(
                pa.concat_batches([batch for *_, batch in segment_slices]),
                model,
                n_docs,
                n_terms,
                rankings,
            )
        entries = [
            (query_id, *entry)
            for query_id, ranking in rankings.items()
            for entry in ranking.entries()
        ]
        yield pa.record_batch(
            list(np.array(entries, np.int64).reshape(-1, 3).T), schema=_RESULT_SCHEMA
        )


def _split_by_block_and_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Slice each batch at block and segment boundaries, yielding ``(block, segment, slice)``."""
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        segments = batch["segment"].to_numpy()
        boundaries = np.flatnonzero(np.diff(blocks) | np.diff(segments)) + 1
        for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            yield blocks[start], segments[start], batch[start:end]


def _rank_segment(
    batch: pa.RecordBatch,
    model: Bm25,
    n_docs: int,
    n_terms: int,
    rankings: dict[int, TopKCollector],
) -> None:
    (metadata,) = batch.filter(batch["doc_ids"].is_valid()).to_pylist()
    batch = batch.filter(batch["doc_ids"].is_null())
    docs, tfs = (
        batch[name].flatten().to_numpy().astype(np.int64) for name in ("docs", "tfs")
    )
    sizes = batch["docs"].value_lengths().to_numpy()
    starts = sizes_to_bounds(sizes)
    norms = model.norms(metadata["tfs"], n_docs, n_terms)
    impacts = np.repeat(batch["weight"].to_numpy(), sizes) * model.saturation(
        tfs, norms[docs]
    )

    short_lists = defaultdict(list)
    long_lists = defaultdict(list)
    for term_index, query_ids in enumerate(batch["query_ids"].to_pylist()):
        span = slice(starts[term_index], starts[term_index + 1])
        is_long = sizes[term_index] > LONG_SHARE * len(norms)
        target, entry = (
            (long_lists, Postings.of(docs[span], impacts[span]))
            if is_long
            else (short_lists, term_index)
        )
        for query_id in query_ids:
            target[query_id].append(entry)
    for query_id in short_lists.keys() | long_lists.keys():
        indices = concat_ranges(
            starts[short_lists[query_id]], sizes[short_lists[query_id]]
        )
        partial_scores = accumulate_postings(
            docs[indices], impacts[indices], rankings[query_id]
        )
        traverse_postings(
            [partial_scores, *long_lists[query_id]],
            metadata["doc_ids"],
            rankings[query_id],
        )
