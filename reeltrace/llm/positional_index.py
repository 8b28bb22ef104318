"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table with one row of positions per term and *segment*, a few megabytes of whole documents. As a
result, frequent terms cause no skew, building needs no shuffle, and a phrase can be matched within a single segment.
The row for the empty term stores the segment's document offsets and ids. Each segment's terms are sorted and stored in
small pages, so a search for a few terms reads about one page per term and segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.base import any_of
from reeltrace.llm.batches import (
    sizes_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    rebatch,
    slice_by_size,
    split_words,
    build_word_byte_mask,
)
from reeltrace.llm.corpus import ascii_lower, broadcast_if_small
from reeltrace.operators.joins import lookup
from reeltrace.storage.scratch import materialize, scratch_folder

# Digits, lowercase letters and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SEGMENT_BYTES = 4 * 1024 * 1024
SEGMENT_DOCUMENTS = 16_384
PHRASES_PER_BLOCK = 500_000

_SCHEMA = "segment long, term string, frequency int, positions array<int>, doc_ids array<long>"
_MATCH_COLUMNS = ("phrase_id", "segment", "ordinal", "doc_id", "start", "end")
_DOCUMENT_TERM = ""
_WORD_BYTE_MASK = build_word_byte_mask(WORD)
_STARTS_PER_STEP = 1_000_000

# Above this many terms, predicate pushdown costs more than it saves by skipping pages.
_MAX_PUSHED_TERMS = 64

# Sorted terms and ascending positions compress best with Parquet's delta encodings.
_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "1000",
}


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into normalized index terms. Null gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0
    )


def build_index(
    docs: DataFrame, folder: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write a positional index of ``docs(doc_id, text)`` to a new ``folder`` and return the index.

    Each row is indexed as a separate document, even if its id is null or duplicated. A null text has no words.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "index")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    postings = texts.mapInArrow(partial(_index_partition, segment_bytes), _SCHEMA)
    postings.write.options(**_WRITE_OPTIONS).parquet(folder)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an index written by ``build_index``, so it can be searched without rereading the corpus."""
    return spark.read.schema(_SCHEMA).parquet(folder)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each indexed document's ``doc_id`` and ``n_words``, keyed by ``segment`` and ``ordinal``."""
    doc_structs = (
        "transform(doc_ids, (id, i) -> struct(i, id, positions[i + 1] - positions[i]))"
    )
    return (
        index.where(F.col("term") == _DOCUMENT_TERM)
        .selectExpr("segment", f"inline({doc_structs}) AS (ordinal, doc_id, n_words)")
        .selectExpr(
            "segment",
            "bigint(ordinal) AS ordinal",
            "doc_id",
            "bigint(n_words) AS n_words",
        )
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    phrases_per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Find all matches of ``phrases(phrase_id, terms)``, with terms in order and at most ``slop`` intervening words.

    Returns ``phrase_id``, the document's ``segment``, ``ordinal`` and ``doc_id``, and the word offsets ``start`` and
    ``end`` (exclusive) of the shortest match from each start. An empty phrase never matches.

    The postings of each phrase's two rarest terms are intersected first. Postings for the other terms are fetched only
    for segments where those two match. A task holds one segment and at most about ``phrases_per_block`` phrases.
    """
    plans = materialize(_order_terms_by_frequency(index, phrases))
    n_blocks = 1 + plans.count() // phrases_per_block
    probe_keys = ["term", "partner", "distance"]
    candidate_segments = _find_candidate_segments(
        index, plans.select(*probe_keys).distinct(), slop
    )
    candidates = materialize(
        lookup(candidate_segments, plans, probe_keys, "inner").select(
            "segment",
            F.pmod(F.xxhash64("phrase_id"), F.lit(n_blocks)).alias("block"),
            "phrase_id",
            "terms",
            "offsets",
        )
    )
    required_terms = candidates.select(
        F.explode(F.array_append("terms", _DOCUMENT_TERM)).alias("term")
    )
    postings = get_postings(index, required_terms).join(
        broadcast_if_small(candidates.select("segment", "block").distinct()), "segment"
    )

    def search(segment_postings: pa.Table, block_phrases: pa.Table) -> pa.Table:
        return _search_segment(segment_postings, block_phrases, slop)

    grouped = postings.groupBy("segment", "block").cogroup(
        candidates.groupBy("segment", "block")
    )
    return grouped.applyInArrow(
        search, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )


def get_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``index`` rows for ``terms(term)``. Small term sets are pushed down to the scan to skip pages."""
    distinct_terms = broadcast_if_small(terms.distinct())
    if (
        len(term_rows := distinct_terms.take(_MAX_PUSHED_TERMS + 1))
        <= _MAX_PUSHED_TERMS
    ):
        index = index.where(
            any_of([F.lit(False), *(F.col("term") == row.term for row in term_rows)])
        )
    return index.join(distinct_terms, "term", "left_semi")


def _order_terms_by_frequency(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the phrases whose terms are all indexed, with ``terms`` and ``offsets`` sorted by corpus frequency."""
    words = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    counts = (
        get_postings(index, words.select("term"))
        .groupBy("term")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return (
        lookup(words, counts, "term", "inner")
        .groupBy("phrase_id", "length")
        .agg(
            F.sort_array(F.collect_set(F.struct("frequency", "offset", "term"))).alias(
                "ranked"
            )
        )
        .where("size(ranked) = length")
        .selectExpr(
            "phrase_id",
            "ranked.term AS terms",
            "ranked.offset AS offsets",
            "ranked[0].term AS term",
            "ranked[least(1, length - 1)].term AS partner",
            "ranked[least(1, length - 1)].offset - ranked[0].offset AS distance",
        )
    )


def _find_candidate_segments(
    index: DataFrame, probes: DataFrame, slop: int
) -> DataFrame:
    """For each probe, find the segments where ``partner`` is offset from ``term`` by ``distance``, within ``slop``."""
    rare_postings = get_postings(
        index, probes.select(F.explode(F.array("term", "partner")).alias("term"))
    )
    rare_postings = materialize(rare_postings.select("segment", "term", "positions"))
    partner_postings = rare_postings.selectExpr(
        "segment", "term AS partner", "positions AS found"
    )
    expected = f"flatten(transform(positions, at -> sequence(at + distance - {slop}, at + distance + {slop})))"
    return (
        lookup(rare_postings, probes, "term", "inner")
        .join(partner_postings, ["segment", "partner"])
        .where(f"arrays_overlap({expected}, found)")
        .select("segment", *probes.columns)
    )


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, docs in enumerate(
        rebatch(batches, segment_bytes, SEGMENT_DOCUMENTS), first_segment
    ):
        vocabulary, codes, bounds = split_words(docs["text"], _WORD_BYTE_MASK)
        order = pc.sort_indices(vocabulary).to_numpy()
        codes = np.argsort(order)[codes]
        positions = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
        sizes = np.append(len(bounds), np.bincount(codes))
        doc_ids = pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
        terms = vocabulary.take(order).cast(pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "segment": np.full(len(sizes), segment),
                "term": pa.concat_arrays([pa.array([_DOCUMENT_TERM]), terms]),
                "frequency": sizes.astype(np.int32),
                "positions": pa.ListArray.from_arrays(
                    sizes_to_bounds(sizes).astype(np.int32),
                    np.append(bounds, positions).astype(np.int32),
                ),
                "doc_ids": pa.concat_arrays(
                    [doc_ids, pa.nulls(len(terms), doc_ids.type)]
                ),
            }
        )


class _PositionLists:
    """A segment's position lists, flattened into one sorted array for vectorized binary search."""

    BEYOND = 1 << 31

    def __init__(self, positions: pa.ChunkedArray):
        self.sizes = pc.list_value_length(positions).to_numpy().astype(np.int64)
        self.bounds = sizes_to_bounds(self.sizes)
        self.positions = pc.list_flatten(positions).to_numpy().astype(np.int64)
        self._keys = np.append(
            bounds_to_parent_indices(self.bounds) << 33 | self.positions,
            np.iinfo(np.int64).max,
        )

    def next_from(self, list_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each given list's first entry at or after the corresponding position, or ``BEYOND`` if none."""
        base = list_indices << 33
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + np.maximum(positions, 0))]
            - base,
            self.BEYOND,
        )


def _search_segment(postings: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    position_lists = _PositionLists(postings["positions"])
    lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    bounds = sizes_to_bounds(lengths)
    terms = (
        pc.index_in(pc.list_flatten(phrases["terms"]), postings["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    offsets = pc.list_flatten(phrases["offsets"]).to_numpy()
    ordered_terms = terms[np.lexsort([offsets, bounds_to_parent_indices(bounds)])]
    candidates = np.flatnonzero(np.minimum.reduceat(terms, bounds[:-1]) >= 0)

    matches = [np.empty((3, 0), np.int64)]
    for chunk in slice_by_size(
        position_lists.sizes[terms[bounds[candidates]]] * (slop + 1), _STARTS_PER_STEP
    ):
        phrase, start = _intersect_positions(
            position_lists, terms, offsets, bounds, candidates[chunk], slop
        )
        matches.append(
            _match_phrase_spans(
                position_lists, ordered_terms, bounds, phrase, start, slop
            )
        )
    phrase, start, end = np.hstack(matches)

    document_row = pc.index(postings["term"], _DOCUMENT_TERM).as_py()
    doc_bounds = postings["positions"][document_row].values.to_numpy()
    ordinal = np.searchsorted(doc_bounds, start, "right") - 1
    columns = [
        phrases["phrase_id"].cast(pa.int64()).take(phrase),
        pa.repeat(postings["segment"][0], len(phrase)),
        ordinal,
        postings["doc_ids"][document_row].values.take(ordinal),
        start - doc_bounds[ordinal],
        end - doc_bounds[ordinal],
    ]
    return pa.table(columns, names=_MATCH_COLUMNS).filter(
        pa.array(end <= doc_bounds[ordinal + 1])
    )


def _intersect_positions(
    position_lists: _PositionLists,
    terms: np.ndarray,
    offsets: np.ndarray,
    bounds: np.ndarray,
    phrases: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate phrase starts by intersecting offset-adjusted position lists within ``slop``, rarest first."""
    rarest = terms[bounds[phrases]]
    phrase = np.repeat(phrases, position_lists.sizes[rarest])
    start = (
        position_lists.positions[
            concat_ranges(position_lists.bounds[rarest], position_lists.sizes[rarest])
        ]
        - offsets[bounds[phrase]]
    )
    for rank in range(1, np.diff(bounds)[phrases].max()):
        term_index = np.minimum(bounds[phrase] + rank, bounds[phrase + 1] - 1)
        expected = start + offsets[term_index]
        within_slop = (
            position_lists.next_from(terms[term_index], expected - slop)
            <= expected + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]
    return phrase, start


def _match_phrase_spans(
    position_lists: _PositionLists,
    terms: np.ndarray,
    bounds: np.ndarray,
    phrase: np.ndarray,
    max_starts: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return the phrase, start and end of each match that begins up to ``slop`` words before ``max_starts``."""
    starts = np.maximum(max_starts[:, None] - np.arange(slop + 1), 0)
    phrase, start = np.divmod(np.unique(phrase[:, None] << 32 | starts), 1 << 32)
    lengths = np.diff(bounds)[phrase]
    end = np.where(
        position_lists.next_from(terms[bounds[phrase]], start) == start,
        start + 1,
        position_lists.BEYOND,
    )
    for offset in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset)
        end[pending] = (
            position_lists.next_from(
                terms[bounds[phrase[pending]] + offset], end[pending]
            )
            + 1
        )
    return np.vstack([phrase, start, end])[:, end - start <= lengths + slop]
