"""Two exact filters for oversized buckets of documents that are not near duplicates, such as templated pages.

Prefix filtering splits such a bucket by its documents' rarest shingles, which come from the template's variable parts
(Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). The remaining candidates are pruned with
parity bitmaps of a few bits per shingle (Sandes, Teodoro and Melo, "Bitmap Filter", 2020), so that a text is shuffled
only to tiles where it has a likely match. Neither filter introduces false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.batches import pieces
from reeltrace.llm.shingles import hashed_shingles
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import spread
from reeltrace.storage.scratch import materialize

# Approximate size ratio of a text to its bitmap.
BITMAPS_PER_TEXT = 16


def split_by_rare_shingles(
    docs: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Rebucket ``docs(doc_id, group, n_shingles, text, ...)``, replacing the text with ``bucket`` and ``active``.

    Two near duplicates from different groups share the bucket of their rarest common shingle, and at least one is
    active there. All their rarer shingles are in their union but not their intersection. So each document must still
    meet the threshold with its own rarer shingles counted as misses, and the one with fewer must meet it with its own
    counted twice. A document with too many unshared shingles is not assigned to any bucket.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        chunks = [
            hashed_shingles(texts[chunk_slice], shingle_words)
            for chunk_slice in pieces(texts)
        ]
        arrays = [
            pa.ListArray.from_arrays(
                chunk.bounds.astype(np.int32), chunk.elements.view(np.int64)
            )
            for chunk in chunks
        ]
        return pa.concat_arrays(arrays)

    def can_meet_threshold(miss_factor: int) -> Column:
        return F.expr(
            f"{100 - threshold_percent} * (n_shingles - missed) >= {miss_factor * threshold_percent} * missed"
        )

    metadata_columns = docs.drop("n_shingles", "text").columns
    shingle_sets = materialize(
        docs.withColumn(
            "shingles", F.arrow_udf(hash_shingles, "array<long>")("text")
        ).drop("text")
    )
    ranked = shingle_sets.drop("shingles").join(
        _shared_shingles(shingle_sets), "doc_id"
    )
    members = ranked.selectExpr(
        *metadata_columns,
        "n_shingles",
        "n_shared",
        "posexplode(shared) AS (at, bucket)",
    )
    members = members.withColumn("missed", F.expr("n_shingles - n_shared + at")).where(
        can_meet_threshold(1)
    )
    members = materialize(
        members.select(
            "bucket", *metadata_columns, can_meet_threshold(2).alias("strong")
        )
    )

    group_stats = members.groupBy("bucket", "group").agg(
        F.count("*").alias("size"), F.count_if("strong").alias("n_strong")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.expr("max_by(group, struct(size, group)) AS leading"),
        F.expr("sum(size) - max(size) AS n_strays"),
        F.expr("sum(n_strong) AS n_strong"),
    )
    members = lookup(
        members, bucket_stats.where("n_strays > 0 AND n_strong > 0"), "bucket", "inner"
    )
    return members.selectExpr(
        "bucket",
        *metadata_columns,
        "if(n_strong < n_strays, strong, group != leading) AS active",
    )


def prefilter_candidates(
    assignments: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    threshold_percent: int,
    cell_bytes: int,
) -> DataFrame:
    """Return the ``tile``, ``doc_id`` and ``group`` of each tile assignment that still needs a text comparison.

    ``assignments(tile, cell, partner, doc_id, group)`` pairs each document with those in its partner cell. Only the
    bitmaps of ``docs(doc_id, weight, n_shingles, text)`` are shuffled to those tiles. Each output tile holds at most
    about twice ``cell_bytes``.
    """

    def compute_bitmaps(texts: pa.Array) -> pa.Array:
        chunks = (
            hashed_shingles(texts[chunk_slice], shingle_words).parities()
            for chunk_slice in pieces(texts)
        )
        return pa.array([bitmap for chunk in chunks for bitmap in chunk], pa.binary())

    def filter_tile(tile: pa.Table) -> pa.Table:
        return prefilter_tile(tile, threshold_percent, cell_bytes)

    doc_bitmaps = materialize(
        docs.withColumn("bitmap", F.arrow_udf(compute_bitmaps, "binary")("text")).drop(
            "text"
        )
    )
    tiles = spread(lookup(assignments, doc_bitmaps, "doc_id", "inner"), "tile").groupBy(
        "tile"
    )
    candidates = tiles.applyInArrow(
        filter_tile, "tile long, doc_id long, group long, low long, high long"
    )
    return materialize(
        candidates.selectExpr("xxhash64(tile, low, high) AS tile", "doc_id", "group")
    )


def prefilter_tile(tile: pa.Table, threshold_percent: int, cell_bytes: int) -> pa.Table:
    """Split a tile into chunks of ``cell_bytes`` and emit each document once per chunk pair where it may have a match.

    Each differing bit between two bitmaps implies a shingle that is in only one of the two sets.
    """
    tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
    sizes, groups, cells, partners = (
        tile[name].to_numpy() for name in ("n_shingles", "group", "cell", "partner")
    )
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    window_ends = np.searchsorted(threshold_percent * sizes, 100 * sizes, side="right")
    _, chunk_ids = np.unique(
        np.cumsum(tile["weight"].to_numpy()) // cell_bytes, return_inverse=True
    )
    candidate_mask = np.zeros((len(tile), chunk_ids[-1] + 1), bool)

    for width in np.unique(widths):
        start, end = np.searchsorted(widths, [width, width + 1])
        folded = np.array(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                for bitmap in bitmaps[start : window_ends[end - 1]]
            ]
        )
        for i in range(start, end):
            window = slice(i + 1, window_ends[i])
            candidates = window.start + np.flatnonzero(
                (groups[window] != groups[i]) & (cells[window] == partners[i])
            )
            hamming_distances = np.bitwise_count(
                folded[candidates - start] ^ folded[i - start]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                (100 + threshold_percent) * hamming_distances
                <= (100 - threshold_percent) * (sizes[i] + sizes[candidates])
            ]
            candidate_mask[i, chunk_ids[candidates]] = candidate_mask[
                candidates, chunk_ids[i]
            ] = True

    row_indices, other_chunk_ids = np.nonzero(candidate_mask)
    assignments = tile.select(["tile", "doc_id", "group"]).take(row_indices)
    low = np.minimum(chunk_ids[row_indices], other_chunk_ids)
    high = np.maximum(chunk_ids[row_indices], other_chunk_ids)
    return assignments.append_column("low", pa.array(low)).append_column(
        "high", pa.array(high)
    )


def _shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each document's shingles that are ``shared`` with another group, by ascending document frequency."""
    shingles = shingle_sets.select(
        "doc_id", "group", F.explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("min(group) < max(group) AS spans")
    )
    shared = lookup(shingles, counts.where("spans"), "shingle", "inner")
    ranked = F.expr(
        "sort_array(collect_list(struct(holders, shingle))).shingle AS shared"
    )
    return shared.groupBy("doc_id").agg(ranked, F.count("*").alias("n_shared"))
