"""Near-duplicate detection: LSH banding of SetSketch registers, likelihood-based estimation and exact verification.

Two documents are candidates if they share a *bucket*, the values of one band of registers. A bucket may hold a third
of the corpus, so its pairs are never enumerated. Documents are compared in *tiles* of bounded size instead, and each
tile returns only the edges that connect its groups:

1. Each candidate is assigned to a tile by its *pivot*, the best-connected document in its buckets. A large cluster of
   near duplicates is split into many tiles that share the pivot, and merges into one group at linear cost.
2. A bucket is resolved if it lies in one tile or one group. In other buckets, each document outside the leading group
   is compared with all other members, tile by tile. So every candidate pair is either compared or already connected.

Pages generated from one template create hot buckets without being near duplicates. The exact filters in ``crowds``
prune those pairs without shuffling their texts, so they skip the second step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.batches import pieces, splitmix64
from reeltrace.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    materialize_and_clean_up,
    read_table,
    exclude_documents,
)
from reeltrace.llm.crowds import (
    BITMAPS_PER_TEXT,
    prefilter_candidates,
    split_by_rare_shingles,
)
from reeltrace.llm.setsketch import (
    REGISTER_TYPE,
    REGISTERS,
    JointEstimate,
    band_width,
    build_sketches,
)
from reeltrace.llm.shingles import (
    hashed_shingles,
    have_equal_shingles,
    numbered_shingles,
)
from reeltrace.operators.components import connected_components
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import first_per_key, spread
from reeltrace.storage.scratch import materialize

# Added to each document's text size, which also bounds the number of documents in a tile.
_DOCUMENT_OVERHEAD_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    ``cell_bytes`` does not affect results: a task holds two cells of about that much text at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    cell_bytes: int = 2 * 1024 * 1024

    @property
    def band_width(self) -> int:
        """The number of registers per LSH band."""
        return band_width(self.percent / 100)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document in ``docs(doc_id, text)``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle has one
    shingle. ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``.
    There are no false positives; a match is missed with probability at most ``setsketch.MISS_PROBABILITY``.

    A null or blank text has no shingles, matches nothing and is kept. A row with a null id is also unmatched and kept,
    with a null component. Rows that share an id are deduplicated to the one with the greatest text. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_duplicate_components(deduplicate_by_id(texts), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` by id, then keep one row per group found by ``find_near_duplicates``."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).where("NOT kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def _find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = (
        "doc_id long, weight long, n_shingles long, digest binary, registers binary"
    )
    sketches = materialize(
        docs.mapInArrow(partial(_sketch_texts, similarity.shingle_words), schema)
    )
    is_matchable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    verified = _resolve_digest_collisions(
        sketches.where(is_matchable), docs, similarity.shingle_words
    )
    distinct_sets = materialize(first_per_key(verified, "digest", "doc_id"))

    candidates = _with_pivots(_find_bucket_candidates(distinct_sets, similarity))
    candidates = materialize(
        _assign_cells(candidates, ["pivot"], similarity.cell_bytes)
    )
    contents = materialize(
        docs.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        ).join(distinct_sets.select("doc_id", "n_shingles", "registers"), "doc_id")
    )

    pivot_tiles = candidates.selectExpr(
        "cell AS tile", "explode(array(doc_id, pivot)) AS doc_id"
    ).distinct()
    components = _merge_in_tiles(
        pivot_tiles.withColumn("group", F.col("doc_id")), contents, similarity
    )
    candidates = materialize(
        _relabel_groups(candidates.withColumn("group", F.col("doc_id")), components)
    )
    remaining_tiles = _assign_remaining_tiles(
        _find_unresolved_members(candidates), contents, similarity
    )
    components = _merge_in_tiles(remaining_tiles, contents, similarity)
    groups = materialize(
        _relabel_groups(candidates.select("doc_id", "group"), components)
    )

    min_ids = lookup(
        groups, groups.groupBy("group").agg(F.min("doc_id").alias("least")), "group"
    )
    digest_components = distinct_sets.join(min_ids, "doc_id", "left").selectExpr(
        "digest", "coalesce(least, doc_id) AS component_id"
    )
    assigned = lookup(verified, digest_components, "digest")
    singletons = sketches.where(~is_matchable).withColumn(
        "component_id", F.col("doc_id")
    )
    return assigned.unionByName(singletons).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def _resolve_digest_collisions(
    sketches: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``sketches`` with digests adjusted so that only equal shingle sets share one.

    Each document is compared once, against the lowest-id document with the same digest. On a collision it gets a
    unique digest and is matched through the LSH buckets like any other document.
    """

    def compare_shingles(texts: pa.Array, originals: pa.Array) -> pa.Array:
        return pa.array(have_equal_shingles(texts, originals, shingle_words))

    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = lookup(
        sketches.select("doc_id", "digest"),
        digest_stats.where("copies > 1"),
        "digest",
        "inner",
    )
    texts = materialize(
        docs.join(broadcast_if_small(duplicates.select("doc_id", "first_id")), "doc_id")
    )
    originals = texts.where("doc_id = first_id").selectExpr(
        "first_id", "text AS original"
    )
    variants = lookup(texts, originals, "first_id").where("text != original")
    shingles_match = F.arrow_udf(compare_shingles, "boolean")("text", "original")
    collisions = materialize(
        variants.select("doc_id", shingles_match.alias("same"))
    ).where("NOT same")
    resolved_digest = F.when(
        ~F.col("same"), F.concat("digest", F.expr("binary(string(doc_id))"))
    ).otherwise(F.col("digest"))
    return (
        sketches.join(broadcast_if_small(collisions), "doc_id", "left")
        .withColumn("digest", resolved_digest)
        .drop("same")
    )


def _find_bucket_candidates(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that share LSH ``buckets`` with others. ``standing`` ranks them by total bucket size."""
    band_bytes = similarity.band_width * REGISTER_TYPE.itemsize
    bands = F.explode(
        F.sequence(F.lit(0), F.lit(REGISTERS // similarity.band_width - 1))
    ).alias("band")
    members = sketches.select("doc_id", "weight", "registers", bands).selectExpr(
        "doc_id",
        "weight",
        f"xxhash64(band, substring(registers, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
    )
    shared_buckets = broadcast_if_small(
        members.groupBy("bucket").count().where("count > 1")
    )
    return materialize(
        members.join(shared_buckets, "bucket")
        .groupBy("doc_id", "weight")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
        .selectExpr(
            "doc_id", "weight", "buckets", "struct(company, doc_id) AS standing"
        )
    )


def _with_pivots(candidates: DataFrame) -> DataFrame:
    members = candidates.select(
        "doc_id", "weight", "standing", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(F.max("standing").alias("leader"))
    return materialize(
        lookup(members, leaders, "bucket")
        .groupBy("doc_id", "weight", "standing")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.max("leader")["doc_id"].alias("pivot"),
        )
    )


def _assign_cells(documents: DataFrame, keys: list[str], cell_bytes: int) -> DataFrame:
    """Assign each document a ``cell`` by hash-partitioning each ``keys`` group into cells of about ``cell_bytes``."""
    cell_counts = documents.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / cell_bytes).alias("cells")
    )
    cell = F.xxhash64(*keys, F.pmod(F.xxhash64("doc_id"), "cells"))
    return lookup(documents, cell_counts, keys).withColumn("cell", cell).drop("cells")


def _find_unresolved_members(candidates: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple groups and tiles. Every unresolved pair has an ``active`` member."""
    members = candidates.withColumn("bucket", F.explode("buckets"))
    bucket_status = members.groupBy("bucket").agg(
        F.max_by("group", "standing").alias("leading"),
        F.expr("min(cell) < max(cell) AND min(group) < max(group)").alias("open"),
    )
    members = lookup(members, bucket_status.where("open"), "bucket", "inner")
    return materialize(
        members.selectExpr(
            "bucket", "doc_id", "weight", "pivot", "group", "group != leading AS active"
        )
    )


def _assign_remaining_tiles(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign unresolved ``members`` to tiles. Prefiltering pays off once a bucket's active members exceed one cell."""
    shingle_words = similarity.shingle_words
    percent = similarity.percent
    cell_bytes = similarity.cell_bytes
    bucket_loads = (
        members.where("active").groupBy("bucket").agg(F.sum("weight").alias("load"))
    )
    hot_buckets = materialize(
        bucket_loads.where(F.col("load") > cell_bytes).select("bucket")
    )
    if hot_buckets.isEmpty():
        return _build_comparison_tiles(members, cell_bytes)

    texts = contents.drop("registers")
    hot_docs = materialize(
        lookup(members, hot_buckets, "bucket", "left_semi")
        .drop("bucket", "active")
        .distinct()
    )
    rebucketed = split_by_rare_shingles(
        hot_docs.join(texts, "doc_id"), shingle_words, percent
    )
    members = materialize(
        _exclude_hot_bucket_pairs(
            hot_docs, lookup(members, hot_buckets, "bucket", "left_anti")
        ).unionByName(rebucketed)
    )
    documents = members.select("doc_id", "weight").distinct().join(texts, "doc_id")
    return prefilter_candidates(
        _build_comparison_tiles(members, BITMAPS_PER_TEXT * cell_bytes),
        documents,
        shingle_words,
        percent,
        cell_bytes,
    )


def _exclude_hot_bucket_pairs(hot_docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``members`` needed to cover pairs with at least one document outside ``hot_docs``.

    If a bucket has fewer such documents than active members, only those documents are marked active.
    """
    flagged = members.join(
        hot_docs.selectExpr("doc_id", "false AS outsider"), "doc_id", "left"
    ).fillna(True, "outsider")
    counts = flagged.groupBy("bucket").agg(
        F.count_if("outsider").alias("outsiders"), F.count_if("active").alias("strays")
    )
    flagged = lookup(flagged, counts.where("outsiders > 0"), "bucket", "inner")
    return flagged.withColumn(
        "active", F.expr("if(outsiders < strays, outsider, active)")
    ).select(*members.columns)


def _build_comparison_tiles(members: DataFrame, cell_bytes: int) -> DataFrame:
    """Build two-cell tiles that pair the active ``members`` of each bucket with all of its members."""
    # Put active documents in separate cells, so a large group is replicated to few tiles when few lie outside it.
    documents = materialize(
        members.groupBy("doc_id", "weight", "pivot").agg(F.max("active").alias("stray"))
    )
    cells = _assign_cells(documents, ["pivot", "stray"], cell_bytes).select(
        "doc_id", "cell"
    )
    assigned = materialize(members.join(cells, "doc_id"))
    partner_cells = materialize(
        assigned.groupBy("bucket", F.expr("cell AS partner")).agg(
            F.max("active").alias("calls")
        )
    )
    pairs = assigned.where("active").join(partner_cells, "bucket")
    pairs = pairs.unionByName(
        assigned.where("NOT active").join(partner_cells.where("calls"), "bucket")
    )
    tile = F.xxhash64(F.least("cell", "partner"), F.greatest("cell", "partner"))
    return pairs.select(
        tile.alias("tile"), "cell", "partner", "doc_id", "group"
    ).distinct()


def _merge_in_tiles(
    seats: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each group (``node``) that matches another group within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tiles = spread(lookup(seats, contents, "doc_id", "inner"), "tile").groupBy("tile")
    return connected_components(tiles.applyInArrow(find_edges, "node long, other long"))


def _relabel_groups(documents: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(documents, components.withColumnRenamed("node", "group"), "group")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _sketch_texts(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            texts = batch["text"][chunk]
            shingle_sets = hashed_shingles(texts, shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "weight": pc.add(
                        pc.binary_length(texts).cast(pa.int64()),
                        _DOCUMENT_OVERHEAD_BYTES,
                    ),
                    "n_shingles": np.diff(shingle_sets.bounds),
                    "digest": shingle_sets.digests(),
                    "registers": [
                        registers.tobytes()
                        for registers in build_sketches(shingle_sets)
                    ],
                }
            )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return at most one edge per group in the tile, skipping comparisons of pairs that are already connected."""
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    sizes = tile["n_shingles"].to_numpy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), REGISTER_TYPE
    ).reshape(-1, REGISTERS)
    width = similarity.band_width
    percent = similarity.percent
    banded = registers[:, : REGISTERS - REGISTERS % width].reshape(len(tile), -1, width)
    buckets = banded @ splitmix64(np.arange(1, width + 1, dtype=np.uint64))
    shingle_sets = None

    for i in range(len(tile) - 1):
        candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        candidates = candidates[
            100 * np.minimum(sizes[i], sizes[candidates])
            >= percent * np.maximum(sizes[i], sizes[candidates])
        ]
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if len(candidates):
            estimate = JointEstimate(
                registers[i], sizes[i], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimate.may_reach(percent / 100)]
        if len(candidates):
            shingle_sets = shingle_sets or numbered_shingles(
                tile["text"].combine_chunks(), similarity.shingle_words
            )
            overlaps = shingle_sets.overlaps(i, candidates)
            matches = candidates[
                100 * overlaps >= percent * (sizes[i] + sizes[candidates] - overlaps)
            ]
            groups[np.isin(groups, groups[matches])] = groups[i]

    _, first_indices = np.unique(initial_groups, return_index=True)
    relabeled = first_indices[initial_groups[first_indices] != groups[first_indices]]
    return pa.table({"node": initial_groups[relabeled], "other": groups[relabeled]})
