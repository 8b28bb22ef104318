"""Exact edit-distance joins that avoid an all-pairs comparison.

Distances are Levenshtein distances over the whole text: insertions, deletions and substitutions of single code points.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.operators.components import star_edges
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import computed_once, spread, union_by_name
from reeltrace.storage.scratch import materialize

SEGMENTS = 5
_LONG_TEXT = 500

# Possible placements of two edits in a text's segments: (first segment, later segment, length change of each).
_UNEDITED_VARIANTS = [
    (low, high, 0, 0) for low, high in itertools.combinations(range(SEGMENTS), 2)
]
_EDITED_VARIANTS = [
    *[
        (low, high, *deltas)
        for low, high, _, _ in _UNEDITED_VARIANTS
        for deltas in itertools.product((-1, 0, 1), repeat=2)
    ],
    *[(low, low + 1, delta, 0) for low in range(SEGMENTS - 1) for delta in (-2, 2)],
    *[(SEGMENTS - 2, SEGMENTS - 1, 0, delta) for delta in (-2, 2)],
]


def one_edit_edges(texts: DataFrame, block_size: int = 256) -> DataFrame:
    """Return edges ``(node, other)`` between the ``id`` values of distinct, non-empty ``text`` values one edit apart.

    Each text is expanded into one deletion variant per position. Two texts differ by a substitution if they share a
    variant at the same position, and by an insertion if one is a variant of the other. Texts that differ at the same
    position form a clique, so star edges replace their pairwise edges while preserving connectivity.

    Variants are identified by a 128-bit digest. The prefix and suffix around each block of ``block_size`` positions
    are hashed once per block, so a long text is not rescanned in full for every position.
    """

    def split_into_blocks(last_start: str, width: int) -> DataFrame:
        prefix_and_suffix = f"left(text, start - 1), substr(text, start + {width})"
        return (
            spread(texts, "id")
            .selectExpr(
                "id",
                "text",
                f"explode(sequence(1, {last_start}, {block_size})) AS start",
            )
            .selectExpr(
                "id",
                f"xxhash64(1, {prefix_and_suffix})",
                f"xxhash64(2, {prefix_and_suffix})",
                f"substr(text, start, {width})",
            )
            .toDF("id", "high", "low", "inside")
        )

    def digest_exprs(block_expr: str) -> list[str]:
        return [
            f"xxhash64(high, {block_expr}) AS high",
            f"xxhash64(low, {block_expr}) AS low",
        ]

    variants = materialize(
        split_into_blocks("length(text)", block_size)
        .selectExpr("*", "explode(sequence(1, length(inside))) AS position")
        .selectExpr(
            "id",
            "position",
            *digest_exprs("overlay(inside PLACING '' FROM position FOR 1)"),
        )
    )
    originals = split_into_blocks("length(text) + 1", block_size - 1).selectExpr(
        "id AS other", *digest_exprs("inside")
    )
    insertions = lookup(variants, originals, ["high", "low"], "inner").selectExpr(
        "id AS node", "other"
    )
    return star_edges(variants, ["high", "low", "position"], "id").union(insertions)


def within_two_edits(
    probes: DataFrame, targets: DataFrame, pairs_per_row: float = 2.0
) -> DataFrame:
    """Return all ``(probe, target, distance)`` with distance at most 2. Each input is one column of distinct ``text``.

    Two edits affect at most two of a target's segments, so the remaining segments must match exactly. Texts are
    bucketed by those remaining segments and compared only within a bucket. An oversized bucket, such as that of a
    series with numbered episodes, is not compared directly or truncated. It is re-bucketed on the two unmatched
    segments until comparing costs at most ``pairs_per_row`` pairs for each row that another round would shuffle.
    """
    texts = union_by_name(
        [
            probes.selectExpr("text", "true AS is_probe"),
            targets.selectExpr("text", "false AS is_probe"),
        ]
    )
    texts = texts.selectExpr("text", "is_probe", "text AS open", "0L AS bucket")
    candidates = []
    while True:
        bucketed = _refine_buckets(spread(texts, "text"))
        refinement_cost = f"{pairs_per_row} * (probes * {len(_EDITED_VARIANTS)} + targets * {len(_UNEDITED_VARIANTS)})"
        buckets = (
            bucketed.groupBy("bucket")
            .agg(
                F.expr("count_if(is_probe) AS probes"),
                F.expr("count_if(NOT is_probe) AS targets"),
                F.expr("max(if(is_probe, 0, length(open))) AS still_open"),
            )
            .where("probes > 0 AND targets > 0")
            .selectExpr(
                "bucket",
                f"still_open > 2 AND double(probes) * targets > {refinement_cost} AS crowded",
            )
        )
        # The planner's size estimates miss the row explosion, so hint a shuffle join to avoid broadcasting either side.
        candidate_texts = materialize(
            lookup(bucketed, buckets.hint("shuffle_hash"), "bucket", "inner")
        )
        candidates.append(_compare_within_buckets(candidate_texts.where("NOT crowded")))
        texts = candidate_texts.where("crowded").drop("crowded")
        if texts.isEmpty():
            break
        texts = texts.distinct()
    with_distance = (
        union_by_name(candidates)
        .distinct()
        .withColumn("distance", F.levenshtein("probe", "target", 2))
    )
    return computed_once(with_distance, "distance").where("distance >= 0")


def _refine_buckets(texts: DataFrame) -> DataFrame:
    """Emit one row per edit placement, keeping two segments in ``open`` and hashing the rest into the bucket key."""

    def placements_expr(placements: list[tuple]) -> str:
        structs = ", ".join(f"struct{placement}" for placement in placements)
        return f"cast(array({structs}) AS array<struct<low: int, high: int, low_growth: int, high_growth: int>>)"

    def offset_expr(segment: str) -> str:
        return f"int(({segment}) * bigint(size) div {SEGMENTS})"

    def substr_expr(start: str, end: str) -> str:
        return f"substr(open, {start} + 1, {end} - {start})"

    fixed_segments = [
        substr_expr("0", "low_start"),
        substr_expr("low_end", "high_start"),
        "substr(open, high_end + 1)",
    ]
    return (
        texts.selectExpr(
            "*",
            "length(open) AS length",
            f"inline(if(is_probe, {placements_expr(_EDITED_VARIANTS)}, {placements_expr(_UNEDITED_VARIANTS)}))",
        )
        .selectExpr("*", "length - low_growth - high_growth AS size")
        .selectExpr(
            "*",
            f"{offset_expr('low')} AS low_start",
            f"{offset_expr('low + 1')} + low_growth AS low_end",
            f"{offset_expr('high')} + low_growth AS high_start",
            f"{offset_expr('high + 1')} + low_growth + high_growth AS high_end",
        )
        .where("size >= 0 AND low_start <= low_end AND high_start <= high_end")
        .selectExpr(
            "text",
            "is_probe",
            f"concat({substr_expr('low_start', 'low_end')}, {substr_expr('high_start', 'high_end')}) AS open",
            f"xxhash64(bucket, size, low, high, {', '.join(fixed_segments)}) AS bucket",
        )
    )


def _compare_within_buckets(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's candidate pairs. Pairs recur across buckets, so long texts are checked after deduplication."""
    probes = bucketed.where("is_probe").selectExpr("bucket", "text AS probe")
    targets = bucketed.where("NOT is_probe").selectExpr("bucket", "text AS target")
    is_candidate = f"length(probe) > {_LONG_TEXT} OR levenshtein(probe, target, 2) >= 0"
    return probes.join(targets, "bucket").where(is_candidate).select("probe", "target")
