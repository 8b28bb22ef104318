"""Connected components of a graph of any size and diameter."""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.operators.joins import lookup
from reeltrace.storage.scratch import materialize

# At or below this edge count, further contraction rounds are mostly overhead, so a single task finishes the merge.
LOCAL_MERGE_EDGE_THRESHOLD = 100_000


def star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Return edges ``(node, other)`` that connect each group's members to the group's minimum node."""
    hubs = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("other"), F.max(node_col).alias("_greatest"))
        .where("other != _greatest")
        .drop("_greatest")
    )
    return (
        lookup(members, hubs, group_cols, "inner")
        .selectExpr(f"{node_col} AS node", "other")
        .where("node != other")
    )


def connected_components(
    edges: DataFrame, local_merge_threshold: int = LOCAL_MERGE_EDGE_THRESHOLD
) -> DataFrame:
    """Label each non-isolated ``node`` in the edges ``(node, other)`` with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). In each
    round, a node is merged into whichever of itself and its neighbours has the minimum hash. This removes a roughly
    constant fraction of the nodes, so even a long chain takes a logarithmic number of shrinking rounds. Neighbours are
    only aggregated with ``min``, never collected. Once at most ``local_merge_threshold`` edges remain, they are merged
    with union-find in a single task.
    """
    round_labels = []
    for seed in itertools.count():
        edges = materialize(
            edges.where("node != other")
            .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
            .distinct()
        )
        if round_labels and edges.count() <= local_merge_threshold:
            break
        labels = materialize(_least_hashed_neighbour(edges, seed))
        round_labels.append(labels)
        edges = _relabel(_relabel(edges, "node", labels), "other", labels)

    # Compose the labels in reverse order so that each join is only as large as its own round.
    components = materialize(
        edges.coalesce(1).mapInArrow(_merge_remaining_edges, round_labels[0].schema)
    )
    for labels in reversed(round_labels):
        components = _relabel(labels, "component", components)
    return components


def _least_hashed_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key_expr(col_name: str) -> str:
        return f"named_struct('hash', xxhash64({col_name}, {seed}), 'id', {col_name})"

    return (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(
            F.expr(
                f"min(least({sort_key_expr('node')}, {sort_key_expr('other')})).id AS component"
            )
        )
    )


def _merge_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch["node"].type
        for node, other in zip(
            batch["node"].to_pylist(), batch["other"].to_pylist(), strict=True
        ):
            parents[find_root(node)] = find_root(other)
    if parents:
        yield pa.record_batch(
            {
                "node": pa.array(list(parents), node_type),
                "component": pa.array(map(find_root, parents), node_type),
            }
        )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup(
        rows, labels.selectExpr(f"node AS {column}", "component AS _label"), column
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(
        *rows.columns
    )
