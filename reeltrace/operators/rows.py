"""Deduplication by key with an explicit ordering, plus helpers for partitioning and query planning."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _select_row_per_key(
    rows: DataFrame, keys: str | Sequence[str], order_col: str, agg_func: str
) -> DataFrame:
    # One aggregate per column lets Spark prune unused columns all the way down to the scan.
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg_exprs = [
        (
            f"{agg_func}(`{name}`) AS `{name}`"
            if name == order_col
            else f"{agg_func}_by(`{name}`, `{order_col}`) AS `{name}`"
        )
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def first_per_key(
    rows: DataFrame, keys: str | Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. See ``last_per_key``."""
    return _select_row_per_key(rows, keys, order_col, "min")


def last_per_key(
    rows: DataFrame, keys: str | Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key, preserving nulls. Null keys form their own group.

    ``order_col`` must be non-null, and rows with the same key may tie on it only if they are identical. Partial
    aggregation shuffles one row per key from each task, so a hot key costs no more than any other.
    """
    return _select_row_per_key(rows, keys, order_col, "max")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` across all shuffle partitions.

    AQE coalesces partitions by byte size. Use this for small rows that are expensive to process or have high fan-out.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Return ``rows`` unchanged, but block predicate pushdown on the columns ``names`` to avoid recomputing them.

    Spark pushes a filter, or a join's inferred null check, below a projection by inlining the expression at every
    reference to the column, and evaluates each copy separately. For parsed text this multiplies the cost of a scan.
    Filters on other columns are still pushed down to the files.
    """
    with_barrier = rows.selectExpr(
        f"* EXCEPT ({', '.join(names)})",
        f"inline_outer(array(struct({', '.join(names)})))",
    )
    return with_barrier.selectExpr(*rows.columns)
