"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions.

These joins use no broadcast hints: the lookup tables grow with the fleet, so Spark broadcasts one only when it is
small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOT_COLUMN = "_slot"
_STRUCT_KEY_COLUMN = "_boxed_key"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    salt_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key. Null keys never match.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table that was just grouped by the
    join key does not: its partitioning is reused, so all rows of a hot key land in one task. Also joining on a hash of
    the key forces a separate shuffle of the small, aggregated table, which lets AQE split skewed partitions by size.

    If most keys are null, set ``salt_nulls_by`` to a column of ``rows`` to salt those rows across all partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = probe_hash = F.xxhash64(*join_keys)
    if salt_nulls_by:
        probe_hash = F.when(
            F.isnull(join_keys[0]), F.xxhash64(salt_nulls_by)
        ).otherwise(key_hash)
    return (
        rows.withColumn(_SLOT_COLUMN, probe_hash)
        .join(table.withColumn(_SLOT_COLUMN, key_hash), [_SLOT_COLUMN, *join_keys], how)
        .drop(_SLOT_COLUMN)
    )


def null_safe_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup``, but with null-safe equality so that null keys match each other."""
    join_keys = [on] if isinstance(on, str) else list(on)
    struct_key = F.struct(*join_keys)
    return (
        rows.withColumn(_STRUCT_KEY_COLUMN, struct_key)
        .join(
            table.withColumn(_STRUCT_KEY_COLUMN, struct_key).drop(*join_keys),
            _STRUCT_KEY_COLUMN,
            how,
        )
        .drop(_STRUCT_KEY_COLUMN)
    )


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``keys`` on all of its columns, using null-safe equality.

    Pass a materialized ``keys`` table: with its size known, Spark can broadcast it without first shuffling ``rows``.
    """
    return null_safe_lookup(rows, keys.distinct(), keys.columns, "left_semi")


def left_join_details(
    parents: DataFrame,
    details: DataFrame,
    on: str,
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``parents`` to their ``details`` (one-to-many, possibly skewed) using null-safe equality.

    Spark cannot split the nullable side of an outer join, so each parent without details gets a placeholder detail row
    and the details are inner-joined to the parents. ``parent_keys`` may supply the distinct parent keys more cheaply.
    """
    keys = parents.select(on) if parent_keys is None else parent_keys
    unmatched_keys = null_safe_lookup(
        keys, details.select(on).distinct(), on, "left_anti"
    )
    return null_safe_lookup(
        details.unionByName(unmatched_keys, allowMissingColumns=True),
        parents,
        on,
        "inner",
    )
