"""Convert micro-batches of keyed rows into a changelog, in which a key's new row retracts its previous one.

State is stored in a sorted table with one ``new`` struct per key. Spark's built-in keyed state would also work, but
reading a key's previous value from it requires a Python stateful operator, which costs milliseconds per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.operators.rows import union_by_name
from reeltrace.storage.skipping import SortedRows


def get_latest_row_changes(
    state: SortedRows, batch_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the keys whose latest row is changed by ``batch_df``, with that row as ``new`` and the previous as ``old``.

    Both are structs of ``order_by``, which determines the latest row, and the other non-key columns. The result is the
    next segment of ``state``. Only row groups for the batch's keys are read, and each task shuffles one row per key.
    """
    incoming_df = batch_df.select(
        key, F.struct(order_by, *batch_df.drop(key, order_by).columns).alias("new")
    )
    existing_df = state.matching(batch_df.select(key)).selectExpr(
        key, "new", "new AS old"
    )
    merged_df = (
        union_by_name([existing_df, incoming_df])
        .groupBy(key)
        .agg(F.expr("max(new) AS new"), F.expr("max(old) AS old"))
    )
    return merged_df.where("NOT new <=> old")


def to_changelog(changes_df: DataFrame, order_by: str) -> DataFrame:
    """Unpivot the result of ``get_latest_row_changes`` into rows with a ``delta`` of 1 for ``new`` and -1 for ``old``.

    The ``order_by`` field is dropped, and updates that change only that field are ignored.
    """
    values_df = changes_df.select(
        *[F.col(side).dropFields(order_by).alias(side) for side in ("new", "old")]
    )
    deltas_df = values_df.where("NOT new <=> old").selectExpr(
        "stack(2, new, 1L, old, -1L) AS (side, delta)"
    )
    return deltas_df.where("side IS NOT NULL").select("side.*", "delta")
