"""Finding the intervals that overlap without comparing those that do not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.operators.joins import lookup
from reeltrace.operators.ordered import with_running_total
from reeltrace.operators.rows import spread
from reeltrace.storage.scratch import materialize

# An interval's partners are handed out to tasks in batches of this many.
PAIR_BATCH_SIZE = 4096


def overlapping_pairs(
    intervals: DataFrame, groups: Sequence[str], batch: int = PAIR_BATCH_SIZE
) -> DataFrame:
    """Every pair of overlapping half-open intervals of a group, once.

    ``intervals`` has a unique ``id``, non-null ``groups``, ``start`` < ``end`` and any further columns. The result has
    ``groups`` and the structs ``first`` and ``second``; ``first`` has the lower start, then the lower id.

    With a group's intervals numbered by start, the partners of one are exactly those that follow it up to the last
    that starts before it ends. One running count over starts and ends gives both numbers, so the work grows with the
    input and the result, whatever the lengths of the intervals.
    """
    interval = F.struct(*[name for name in intervals.columns if name not in groups])
    # At the same instant an end sorts before a start, so intervals that only touch are no pair.
    moments = F.array(
        F.struct(
            F.col("start").alias("at"),
            F.lit(1).alias("opens"),
            interval.alias("interval"),
        ),
        F.struct(
            F.col("end").alias("at"),
            F.lit(0).alias("opens"),
            F.lit(None).alias("interval"),
        ),
    )
    events = intervals.select(*groups, "id", F.inline(moments))
    counted = with_running_total(
        events, groups, ["at", "opens", "id"], F.col("opens"), "started"
    )
    numbered = materialize(
        counted.groupBy(*groups, "id").agg(
            F.min("started").alias("place"),
            F.max("started").alias("reach"),
            F.max_by("interval", "opens").alias("interval"),
        )
    )
    batches = (
        numbered.where("reach > place")
        .selectExpr(
            *groups,
            "id",
            "interval AS first",
            "reach",
            f"explode(sequence(place + 1, reach, {batch})) AS low",
        )
        .transform(spread, "id", "low")
    )
    wanted = batches.selectExpr(
        *groups,
        "first",
        f"explode(sequence(low, least(low + {batch - 1}, reach))) AS place",
    )
    partners = numbered.selectExpr(*groups, "place", "interval AS second")
    return lookup(wanted, partners, [*groups, "place"]).select(
        *groups, "first", "second"
    )
