"""Order-dependent operators for groups that may be too large for one task.

A window function processes a whole group in one task. These operators range-partition the table evenly, apply the
window within each partition, and propagate one summary row per partition and group across partition boundaries. A
boundary splits at most one group, so at most two rows per partition are carried over, and only those are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltrace.operators.joins import null_safe_lookup
from reeltrace.operators.rows import shuffle_partitions
from reeltrace.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


class _RangePartitions:
    """``rows`` range-partitioned by ``group_cols`` and ``order_cols``, with windows within and across partitions."""

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        # Range bounds are sampled, so materialize the partition IDs to keep them stable in all later steps.
        self.stored = materialize(
            rows.repartitionByRange(*group_cols, *order_cols).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        self.rows = self.stored.repartitionById(shuffle_partitions(rows), _SLICE_COLUMN)
        self.keys = [*group_cols, _SLICE_COLUMN]
        self._groups = group_cols
        self._order = order_cols

    def inside(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *map(F.desc if backwards else F.asc, self._order)
        )

    def across(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy(
            F.desc(_SLICE_COLUMN) if backwards else _SLICE_COLUMN
        )

    def summary(self, *aggregates: Column) -> DataFrame:
        return self.stored.groupBy(*self.keys).agg(*aggregates)

    def carry(self, rows: DataFrame, carryover: DataFrame) -> DataFrame:
        return null_safe_lookup(rows, F.broadcast(carryover), self.keys)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add each group's cumulative sum of ``value`` as ``output_col``. ``order_cols`` must be unique within a group."""
    partitions = _RangePartitions(rows, group_cols, order_cols)
    carryover = (
        partitions.summary(F.sum(value).alias("_total"))
        .select(
            *partitions.keys,
            F.sum("_total")
            .over(_preceding_frame(partitions.across()))
            .alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    running_total = F.sum(value).over(
        _cumulative_frame(partitions.inside())
    ) + F.zeroifnull("_carried")
    return partitions.carry(partitions.rows, carryover).select(
        *rows.columns, running_total.alias(output_col)
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``."""
    return with_running_total(rows, group_cols, order_cols, F.lit(1), output_col)


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of non-null ``value_col``. Spark's built-in median holds a whole group in memory."""
    value_counts = (
        rows.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    partitions = _RangePartitions(value_counts, group_cols, [value_col])
    row_count = F.sum("_rows")
    contains_median = "_size BETWEEN 2 * (_upto - _rows) AND 2 * _upto"
    # Use the summaries to locate the partitions containing each group's median, and search only those.
    median_partitions = materialize(
        partitions.summary(row_count.alias("_rows"))
        .withColumns(
            {
                "_upto": row_count.over(_cumulative_frame(partitions.across())),
                "_size": row_count.over(Window.partitionBy(*group_cols)),
            }
        )
        .where(contains_median)
        .selectExpr(*partitions.keys, "_size", "_upto - _rows AS _carried")
    )
    return (
        null_safe_lookup(partitions.stored, median_partitions, partitions.keys, "inner")
        .withColumn(
            "_upto",
            F.col("_carried") + row_count.over(_cumulative_frame(partitions.inside())),
        )
        .where(contains_median)
        .groupBy(*group_cols)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )


def bidirectional_asof_join(
    rows: DataFrame,
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    row_id_col: str,
) -> DataFrame:
    """As-of join ``rows`` to the nearest preceding and following ``events`` in the same group.

    ``before`` is the last event at or before the row's ``time_col``, and ``after`` is the first one after it. Each is
    a struct of the ``events`` columns other than ``group_cols``, or null. ``events`` must have at most one row per
    group and non-null ``time_col``. ``row_id_col`` breaks ties between rows with the same group and time. Rows with a
    null ``time_col`` sort before all events.
    """
    event_struct = F.struct(
        *[name for name in events.columns if name not in group_cols]
    ).alias("_mark")
    timeline = rows.withColumn("_is_row", F.lit(True)).unionByName(
        events.select(
            *group_cols, time_col, event_struct, F.lit(False).alias("_is_row")
        ),
        allowMissingColumns=True,
    )
    partitions = _RangePartitions(
        timeline, group_cols, [time_col, "_is_row", row_id_col]
    )
    event_time = F.col(f"_mark.{time_col}")
    carryover = (
        partitions.summary(
            F.min_by("_mark", event_time).alias("_first"),
            F.max_by("_mark", event_time).alias("_last"),
        )
        .select(
            *partitions.keys,
            F.last("_last", ignorenulls=True)
            .over(_preceding_frame(partitions.across()))
            .alias("_earlier"),
            F.last("_first", ignorenulls=True)
            .over(_preceding_frame(partitions.across(backwards=True)))
            .alias("_later"),
        )
        .where("_earlier IS NOT NULL OR _later IS NOT NULL")
    )
    last_event = F.last("_mark", ignorenulls=True)
    before = F.coalesce(
        last_event.over(_cumulative_frame(partitions.inside())), "_earlier"
    )
    after = F.coalesce(
        last_event.over(_cumulative_frame(partitions.inside(backwards=True))), "_later"
    )
    return (
        partitions.carry(partitions.rows, carryover)
        .select(*rows.columns, "_is_row", before.alias("before"), after.alias("after"))
        .where("_is_row")
        .drop("_is_row")
    )


def find_consecutive_runs(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value_col``, using null-safe equality.

    ``run_no`` is the 1-based run number within the group and ``run_rows`` is the run length. ``run_start`` is the value
    of ``order_cols[0]`` in the run's first row, and ``next_start`` is the next run's ``run_start``, or null.
    """
    partitions = _RangePartitions(
        rows.select(*group_cols, *order_cols, value_col), group_cols, order_cols
    )
    within_partition = partitions.inside()
    across_partitions = partitions.across()
    # Wrap the value in a struct to distinguish a null value from the null that lag() returns at a window boundary.
    value_struct = F.struct(value_col)
    numbered = partitions.rows.withColumn(
        "_opens", ~F.lag(value_struct).over(within_partition).eqNullSafe(value_struct)
    ).withColumn(
        "_piece", F.count_if("_opens").over(_cumulative_frame(within_partition))
    )
    partial_runs = materialize(
        numbered.groupBy(*partitions.keys, "_piece", value_col)
        .agg(F.min(order_cols[0]).alias("_start"), F.count("*").alias("_rows"))
        .withColumn(
            "_next",
            F.lead("_start").over(
                Window.partitionBy(*partitions.keys).orderBy("_piece")
            ),
        )
    )
    # A run that spans partition boundaries is split into partial runs, which all take the run number of the first.
    continues_run = (
        F.lag("_last").over(across_partitions).eqNullSafe(F.col("_first")).cast("int")
    )
    carryover = (
        partial_runs.groupBy(*partitions.keys)
        .agg(
            F.min_by(value_struct, "_piece").alias("_first"),
            F.max_by(value_struct, "_piece").alias("_last"),
            F.count("*").alias("_pieces"),
            F.min("_start").alias("_start"),
        )
        .withColumn("_opened", F.col("_pieces") - continues_run)
        .select(
            *partitions.keys,
            (
                F.sum("_opened").over(_cumulative_frame(across_partitions))
                - F.col("_pieces")
            ).alias("_shift"),
            F.lead("_start").over(across_partitions).alias("_next_slice"),
        )
        .where("_shift != 0 OR _next_slice IS NOT NULL")
    )
    return (
        partitions.carry(partial_runs, carryover)
        .groupBy(
            *group_cols,
            F.expr("_piece + coalesce(_shift, 0)").alias("run_no"),
            value_col,
        )
        .agg(
            F.min("_start").alias("run_start"),
            F.max_by(F.coalesce("_next", "_next_slice"), _SLICE_COLUMN).alias(
                "next_start"
            ),
            F.sum("_rows").alias("run_rows"),
        )
    )
