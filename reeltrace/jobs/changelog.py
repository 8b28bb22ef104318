"""Change data capture (CDC) from each server's full dumps, showing when a recording's rows were updated or deleted."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.functions.text import normalize_key
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import computed_once, last_per_key, union_by_name
from reeltrace.sources.tables import LINEAGE_COLUMNS, RECORD_TABLES, FleetTables
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import publish_tables_atomically

LOG_COLUMNS = (
    "server_id",
    "dump_date",
    "record_key",
    "previous_date",
    "change_kind",
    "changed_columns",
    "row_seq",
)

_SNAPSHOT_KEY = ["server_id", "dump_date"]

# Foreign keys count as unchanged if they differ only in case or surrounding whitespace.
_FOREIGN_KEYS = ("file_id", "job_id")


def build_change_logs(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build a change log per table, with a row for each record that changed between a server's consecutive snapshots.

    A snapshot is identified by ``server_id`` and ``dump_date`` and deduplicated to the last row per ``record_key``: the
    normalized first column after ``LINEAGE_COLUMNS``. Rows with a null or empty key are dropped. ``change_kind`` is
    ``insert``, ``update`` (with ``changed_columns``) or ``delete``. ``LOG_COLUMNS`` are followed by the record's own
    columns, which hold the new values or, for a delete, the last known values.
    """
    snapshots = union_by_name(
        df.select(F.lit(name).alias("table_name"), *_SNAPSHOT_KEY)
        for name, df in tables.items()
    ).distinct()
    # Each window partition has at most one row per day.
    window = Window.partitionBy("table_name", "server_id").orderBy("dump_date")
    adjacent_dates = {
        "previous_date": F.lag("dump_date").over(window),
        "next_date": F.lead("dump_date").over(window),
    }
    snapshot_dates = materialize(snapshots.withColumns(adjacent_dates))
    return {
        name: _diff_snapshots(df, snapshot_dates.where(F.col("table_name") == name))
        for name, df in tables.items()
    }


def get_records_as_of(change_log: DataFrame, as_of_date: date) -> DataFrame:
    """Replay a table's ``change_log`` to rebuild each server's latest snapshot on or before ``as_of_date``."""
    latest = last_per_key(
        change_log.where(F.col("dump_date") <= as_of_date),
        ["server_id", "record_key"],
        "dump_date",
    )
    return latest.where("change_kind != 'delete'").select(
        "server_id", "record_key", *change_log.drop(*LOG_COLUMNS).columns
    )


def dump_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a replayable log of inserts, updates and deletes for each table, replacing the previous logs."""
    tables = {
        RECORD_TABLES[name]: df
        for name, df in FleetTables(spark, data_dir).records.tables().items()
    }
    logs = publish_tables_atomically(
        spark, build_change_logs(tables), output or scratch_folder(spark, "changelog")
    )
    return union_by_name(
        log.select(F.lit(name).alias("table_name"), *LOG_COLUMNS)
        for name, log in logs.items()
    )


def _diff_snapshots(df: DataFrame, snapshot_dates: DataFrame) -> DataFrame:
    """Diff snapshots in one shuffle by emitting each row as the new side of its snapshot and the old side of the next."""
    id_column, *value_columns = df.drop(*LINEAGE_COLUMNS).columns
    record = F.struct("row_seq", id_column, *value_columns).alias("record")
    keyed = computed_once(
        df.select(*_SNAPSHOT_KEY, normalize_key(id_column).alias("record_key"), record),
        "record_key",
    )
    stacked = lookup(
        keyed.where("record_key != ''"), snapshot_dates, _SNAPSHOT_KEY, "inner"
    ).selectExpr(
        "server_id",
        "record_key",
        "record",
        "stack(2, true, dump_date, previous_date, false, next_date, dump_date) AS (is_new, dump_date, previous_date)",
    )
    new, old = (
        F.expr(f"max_by(record, if({condition}, record.row_seq, NULL))")
        for condition in ("is_new", "NOT is_new")
    )
    paired = (
        stacked.where("dump_date IS NOT NULL")
        .groupBy(*_SNAPSHOT_KEY, "record_key", "previous_date")
        .agg(new.alias("new"), old.alias("old"))
    )
    change_kind = F.expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    )
    diff_exprs = [
        F.when((change_kind == "update") & _column_changed(name), name)
        for name in sorted(value_columns)
    ]
    changed_columns = F.array_compact(F.array(*diff_exprs))
    classified = paired.withColumns(
        {
            "change_kind": change_kind,
            "changed_columns": changed_columns,
            "record": F.coalesce("new", "old"),
        }
    )
    changes = computed_once(classified, "changed_columns").where(
        "change_kind != 'update' OR size(changed_columns) > 0"
    )
    return changes.select(*LOG_COLUMNS[:-1], "record.*")


def _column_changed(name: str) -> Column:
    old, new = map(
        normalize_key if name in _FOREIGN_KEYS else F.col,
        (f"old.{name}", f"new.{name}"),
    )
    return ~old.eqNullSafe(new)
