"""Reconcile the loaded records against each server's source database.

A recording may look lost only because its record was never delivered, has changed since, or was purged on the server.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.functions.base import case_when
from reeltrace.functions.text import normalize_key
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import computed_once, union_by_name
from reeltrace.plans.catalog import TABLE_KEY
from reeltrace.sources.embedded import Contents, read_databases
from reeltrace.sources.layouts import FILES, JOBS, LAYOUTS, LOCATIONS, TASKS
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import publish_tables_atomically

_KEY_COLUMNS = {
    FILES: "file_id",
    LOCATIONS: "location_id",
    JOBS: "job_id",
    TASKS: "task_id",
}

# Per-table mapping of compared columns, from source name to loaded name. The record's id comes first.
_COMPARED_COLUMNS = {
    table: {"Id": _KEY_COLUMNS[table]}
    | {binding.source_name: binding.name for binding in bindings}
    for table, bindings in LAYOUTS.items()
}


def reconcile(contents: Contents, records: Records) -> DataFrame:
    """Compare the readable source tables with ``records``.

    Returns one row per mismatched ``server_id``, ``table_name`` and ``record_key``. Each side is deduplicated to the
    last row per normalised id, and rows without an id are ignored. The ``finding`` is ``undelivered`` (source only),
    ``purged`` (loaded only) or ``stale``, with its ``changed_columns``. Column names are matched case-insensitively,
    and columns missing from the source are not compared. Ids are normalised before comparison; all other values must
    match exactly.
    """
    source_names = F.transform("columns.column_name", lambda name: F.lower(name))
    expected_names = _array_for_table(
        {
            table: [name.lower() for name in columns]
            for table, columns in _COMPARED_COLUMNS.items()
        }
    )
    readable_tables = contents.tables.where(
        F.isnull("error") & F.col("table_name").isin(*_COMPARED_COLUMNS)
    ).select(
        *TABLE_KEY,
        F.transform(
            expected_names,
            lambda name: F.array_position(source_names, name).cast("int") - 1,
        ).alias("places"),
        _array_for_table(
            {
                table: list(columns.values())
                for table, columns in _COMPARED_COLUMNS.items()
            }
        ).alias("names"),
    )
    readable_tables = materialize(readable_tables)

    source_rows = lookup(contents.rows, readable_tables, TABLE_KEY, "inner")
    source_rows = source_rows.selectExpr(
        "*",
        "row_seq AS stored_seq",
        "transform(places, place -> get(fields, place)) AS raw",
    )
    loaded_rows = union_by_name(
        df.select(
            "server_id",
            F.lit(table),
            "row_seq",
            F.array(*_COMPARED_COLUMNS[table].values()),
        ).toDF(*TABLE_KEY, "loaded_seq", "raw")
        for table, df in records.tables().items()
    )
    normalized = F.zip_with("raw", "names", _normalize_for_comparison)
    combined = union_by_name(
        [source_rows, lookup(loaded_rows, readable_tables, TABLE_KEY, "inner")]
    )
    mismatches = (
        computed_once(
            combined.select(
                *TABLE_KEY, "stored_seq", "loaded_seq", normalized.alias("cells")
            ),
            "cells",
        )
        .where("cells[0] != ''")
        .groupBy(*TABLE_KEY, F.expr("cells[0] AS record_key"))
        .agg(
            F.expr("max_by(cells, stored_seq) AS stored"),
            F.expr("max_by(cells, loaded_seq) AS loaded"),
        )
        .where("NOT stored <=> loaded")
    )
    is_changed = "stored IS NOT NULL AND loaded IS NOT NULL AND places[i] >= 0 AND NOT stored[i] <=> loaded[i]"
    findings = lookup(mismatches, readable_tables, TABLE_KEY).selectExpr(
        *TABLE_KEY,
        "record_key",
        "CASE WHEN loaded IS NULL THEN 'undelivered' WHEN stored IS NULL THEN 'purged' ELSE 'stale' END AS finding",
        f"sort_array(filter(names, (name, i) -> {is_changed})) AS changed_columns",
    )
    return findings.where("finding != 'stale' OR size(changed_columns) > 0")


def source_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the records that are undelivered, stale or purged, and the servers and tables that were not compared."""
    fleet = FleetTables(spark, data_dir)
    contents = read_databases(
        fleet.table("server_databases"), only=list(_COMPARED_COLUMNS)
    )
    tables = {
        "findings": reconcile(contents, fleet.records),
        "not_compared": contents.tables.where("error IS NOT NULL").drop("columns"),
    }
    return publish_tables_atomically(
        spark, tables, output or scratch_folder(spark, "reconciliation")
    )["findings"]


def _array_for_table(values_by_table: dict[str, list[str]]) -> Column:
    return case_when(
        (F.col("table_name") == table, F.lit(values))
        for table, values in values_by_table.items()
    )


def _normalize_for_comparison(value: Column, column_name: Column) -> Column:
    return F.when(column_name.endswith("_id"), normalize_key(value)).otherwise(value)
