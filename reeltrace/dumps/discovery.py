"""Discover the dump files for each of the four tables.

A table consists of all files matching ``TABLE*.unl``, so ``JobsHistory.unl`` belongs to ``Jobs``. If a folder has no
match, discovery falls back to the lowercase table name. File contents are not inspected.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltrace.operators.joins import lookup
from reeltrace.operators.ordered import with_row_number
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.layouts import LAYOUTS
from reeltrace.sources.tables import FleetTables
from reeltrace.storage.scratch import materialize

_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_FOLDER_EXPR = (
    f"left(file_path, length(file_path) - length({_FILE_NAME_EXPR}) - 1) AS folder"
)
_IS_FALLBACK_MATCH = f"NOT startswith({_FILE_NAME_EXPR}, table_name)"


def _find_candidate_files(files: DataFrame) -> DataFrame:
    """Keep ``.unl`` files prefixed with an exact or lowercase table name, and add ``table_name``."""
    cases = " ".join(
        f"WHEN startswith({_FILE_NAME_EXPR}, '{table}') OR startswith({_FILE_NAME_EXPR}, '{table.lower()}') THEN '{table}'"
        for table in LAYOUTS
    )
    unl_files = files.where("endswith(file_path, '.unl')").selectExpr(
        "*", f"CASE {cases} END AS table_name"
    )
    return unl_files.where("table_name IS NOT NULL")


def find_shadowed_files(paths: DataFrame) -> DataFrame:
    """Return lowercase fallback matches whose folder also contains an exact-case match for the same table."""
    candidates = _find_candidate_files(paths).selectExpr("*", _FOLDER_EXPR)
    exact_matches = (
        candidates.where(f"NOT {_IS_FALLBACK_MATCH}")
        .select("folder", "table_name")
        .distinct()
    )
    return lookup(
        candidates.where(_IS_FALLBACK_MATCH),
        exact_matches,
        ["folder", "table_name"],
        "left_semi",
    ).select("file_path")


def discover_table_files(files: DumpFiles) -> DumpFiles:
    """Return the files that belong to the four tables, with their ``table_name``.

    The small set of shadowed files is computed from paths alone, so file contents are scanned once and never shuffled.
    """
    shadowed = materialize(find_shadowed_files(files.paths()))
    return files.transform(
        lambda df: lookup(_find_candidate_files(df), shadowed, "file_path", "left_anti")
    )


def rank_for_loading(paths: DataFrame) -> DataFrame:
    """Return the discovered files with a per-table ``load_rank``, ordered by path across all folders."""
    candidates = _find_candidate_files(paths).selectExpr(
        "*", f"{_IS_FALLBACK_MATCH} AS by_fallback"
    )
    discovered = candidates.join(find_shadowed_files(paths), "file_path", "left_anti")
    return with_row_number(discovered, ["table_name"], ["file_path"], "load_rank")


def dump_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files that the audit loads, with their table and the load order that sets row precedence."""
    return rank_for_loading(
        FleetTables(spark, data_dir).table("dump_files").select("file_path")
    )
