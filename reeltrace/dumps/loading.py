"""Load the dump files from all servers into the four record tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.discovery import discover_table_files
from reeltrace.dumps.lines import REJECT_COLUMNS, read_loose_dump_files, read_lines
from reeltrace.dumps.schemas import DUMP_NAME, DUMPED_TABLE, parse_schemas
from reeltrace.functions.unl import null_if_missing
from reeltrace.operators.joins import lookup
from reeltrace.operators.rows import union_by_name
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.sources.layouts import BOUND_COLUMNS, LAYOUTS
from reeltrace.sources.tables import Records
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import publish_tables_atomically

QUARANTINE = "quarantine"

# Schema of the rows produced by ``bind_dumps``, excluding any extra file metadata columns.
BOUND_SCHEMA = ", ".join(
    [
        "destination string, file_path string, line_no bigint",
        *(f"{name} string" for name in BOUND_COLUMNS),
        "reason string, field_count int, file_width int, raw_line string",
    ]
)


@dataclass(frozen=True)
class LoadedDumps:
    """Staged dump lines, each tagged with a ``destination``: one of the four tables or the quarantine table."""

    staged: DataFrame
    origin: tuple[str, ...]

    def table(self, name: str) -> DataFrame:
        """Return the valid rows of one table, with lineage columns followed by data columns."""
        data_columns = [binding.name for binding in LAYOUTS[name]]
        return self.staged.where(f"destination = '{name}'").select(
            *self.origin, *data_columns
        )

    def rejects(self) -> DataFrame:
        """Return the skipped files and the lines with too many fields, across all four tables."""
        return self.staged.where(f"destination = '{QUARANTINE}'").select(
            *self.origin, *REJECT_COLUMNS
        )

    def outputs(self) -> dict[str, DataFrame]:
        """Return the four tables and the quarantine table, keyed by name."""
        return {name: self.table(name) for name in LAYOUTS} | {
            QUARANTINE: self.rejects()
        }

    def records(self, file_order: tuple[str, ...] = ("file_path",)) -> Records:
        """Return the four tables for the audit, with a ``row_seq`` that sorts by ``file_order``, then line number."""
        sort_key = F.struct(*file_order, "line_no")
        return Records.from_tables(
            {name: self.table(name).withColumn("row_seq", sort_key) for name in LAYOUTS}
        )


def _standard_positions() -> str:
    """Build SQL for an array of the standard field positions of ``BOUND_COLUMNS``, selected by ``table_name``."""
    cases = []
    for table, bindings in LAYOUTS.items():
        positions = {binding.name: str(binding.position) for binding in bindings}
        cases.append(
            f"WHEN '{table}' THEN array({', '.join(positions.get(name, 'NULL') for name in BOUND_COLUMNS)})"
        )
    return f"CASE table_name {' '.join(cases)} END"


def _declared_positions(files: DumpFiles) -> DataFrame:
    """Resolve the positions of ``BOUND_COLUMNS`` by source column name, for each dump and table with a schema file."""
    position_exprs = []
    for name in BOUND_COLUMNS:
        is_source_column = " OR ".join(
            f"(table_name = '{table}' AND column_name = '{binding.source_name}')"
            for table, bindings in LAYOUTS.items()
            for binding in bindings
            if binding.name == name
        )
        position_exprs.append(f"min(field_position) FILTER (WHERE {is_source_column})")
    return (
        parse_schemas(files)
        .groupBy(*DUMPED_TABLE)
        .agg(F.expr(f"array({', '.join(position_exprs)}) AS declared"))
    )


def _bind_by_position(files: DataFrame) -> DataFrame:
    return files.selectExpr("*", f"{_standard_positions()} AS positions")


def _bind_by_name(files: DataFrame, declared: DataFrame) -> DataFrame:
    return lookup(files.selectExpr("*", DUMP_NAME), declared, DUMPED_TABLE).selectExpr(
        *files.columns,
        "nvl2(declared, 'name', 'position') AS bound_by",
        f"coalesce(declared, {_standard_positions()}) AS positions",
    )


def _field_at(position: str) -> str:
    return f"if(reason IS NULL AND {position} < kept_fields, get(raw_fields, {position}), NULL)"


def bind_dumps(files: DumpFiles, by_name: bool = False) -> LoadedDumps:
    """Discover and parse the four tables' files and map fields to columns, without casting or deduplicating.

    Fields are mapped by their standard position. With ``by_name``, they are mapped by column name wherever the dump
    has a schema file for the table, and the ``bound_by`` column records which method was used.
    """
    lineage_columns = (*files.described, "line_no")
    add_positions = _bind_by_position
    if by_name:
        lineage_columns += ("bound_by",)
        add_positions = partial(_bind_by_name, declared=_declared_positions(files))
    bound = read_lines(discover_table_files(files).transform(add_positions)).selectExpr(
        *lineage_columns,
        *[
            f"{_field_at(f'positions[{index}]')} AS {name}"
            for index, name in enumerate(BOUND_COLUMNS)
        ],
        *[f"nvl2(reason, {name}, NULL) AS {name}" for name in REJECT_COLUMNS],
        f"nvl2(reason, '{QUARANTINE}', table_name) AS destination",
    )
    staged = bound.withColumns({name: null_if_missing(name) for name in BOUND_COLUMNS})
    return LoadedDumps(staged, lineage_columns)


def load_dumps(files: DumpFiles, by_name: bool = False) -> LoadedDumps:
    """Materialize the result of ``bind_dumps``, partitioned by destination, so files are parsed only once."""
    bound = bind_dumps(files, by_name)
    return LoadedDumps(materialize(bound.staged, "destination"), bound.origin)


def publish_tables(loaded: LoadedDumps, output: str) -> DataFrame:
    """Publish the four tables (even if empty) and the quarantine table to ``output``, replacing the previous load.

    Returns the union of the four tables, read back from the published output.
    """
    published = publish_tables_atomically(
        loaded.staged.sparkSession, loaded.outputs(), output
    )
    combined = union_by_name(
        published[name].withColumn("table_name", F.lit(name)) for name in LAYOUTS
    )
    leading_columns = ("file_path", "line_no", "table_name")
    return combined.select(
        *dict.fromkeys(leading_columns + loaded.origin), *BOUND_COLUMNS
    )


def dump_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered dump files into four tables, mapping fields by position."""
    loaded = load_dumps(read_loose_dump_files(spark, data_dir))
    return publish_tables(loaded, output or scratch_folder(spark, "loaded"))


def dump_load_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered dump files using their schema files, to tolerate added or reordered columns."""
    loaded = load_dumps(read_loose_dump_files(spark, data_dir), by_name=True)
    return publish_tables(loaded, output or scratch_folder(spark, "loaded"))
