"""Infer candidate keys and foreign keys for the dumped tables, since the schema files declare neither.

Inference uses only the data. Each distinct value is mapped to the set of columns that contain it, and identical sets
are counted before columns are paired, so the cost per value is not quadratic in the number of columns (Kruse,
Papenbrock and Naumann, "Scaling out the discovery of inclusion dependencies", 2015).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.dumps.lines import read_loose_dump_files, read_lines
from reeltrace.dumps.schemas import declared_columns
from reeltrace.functions.text import normalize_key
from reeltrace.functions.unl import null_if_missing
from reeltrace.operators.joins import lookup
from reeltrace.sources.dump_files import DumpFiles
from reeltrace.storage.scratch import materialize

MIN_UNIQUENESS = 0.95
MIN_COVERAGE = 0.5

_COLUMN_KEY = ["table_name", "column_name"]
_FROM = ["from_table", "from_column"]
_TO = ["to_table", "to_column"]


def discover_links(
    files: DumpFiles,
    min_uniqueness: float = MIN_UNIQUENESS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per inferred foreign key from a column to a candidate key of another table.

    The key must contain at least ``min_coverage`` of the column's distinct values. A column is a candidate key if its
    per-file distinct counts sum to at least ``min_uniqueness`` of those files' rows. Counting per file allows a record
    to recur in later dumps.

    Columns are combined across dumps by exact table and column name. Values are compared as normalised ids, excluding
    nulls and empty strings. Links may be bidirectional or coincidental. Files without a schema, skipped files and
    lines with too many fields are ignored.
    """
    declared = materialize(
        declared_columns(files).withColumn("number", F.monotonically_increasing_id())
    )
    column_ids = declared.groupBy(*_COLUMN_KEY).agg(F.min("number").alias("column_no"))
    value_counts = materialize(
        _count_values(files, lookup(declared, column_ids, _COLUMN_KEY))
    )

    agg_exprs = (
        "count_if(value != '') AS distinct_values",
        "sum(if(value != '', files, 0)) / sum(rows) AS uniqueness",
    )
    profiles = materialize(
        value_counts.groupBy("column_no")
        .agg(*map(F.expr, agg_exprs))
        .join(column_ids, "column_no")
    )
    source_columns = profiles.select("column_no", *_COLUMN_KEY, "distinct_values").toDF(
        "source", *_FROM, "from_values"
    )
    candidate_keys = profiles.select("column_no", *_COLUMN_KEY, "uniqueness").toDF(
        "key", *_TO, "key_uniqueness"
    )
    candidate_keys = candidate_keys.where(F.col("key_uniqueness") >= min_uniqueness)

    columns_by_value = (
        value_counts.where("value != ''")
        .groupBy("value")
        .agg(F.expr("sort_array(collect_list(column_no)) AS holders"))
    )
    column_sets = columns_by_value.where("size(holders) > 1").groupBy("holders").count()
    overlap_counts = (
        lookup(
            column_sets.withColumn("key", F.explode("holders")),
            candidate_keys,
            "key",
            "inner",
        )
        .withColumn("source", F.explode("holders"))
        .groupBy("source", *candidate_keys.columns)
        .agg(F.sum("count").alias("shared_values"))
    )
    links = overlap_counts.join(source_columns, "source").withColumn(
        "coverage", F.col("shared_values") / F.col("from_values")
    )
    links = links.where(
        (F.col("from_table") != F.col("to_table")) & (F.col("coverage") >= min_coverage)
    )
    return links.select(
        *_FROM, *_TO, "from_values", "shared_values", "coverage", "key_uniqueness"
    )


def link_discovery(
    spark: SparkSession,
    data_dir: str,
    min_uniqueness: float = MIN_UNIQUENESS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Infer foreign key relationships between the delivered tables from their values."""
    return discover_links(
        read_loose_dump_files(spark, data_dir), min_uniqueness, min_coverage
    )


def _count_values(files: DumpFiles, declared: DataFrame) -> DataFrame:
    """Count ``files`` and ``rows`` per ``column_no`` and ``value``. Missing values are counted as empty strings."""
    positions_expr = "collect_list(struct(column_no, field_position)) AS places"
    layouts = materialize(
        declared.groupBy("file_path").agg(
            F.min("number").alias("file_no"), F.expr(positions_expr)
        )
    )
    lines = read_lines(
        files.transform(partial(lookup, table=layouts, on="file_path", how="inner"))
    )
    cells = lines.where("reason IS NULL").select(
        "file_no", "raw_fields", "kept_fields", F.inline("places")
    )
    cells = cells.selectExpr(
        "*",
        "if(field_position < kept_fields, get(raw_fields, field_position), NULL) AS field",
    )
    value = F.coalesce(normalize_key(null_if_missing("field")), F.lit("")).alias(
        "value"
    )
    per_file_counts = cells.groupBy("column_no", value, "file_no").count()
    return per_file_counts.groupBy("column_no", "value").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
