"""Serialise typed rows to dump lines and detect values that the format cannot preserve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from reeltrace.functions.unl import SEPARATOR, null_if_missing, on_one_line, unl_line
from reeltrace.operators.rows import computed_once, union_by_name
from reeltrace.sources.tables import LINEAGE_COLUMNS, FleetTables, Records


def _dumped_fields(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if field.name not in LINEAGE_COLUMNS]


def render_lines(df: DataFrame, table_name: str) -> DataFrame:
    """Serialise each row of a record table to a ``line``, alongside its lineage columns and ``table_name``."""
    line = unl_line(_dumped_fields(df))
    return df.select(
        *LINEAGE_COLUMNS, F.lit(table_name).alias("table_name"), line.alias("line")
    )


def render_records(records: Records) -> DataFrame:
    """Apply ``render_lines`` to all four tables and union the results."""
    return union_by_name(
        render_lines(df, name) for name, df in records.tables().items()
    )


def find_export_losses(records: Records) -> DataFrame:
    """Find string values that would change in a dump round trip, with the most severe loss type for each."""

    def unpivot_string_columns(table_name: str, df: DataFrame) -> DataFrame:
        string_columns = [
            field.name
            for field in _dumped_fields(df)
            if isinstance(field.dataType, StringType)
        ]
        return df.unpivot("row_seq", string_columns, "column_name", "value").withColumn(
            "table_name", F.lit(table_name)
        )

    loss_type = (
        F.when(F.col("value").contains(SEPARATOR), "separator")
        .when(null_if_missing("written").isNull(), "becomes_null")
        .when(F.expr("written != value"), "line_break")
    )
    return (
        union_by_name(
            unpivot_string_columns(name, df) for name, df in records.tables().items()
        )
        .where("value IS NOT NULL")
        .withColumn("written", on_one_line("value"))
        .select("table_name", "row_seq", "column_name", loss_type.alias("loss"))
        .transform(computed_once, "loss")
        .where("loss IS NOT NULL")
    )


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump line for every row of the four record tables."""
    return render_records(FleetTables(spark, data_dir).records).select(
        "table_name", "row_seq", "line"
    )


def export_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that the dump format would corrupt or lose, as a pre-export check."""
    return find_export_losses(FleetTables(spark, data_dir).records)
