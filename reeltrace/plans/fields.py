"""Row-level derived columns, for checking how the audit parsed dirty values."""

from pyspark.sql import DataFrame, SparkSession

from reeltrace.functions.paths import codec, location_class, workflow
from reeltrace.functions.quantities import (
    duration_label,
    size_bytes,
    size_label,
    timecode_seconds,
)
from reeltrace.functions.text import clean_name, embedded_guid, normalize_key
from reeltrace.sources.tables import FleetTables


def file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file row's three join keys: normalised id, cleaned name and embedded GUID."""
    return FleetTables(spark, data_dir).files.select(
        "row_seq",
        normalize_key("file_id").alias("file_key"),
        clean_name("file_name").alias("clean_name"),
        embedded_guid("file_name").alias("file_guid"),
    )


def planned_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task row's planned duration, in seconds and formatted for the report."""
    tasks = FleetTables(spark, data_dir).tasks
    durations = tasks.select(
        "row_seq", timecode_seconds("duration_tc").alias("duration_seconds")
    )
    return durations.withColumn("duration_label", duration_label("duration_seconds"))


def location_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location row's quality class and its size, in bytes and formatted for the report."""
    classified = FleetTables(spark, data_dir).locations.select(
        "row_seq",
        location_class("location_path").alias("location_class"),
        size_bytes("file_size").alias("size_bytes"),
    )
    return classified.withColumn("size_label", size_label("size_bytes"))


def workflow_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workflow and codec parsed from each location row's path."""
    return FleetTables(spark, data_dir).locations.select(
        "row_seq",
        workflow("location_path").alias("workflow"),
        codec("location_path").alias("codec"),
    )
