"""Deduplication of repeatedly dumped location rows into copies: the latest record per file and exact path."""

from pyspark.sql import DataFrame

from reeltrace.functions.paths import location_class
from reeltrace.functions.quantities import size_bytes
from reeltrace.functions.text import normalize_key
from reeltrace.operators.rows import computed_once, last_per_key

COPY_KEY = ("file_key", "location_path")


def keyed_locations(locations: DataFrame) -> DataFrame:
    """Replace ``file_id`` with the normalized ``file_key`` in every location row."""
    return computed_once(
        locations.withColumn("file_key", normalize_key("file_id")).drop("file_id"),
        "file_key",
    )


def with_class_and_size(locations: DataFrame) -> DataFrame:
    """Add ``location_class`` and ``size_bytes``."""
    return locations.withColumns(
        {
            "location_class": location_class("location_path"),
            "size_bytes": size_bytes("file_size"),
        }
    )


def copy_observations(locations: DataFrame) -> DataFrame:
    """Return the location rows with a non-null file ID and path, including duplicates."""
    return keyed_locations(
        locations.where("file_id IS NOT NULL AND location_path IS NOT NULL")
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation of each copy, with its location class and size."""
    return with_class_and_size(last_per_key(observations, COPY_KEY, "row_seq"))


def current_copies(locations: DataFrame) -> DataFrame:
    """Return the latest record for each copy, even if it has no matching file record."""
    return latest_observations(copy_observations(locations))


def sized_copies(locations: DataFrame) -> DataFrame:
    """Return the current copies with a positive size."""
    return computed_once(current_copies(locations), "size_bytes").where(
        "size_bytes > 0"
    )
