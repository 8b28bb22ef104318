"""Numbered export files for end users, who find them by fixed file names rather than through a journal."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.storage.filesystem import Folder


class FileSeries(NamedTuple):
    """An export's ``files`` (one row per ``file_name``) and its ``rows`` (with ``file_name`` and ``file_row``)."""

    files: DataFrame
    rows: DataFrame


def split_into_files(
    df: DataFrame, row_number_col: str, rows_per_file: int, folder: Folder, pattern: str
) -> FileSeries:
    """Split materialized ``df`` by its 1-based ``row_number_col`` into files named by ``pattern``, numbered from 1.

    If a previous export in ``folder`` had more files, the series is padded with files that have no rows. Writing it
    then overwrites all stale rows without deleting any file or touching unrelated ones.
    """
    file_count = max(1, math.ceil(df.count() / rows_per_file))
    while folder.has(pattern % (file_count + 1)):
        file_count += 1
    file_ids = df.sparkSession.range(1, file_count + 1, numPartitions=1)
    position_cols = {
        "file_name": F.format_string(
            pattern, F.expr(f"({row_number_col} - 1) div {rows_per_file} + 1")
        ),
        "file_row": (F.col(row_number_col) - 1) % rows_per_file + 1,
    }
    return FileSeries(
        file_ids.select(F.format_string(pattern, "id").alias("file_name")),
        df.withColumns(position_cols),
    )
