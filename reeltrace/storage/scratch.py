"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltrace.errors import ConfigurationError
from reeltrace.storage.filesystem import Folder, parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Intermediate tables need no _SUCCESS marker because nothing checks for it.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reeltrace-"))
    return context.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, root).make_temporary("reeltrace")
    return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the context on exit, so that it does not accumulate in a streaming job."""
    with Folder(spark, _application_folder(spark)).temporary("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application or the enclosing ``scratch_scope`` exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``. It also enables column and partition pruning downstream, and lets
    the planner choose broadcast joins based on the table's actual size.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    parquet_writer(rows).options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(path)
