"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_COMMON_SETTINGS = {
    # Split skewed join partitions above twice the median size, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most dump files are a few kilobytes. The default open cost of 4 MB would create a task for every 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # Each Arrow batch of files or text is buffered twice off-heap and again in Python, so lower the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Spark's default sizes target clusters. With only a few cores, even a few megabytes of text are worth splitting.
_LOCAL_MODE_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Applied when the library creates the session. These reduce per-query overhead, which adds up over many short queries.
OWNED_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report compiles more classes than the default 100-entry cache holds, and each incremental run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the plan description after every stage, even though the Spark UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply the ``settings`` that are not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_session(spark: SparkSession) -> None:
    """Apply the settings that the plans rely on, without overriding existing session values."""
    apply_default_settings(spark, _COMMON_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        apply_default_settings(
            spark,
            _LOCAL_MODE_SETTINGS
            | {"spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, 8))},
        )


def build_session(app_name: str = "reeltrace") -> SparkSession:
    """Build the CLI's Spark session. Master, memory and shuffle partition count come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=OWNED_SESSION_SETTINGS)
        .getOrCreate()
    )
    tune_session(spark)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``actions``. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
