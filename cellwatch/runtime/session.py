"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One load generates more than the default 100 classes, which would be recompiled every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("cellwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return Spark's default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def apply_defaults(spark: SparkSession) -> None:
    """Apply the config defaults the jobs rely on, without overriding values already set."""
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # By default Spark runs one listing task per new file, which takes longer than reading it.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
        # Nested JSON objects may have duplicate keys, which would otherwise count as malformed.
        "spark.sql.variant.allowDuplicateKeys": True,
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish. If any fail, raises the first error in argument order.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
