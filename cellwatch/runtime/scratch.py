"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from cellwatch.runtime import filesystem
from cellwatch.runtime.session import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. The setting is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _create_local_dir()


@cache
def _create_local_dir() -> str:
    return tempfile.mkdtemp(prefix="cellwatch-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/cellwatch-{label}-{uuid4().hex}"


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the tables materialized inside this block on exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and return a scan of that table.

    Use this to reuse a result or to truncate lineage in a loop. Unlike a cache, the table survives
    executor loss, and downstream joins are planned from its actual size. It is deleted when the
    enclosing ``short_lived`` block exits or, if there is none, when the application ends.
    Materializing the returned DataFrame again is a no-op.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    path = create_temp_dir(spark, "step")
    rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a shared temporary directory with the same lifetime as a materialized table."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if cleanup := _cleanup.get():
        cleanup.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result stored under ``folder``, computing and writing it first if it is missing.

    Each attempt writes to its own directory, and the ``finished`` marker file records the one that
    succeeded. Intermediate tables materialized by ``compute`` are deleted after the write.
    """
    marker_path = f"{folder}/finished"
    if not (attempt_dir := filesystem.read_text(spark, marker_path)):
        attempt_dir = f"rows-{uuid4().hex}"
        with short_lived():
            compute().write.parquet(f"{folder}/{attempt_dir}")
        filesystem.write_text(spark, marker_path, attempt_dir)
    return spark.read.parquet(f"{folder}/{attempt_dir}")
