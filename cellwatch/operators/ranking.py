"""Ranking operators that select the top rows per key or overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark rewrites the rank filter as a window group limit that also runs before the shuffle,
    so even a skewed key shuffles at most one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a one-based ``position`` as the first column.

    Each task keeps its local top ``k``; only the final ``k`` rows are ranked in a single partition.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")
