"""Skew-resistant running totals and neighbouring values per key.

A plain window would sort each key in a single task. Instead, rows are range-partitioned about evenly
by key and sort order, so a hot key spans many partitions even if its rows fall within one second.
State is carried across partitions through one summary row per key and partition.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.runtime.scratch import materialize


class RunningAggregate(NamedTuple):
    """An input value, its ordered aggregate function, and a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(amount: Column) -> RunningAggregate:
    """Return a running sum aggregate that defaults to 0 when there are no values."""
    return RunningAggregate(
        amount, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that keeps the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
    )


def assign_range_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_lane``, with one task per ID."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(num_partitions, *order).withColumn(
        "_lane", F.spark_partition_id()
    )
    return partitioned_df.repartitionById(num_partitions, "_lane")


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    wanted: Column | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the key's strictly preceding rows.

    Keys must not be null, and ``order`` must be unique within a key. If given, ``wanted`` filters
    the output, but all rows still contribute to the aggregates.
    """
    partition_cols = [*keys, "_lane"]
    local_window = Window.partitionBy(*partition_cols).orderBy(*order)
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs = {
        name: agg.aggregate(agg.value).over(preceding_window)
        for name, agg in aggregates.items()
    }
    wanted = F.lit(True) if wanted is None else wanted
    partial_df = materialize(
        assign_range_partitions(df, [*keys, *order])
        .withColumns(
            {**local_aggs, "_ends_lane": F.lead("_lane").over(local_window).isNull()}
        )
        .filter(wanted | F.col("_ends_lane"))
    )

    carry_window = Window.partitionBy(*keys).orderBy("_lane")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_aggs = [
        agg.aggregate(agg.combine(F.col(name), agg.value))
        .over(carry_window)
        .alias(name)
        for name, agg in aggregates.items()
    ]
    # At most one key spans each partition boundary, so this has fewer rows than there are partitions.
    carry_df = (
        partial_df.filter("_ends_lane")
        .select(
            *partition_cols,
            F.struct(*carry_aggs).alias("_carry"),
            F.count("*").over(carry_window)
        )
        .toDF(*partition_cols, "_carry", "_continues")
        .filter(F.col("_continues") > 0)
    )
    final_aggs = {
        name: agg.combine(F.col("_carry")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    joined_df = partial_df.filter(wanted).join(
        F.broadcast(carry_df), partition_cols, "left"
    )
    return joined_df.withColumns(final_aggs).select(*df.columns, *aggregates)
