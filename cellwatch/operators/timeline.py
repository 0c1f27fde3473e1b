"""Skew-resistant time series operators over each key's events.

None of them sorts all of a key's rows in one task or joins rows pairwise. They either pre-aggregate
each time bucket to one row, so the time range bounds the row count, or distribute a key's rows
across partitions of bounded size. Keys and timestamps must not be null.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.temporal import interval_literal, time_bucket
from cellwatch.operators.running import last_non_null, add_running_aggregates, total
from cellwatch.runtime.scratch import materialize

# In an as-of join, a key's time bucket with more rows than this is salted across several tasks.
ROWS_PER_PARTITION = 2_000_000
# Maximum number of buckets to salt, largest first. Keeps their list small enough to broadcast.
_SPLIT_SLICES = 100_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Left join each row to its key's latest right row at or before it and less than
    ``tolerance`` older. The right side must have one row per key and timestamp.

    Both sides are merged in time order within tolerance-sized buckets, and each right row is also
    copied to the next bucket. In skewed buckets, left rows are salted and right rows are
    replicated for each salt value.
    """
    group_cols = [*keys, "_slice"]
    left_value_cols = [name for name in left.columns if name not in keys]
    right_value_cols = [name for name in right.columns if name not in keys]
    bucketed_left = left.select(
        *keys,
        time_bucket(F.col(left_time), tolerance).alias("_slice"),
        F.struct(*left_value_cols).alias("_left"),
    )
    right_bucket = time_bucket(F.col(right_time), tolerance)
    bucketed_right = right.select(
        *keys,
        F.explode(F.array(right_bucket, right_bucket + 1)).alias("_slice"),
        F.struct(*right_value_cols).alias("_right"),
    )

    # Salt by row hash. Salting only balances the load, so an approximate count is enough.
    row_hash = F.xxhash64("_left")
    skewed_buckets = F.broadcast(
        bucketed_left.groupBy(*group_cols)
        .agg(
            F.ceil(F.approx_count_distinct(row_hash, 0.3) / rows_per_partition).alias(
                "_lanes"
            )
        )
        .filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"), *group_cols)
        .limit(_SPLIT_SLICES)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_left = bucketed_left.join(skewed_buckets, group_cols, "left").withColumn(
        "_lane", F.pmod(row_hash, num_salts)
    )
    replicated_right = bucketed_right.join(
        skewed_buckets, group_cols, "left"
    ).withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))

    event_time = F.coalesce(F.col("_left")[left_time], F.col("_right")[right_time])
    running_window = (
        Window.partitionBy(*group_cols, "_lane")
        .orderBy(event_time, F.col("_right").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged_df = (
        salted_left.unionByName(replicated_right, allowMissingColumns=True)
        .withColumn("_right", F.last("_right", ignorenulls=True).over(running_window))
        .filter(F.col("_left").isNotNull())
    )
    within_tolerance = F.col("_left")[left_time] < F.col("_right")[
        right_time
    ] + interval_literal(tolerance)
    return merged_df.select(
        *[
            name if name in keys else F.col("_left")[name].alias(name)
            for name in left.columns
        ],
        *[
            F.when(within_tolerance, F.col("_right")[name]).alias(name)
            for name in right_value_cols
        ],
    )


def fill_backward(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the key's next non-null value, with no limit on distance.

    ``order`` is the time column, followed by any tie-breaker columns.
    """
    reverse_order = [F.desc(name) for name in order]
    next_value_df = add_running_aggregates(
        df, keys, reverse_order, {"_ahead": last_non_null(F.col(column))}
    )
    return next_value_df.withColumn(column, F.coalesce(column, "_ahead")).drop("_ahead")


def count_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    time: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """For each ``name: condition``, add a count of the key's matching events in each interval.

    Intervals are half-open, ``[start, end)``, and a null end is unbounded. They must be distinct
    rows and may overlap at no extra cost: each count is the running count at the end minus the
    running count at the start.
    """
    start_col, end_col = bounds
    intervals = materialize(intervals)
    max_timestamp = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    endpoints = intervals.select(
        "*",
        F.posexplode(F.array(start_col, F.coalesce(end_col, max_timestamp))).alias(
            "_is_end", "_time"
        ),
    )
    running_counts = _running_counts(
        events, endpoints.select(*keys, "_time"), keys, time, counts
    )
    sign = 2 * F.col("_is_end") - 1
    return (
        endpoints.join(running_counts, [*keys, "_time"])
        .groupBy(*intervals.columns)
        .agg(*[F.sum(sign * F.col(name)).alias(name) for name in counts])
    )


def _running_counts(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """For each distinct probe, count its key's matching events strictly before its ``_time``."""
    combined_df = events.select(
        *keys,
        F.col(time).alias("_time"),
        *[condition.alias(name) for name, condition in counts.items()],
    ).unionByName(probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True)
    counts_by_time = combined_df.groupBy(*keys, "_time").agg(
        F.max("_probe").alias("_probe"),
        *[F.count_if(name).alias(f"_{name}") for name in counts],
    )
    aggregates = {name: total(F.col(f"_{name}")) for name in counts}
    probe_counts = add_running_aggregates(
        counts_by_time, keys, ["_time"], aggregates, wanted=F.col("_probe")
    )
    return probe_counts.select(*keys, "_time", *counts)


def find_gaps(
    df: DataFrame, keys: Sequence[str], time: str, threshold: timedelta
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for consecutive events more than ``threshold`` apart."""
    # No such gap fits in a threshold-sized bucket, so only each bucket's min and max times matter.
    bucket_bounds = df.groupBy(*keys, time_bucket(F.col(time), threshold)).agg(
        F.min(time).alias("_first"), F.max(time).alias("gap_start")
    )
    next_event_time = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_first"))
    return bucket_bounds.select(
        *keys, "gap_start", next_event_time.alias("gap_end")
    ).filter(F.col("gap_end") > F.col("gap_start") + interval_literal(threshold))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    max_gap: timedelta,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing the ``sums`` columns.

    A single event is a zero-length interval, and the result can be merged again.
    """
    start_col, end_col = bounds
    agg_exprs = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
    agg_exprs += [F.sum(name).alias(name) for name in sums]
    # Intervals that start in the same max_gap-sized bucket always merge, so pre-aggregate them.
    bucketed_df = intervals.groupBy(
        *keys, time_bucket(F.col(start_col), max_gap).alias("_slice")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_slice")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "_opens", F.col(start_col) > prev_max_end + interval_literal(max_gap)
        )
        .withColumn("_burst", F.count_if("_opens").over(window))
        .groupBy(*keys, "_burst")
        .agg(*agg_exprs)
        .drop("_burst")
    )


def group_consecutive_days(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a ``run`` ID shared by a key's consecutive dates. Expects one row per key and date."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("run", F.unix_date(date_col) - row_number)
