"""Approximate aggregations using mergeable sketches, for metrics too expensive to compute exactly.

Only fixed-size sketches are shuffled, never the underlying values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
_HLL_PRECISION = 13
# The relative rank error of a percentile is about 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# At this size, the frequent-items sketch has a count error of at most 3.5 / 4096 of all rows.
_MAX_TRACKED_DEVICES = 3000


def active_subscribers(calls: DataFrame) -> DataFrame:
    """Estimate distinct callers per cell and day (scope ``cell``) and per day (scope ``network``).

    The network sketch is the union of the cell sketches, so a caller in several cells counts once.
    """
    cell_sketches = calls.groupBy("event_date", "cell_tower_id").agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg("caller_msisdn_hashed", _HLL_PRECISION).alias("callers"),
    )
    grouping_sets = [["event_date", "cell_tower_id"], ["event_date"]]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("callers"))
    return (
        cell_sketches.groupingSets(grouping_sets, "event_date", "cell_tower_id")
        .agg(
            F.when(F.grouping("cell_tower_id") == 0, "cell")
            .otherwise("network")
            .alias("scope"),
            F.sum("calls").alias("total_calls"),
            F.least(estimate, F.sum("calls")).alias("active_subscribers"),
        )
        .select(
            "event_date", "scope", "cell_tower_id", "total_calls", "active_subscribers"
        )
    )


def estimate_duration_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 of non-null call durations per day and call type."""
    quantiles = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
    estimates = F.percentile_approx(
        "duration_sec", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        calls.filter(F.col("duration_sec").isNotNull())
        .groupBy("event_date", "call_type")
        .agg(
            F.count("*").alias("calls"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_noisy_devices(traps: DataFrame) -> DataFrame:
    """Return every device that sends at least 1% of all traps, and none that sends under 0.5%."""
    heavy_hitters = F.call_function(
        "approx_top_k", F.col("device_id"), F.lit(200), F.lit(_MAX_TRACKED_DEVICES)
    )
    return (
        traps.filter(F.col("device_id").isNotNull())
        .agg(heavy_hitters.alias("heaviest"), F.count("*").alias("total_traps"))
        .select(
            F.inline("heaviest").alias("device_id", "estimated_traps"), "total_traps"
        )
        # Use the midpoint of 0.5% and 1% to allow for sketch error in either direction.
        .filter(F.col("estimated_traps") >= 0.0075 * F.col("total_traps"))
    )
