"""Cell-level views that combine calls, radio readings and alarms."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import micros_between, integer_divide
from cellwatch.operators import timeline
from cellwatch.plans.gold import null_rate
from cellwatch.plans.silver import is_congestion_drop

REPORTING_PERIOD = timedelta(hours=3)


def build_daily_scorecard(
    calls: DataFrame, readings: DataFrame, traps: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Combine call health, radio metrics, critical trap counts and region per cell and day.

    Only cell-days with calls or readings are included. Each feed is aggregated to cell-day grain
    first, so the joins between them are one-to-one.
    """
    join_keys = ["event_date", "cell_id"]
    daily_calls = (
        calls.withColumnRenamed("cell_tower_id", "cell_id")
        .groupBy(join_keys)
        .agg(F.count("*").alias("total_calls"), null_rate().alias("null_rate_duration"))
    )
    daily_readings = readings.groupBy(join_keys).agg(
        F.count("*").alias("readings"),
        F.min("call_setup_success_rate").alias("min_cssr"),
    )
    daily_traps = (
        traps.filter(F.col("severity") == "CRITICAL")
        .groupBy(
            F.to_date("trap_time").alias("event_date"),
            F.col("device_id").alias("cell_id"),
        )
        .agg(F.count_distinct("trap_id").alias("critical_traps"))
    )
    regions = inventory.select(F.col("device_id").alias("cell_id"), "region")
    return (
        daily_calls.join(daily_readings, join_keys, "full")
        .join(daily_traps, join_keys, "left")
        .join(regions, "cell_id", "left")
        .select(
            *join_keys,
            "region",
            "total_calls",
            "null_rate_duration",
            "readings",
            "min_cssr",
            "critical_traps",
        )
        .fillna(0, ["total_calls", "readings", "critical_traps"])
    )


def busy_hour(calls: DataFrame) -> DataFrame:
    """Return each cell's daily busy hour with its calls and congestion drops, plus daily totals.

    The busy hour is the hour with the most calls. Ties go to the earliest hour.
    """
    hourly_counts = calls.groupBy("event_date", "cell_tower_id", "hour").agg(
        F.count("*").alias("calls"), F.count_if(is_congestion_drop()).alias("drops")
    )
    sort_key = F.col("calls") * 24 - F.col("hour")
    return hourly_counts.groupBy("event_date", "cell_tower_id").agg(
        F.max_by("hour", sort_key).alias("busy_hour"),
        F.max("calls").alias("busy_calls"),
        F.sum("calls").alias("total_calls"),
        F.max_by("drops", sort_key).alias("busy_drops"),
        F.sum("drops").alias("total_drops"),
    )


def join_calls_to_latest_readings(calls: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each call to its cell's latest reading less than one reporting period old."""
    return timeline.asof_join(
        calls.select(
            "cdr_id",
            "cell_tower_id",
            "start_timestamp",
            "duration_sec",
            "disconnect_reason",
        ),
        readings.select(
            F.col("cell_id").alias("cell_tower_id"),
            F.col("timestamp").alias("reading_time"),
            "technology",
            "call_setup_success_rate",
            "dl_prb_utilization",
        ),
        keys=["cell_tower_id"],
        left_time="start_timestamp",
        right_time="reading_time",
        tolerance=REPORTING_PERIOD,
    )


def find_reporting_gaps(readings: DataFrame, calls: DataFrame) -> DataFrame:
    """Find intervals in which a cell sent no readings, and count the calls in each.

    Calls during a gap mean that the cell was up and only reporting was down.
    """
    gaps = timeline.find_gaps(readings, ["cell_id"], "timestamp", REPORTING_PERIOD)
    gap_micros = micros_between(F.col("gap_start"), F.col("gap_end"))
    return timeline.count_in_intervals(
        gaps.withColumn("gap_seconds", integer_divide(gap_micros, 1_000_000)),
        calls.withColumnRenamed("cell_tower_id", "cell_id"),
        keys=["cell_id"],
        bounds=("gap_start", "gap_end"),
        time="start_timestamp",
        counts={"calls_in_gap": F.lit(True)},
    )
