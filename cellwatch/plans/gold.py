"""Gold-layer daily aggregates. Dates with no input rows are not gap-filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import hits, round_half_away, rounded_mean
from cellwatch.plans.silver import is_congestion_drop, is_duration_null


def null_rate() -> Column:
    """Return an aggregate expression for the fraction (0 to 1) of calls with a null duration."""
    return round_half_away(hits(is_duration_null()) / F.count("*"), 4)


def _drop_rate_pct() -> Column:
    return round_half_away(hits(is_congestion_drop()) / F.count("*") * 100, 2)


def daily_network_health(calls: DataFrame) -> DataFrame:
    """Aggregate volume, congestion drops, null durations, roaming and data usage by day and cell."""
    return calls.groupBy("event_date", "cell_tower_id").agg(
        F.count("*").alias("total_calls"),
        hits(is_congestion_drop()).alias("congestion_drops"),
        _drop_rate_pct().alias("drop_rate_pct"),
        rounded_mean("duration_sec", 1).alias("avg_duration_sec"),
        null_rate().alias("null_rate_duration"),
        hits(F.col("roaming_flag")).alias("roaming_calls"),
        rounded_mean("data_volume_mb", 3).alias("avg_data_volume_mb"),
        # call_type has low cardinality. A distinct count would reshuffle all measures per type.
        F.size(F.collect_set("call_type")).cast("long").alias("distinct_call_types"),
    )


def kpi_daily_performance(readings: DataFrame) -> DataFrame:
    """Aggregate throughput, success rates, load and interference by day, cell and technology."""
    return readings.groupBy("event_date", "cell_id", "technology").agg(
        rounded_mean("dl_throughput_mbps", 2).alias("avg_dl_throughput_mbps"),
        rounded_mean("ul_throughput_mbps", 2).alias("avg_ul_throughput_mbps"),
        rounded_mean("handover_success_rate", 4).alias("avg_handover_success_rate"),
        rounded_mean("call_setup_success_rate", 4).alias("avg_call_setup_success_rate"),
        round_half_away(F.min("call_setup_success_rate"), 4).alias(
            "min_call_setup_success_rate"
        ),
        rounded_mean("dl_prb_utilization", 4).alias("avg_prb_utilization"),
        rounded_mean("interference_level_dbm", 2).alias("avg_interference_dbm"),
        F.max("rrc_connected_users").alias("peak_connected_users"),
    )


def customer_experience_daily(calls: DataFrame) -> DataFrame:
    """Aggregate network-wide active subscribers, calls by type, drops and roaming by day.

    Pseudonyms rotate daily, so ``active_subscribers`` cannot be summed, nor subscribers matched,
    across days. The distinct count shuffles by day and caller, never by day alone.
    """
    call_type = F.col("call_type")
    return calls.groupBy("event_date").agg(
        F.count_distinct("caller_msisdn_hashed").alias("active_subscribers"),
        F.count("*").alias("total_calls"),
        rounded_mean("duration_sec", 1).alias("avg_call_duration_sec"),
        _drop_rate_pct().alias("network_drop_rate_pct"),
        hits(F.col("roaming_flag")).alias("roaming_calls"),
        rounded_mean("data_volume_mb", 3).alias("avg_data_volume_mb"),
        hits(call_type == "VOICE").alias("voice_calls"),
        hits(call_type == "DATA").alias("data_sessions"),
        hits(call_type == "SMS").alias("sms_count"),
    )
