"""Anomaly detectors that score each cell's daily metrics against its historical baseline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import round_half_away
from cellwatch.operators import baselines
from cellwatch.operators.ranking import top_k
from cellwatch.operators.timeline import group_consecutive_days

CELL = ["cell_tower_id"]
CELL_AND_TECHNOLOGY = ["cell_id", "technology"]
NULL_RATE = "null_rate_duration"
CSSR = "avg_call_setup_success_rate"


def compute_null_rate_baseline(health: DataFrame, as_of: date) -> DataFrame:
    """Compute each cell's mean and stddev of null rate and call volume before ``as_of``."""
    history = baselines.history_before(health, as_of)
    return baselines.compute_baseline(
        history, CELL, null_rate=NULL_RATE, total_calls="total_calls"
    )


def compute_cssr_baseline(performance: DataFrame, as_of: date) -> DataFrame:
    """Compute the mean and stddev of CSSR per cell and technology before ``as_of``."""
    history = baselines.history_before(performance, as_of)
    return baselines.compute_baseline(history, CELL_AND_TECHNOLOGY, cssr=CSSR)


def summarize_null_rate_history(health: DataFrame) -> DataFrame:
    """Compute each cell's null-rate mean and stddev over all days, with no minimum history."""
    return baselines.compute_baseline(health, CELL, min_days=1, null_rate=NULL_RATE)


def compute_clipped_null_rate_baseline(health: DataFrame, as_of: date) -> DataFrame:
    """Compute null-rate baselines excluding outlier days, so past incidents don't mask new ones."""
    return baselines.compute_sigma_clipped_baseline(
        baselines.history_before(health, as_of), CELL, NULL_RATE
    )


def detect_null_rate_anomalies(health: DataFrame, as_of: date) -> DataFrame:
    """Return cells whose call duration null rate is unusually high or low on the latest day."""
    daily_metrics = health.select(
        "event_date", *CELL, NULL_RATE, "total_calls", "drop_rate_pct"
    )
    return (
        baselines.filter_anomalies(
            baselines.score_latest(daily_metrics, CELL, NULL_RATE, as_of)
        )
        .select(
            "event_date",
            *CELL,
            F.col(NULL_RATE).alias("observed_null_rate"),
            "baseline_mean",
            "baseline_stddev",
            "z_score",
            "severity",
            "total_calls",
            "drop_rate_pct",
        )
        .orderBy(F.desc("z_score"), *CELL)
    )


def detect_cssr_anomalies(performance: DataFrame, as_of: date) -> DataFrame:
    """Return cell/technology pairs with unusually low call setup success on the latest day."""
    context_cols = ["avg_dl_throughput_mbps", "peak_connected_users"]
    daily_metrics = performance.select(
        "event_date", *CELL_AND_TECHNOLOGY, CSSR, *context_cols
    )
    return (
        baselines.filter_anomalies(
            baselines.score_latest(daily_metrics, CELL_AND_TECHNOLOGY, CSSR, as_of),
            "down",
        )
        .select(
            "event_date",
            *CELL_AND_TECHNOLOGY,
            F.col(CSSR).alias("observed_cssr"),
            "baseline_mean",
            "z_score",
            "severity",
            *context_cols,
        )
        .orderBy("z_score", *CELL_AND_TECHNOLOGY)
    )


def detect_call_volume_anomalies(health: DataFrame, as_of: date) -> DataFrame:
    """Return cells whose call volume spiked or dropped on the latest day.

    Cells with no calls that day (``silent``) are always included.
    """
    daily_metrics = health.select("event_date", *CELL, "total_calls")
    scored = baselines.score_latest(
        daily_metrics, CELL, "total_calls", as_of, if_silent=0
    )
    return (
        baselines.assign_severity(scored)
        .filter(F.col("silent") | F.col("severity").isNotNull())
        .select(
            "event_date",
            *CELL,
            "total_calls",
            "silent",
            "baseline_mean",
            "baseline_stddev",
            "z_score",
            F.coalesce("severity", F.lit("P3")).alias("severity"),
        )
    )


def detect_rolling_null_rate_anomalies(
    health: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return cell-days whose null rate is anomalous against the preceding ``lookback_days``."""
    return baselines.filter_anomalies(
        baselines.score_rolling(health, CELL, NULL_RATE, lookback_days)
    ).select(
        "event_date",
        *CELL,
        F.col(NULL_RATE).alias("observed_null_rate"),
        "baseline_days",
        "baseline_mean",
        "baseline_stddev",
        "z_score",
        "severity",
    )


def anomaly_feed(health: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` P1/P2 null-rate spikes, scored against each cell's full history."""
    scored = baselines.assign_severity(
        baselines.score_history(health, CELL, NULL_RATE), "up"
    )
    severe_spikes = scored.filter(F.col("severity").isin("P1", "P2")).select(
        "event_date",
        *CELL,
        round_half_away(F.col(NULL_RATE) * 100, 2).alias("null_rate_pct"),
        "z_score",
        "total_calls",
        "severity",
    )
    return top_k(severe_spikes, [F.desc("z_score"), F.desc("event_date"), *CELL], k)


def find_anomaly_episodes(health: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Group each cell's consecutive days of anomalously high null rate into episodes.

    Episode length distinguishes a one-off spike from sustained degradation.
    """
    anomalous_days = baselines.filter_anomalies(
        baselines.score_rolling(health, CELL, NULL_RATE, lookback_days), "up"
    )
    return (
        group_consecutive_days(anomalous_days, CELL, "event_date")
        .groupBy(*CELL, "run")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("total_calls").alias("total_calls"),
            F.max(NULL_RATE).alias("peak_null_rate"),
            F.max("z_score").alias("peak_z_score"),
        )
        .drop("run")
    )
