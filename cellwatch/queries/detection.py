"""Queries for baselines, anomalies and alerts. Baselines end the day before ``as_of``."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.temporal import timestamp_literal
from cellwatch.jobs import detection
from cellwatch.plans import alerts, anomalies, events
from cellwatch.plans.gold import daily_network_health
from cellwatch.plans.silver import CDR_FEED
from cellwatch.queries.exports import REPORT_DATE, Exports
from cellwatch.runtime.scratch import materialize_all
from cellwatch.sources.lake import Lake

# Checks run at 08:30 and 20:30, from the day before the report date to the day after.
CHECK_TIMES = tuple(
    datetime.combine(REPORT_DATE + timedelta(day_offset), time(hour, 30))
    for day_offset in (-1, 0, 1)
    for hour in (8, 20)
)


def null_rate_baseline(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the baseline mean and standard deviation of null rate and call volume per cell."""
    return anomalies.compute_null_rate_baseline(
        Exports(spark, data_dir).health(), as_of
    )


def cssr_baseline(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the call setup success rate (CSSR) mean and stddev per cell and technology."""
    return anomalies.compute_cssr_baseline(
        Exports(spark, data_dir).performance(), as_of
    )


def null_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's full-history null-rate mean and stddev, used by the anomaly feed."""
    return anomalies.summarize_null_rate_history(Exports(spark, data_dir).health())


def clipped_null_rate_baseline(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return null-rate baselines, sigma-clipped to exclude outliers from past incidents."""
    return anomalies.compute_clipped_null_rate_baseline(
        Exports(spark, data_dir).health(), as_of
    )


def null_rate_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return cells with an anomalous call duration null rate on the latest day."""
    return anomalies.detect_null_rate_anomalies(
        Exports(spark, data_dir).health(), as_of
    )


def cssr_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return cell and technology pairs with anomalously low CSSR on the latest day."""
    return anomalies.detect_cssr_anomalies(
        Exports(spark, data_dir).performance(), as_of
    )


def call_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return cells with anomalously high or low call volume, or no calls, on the latest day."""
    return anomalies.detect_call_volume_anomalies(
        Exports(spark, data_dir).health(), as_of
    )


def rolling_null_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cell-days with an anomalous null rate relative to the preceding 30 days."""
    return anomalies.detect_rolling_null_rate_anomalies(
        Exports(spark, data_dir).health()
    )


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 upward null-rate spikes by z-score across all dates."""
    return anomalies.anomaly_feed(Exports(spark, data_dir).health())


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's runs of consecutive days with an anomalously high null rate."""
    return anomalies.find_anomaly_episodes(Exports(spark, data_dir).health())


def anomaly_events(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return null-rate and CSSR anomalies in the triage event schema."""
    null_rate_events = events.build_null_rate_events(
        null_rate_anomalies(spark, data_dir, as_of)
    )
    return null_rate_events.unionByName(
        events.build_cssr_events(cssr_anomalies(spark, data_dir, as_of))
    )


def p1_alert(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the P1 cell count for the latest day, with the alert message if it is non-zero."""
    return alerts.evaluate_p1_alert(Exports(spark, data_dir).health(), as_of)


def scheduled_alert_rearm(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Evaluate the P1 alert on the calls landed by each check time and return the alert log."""
    lake = Lake.scratch(spark)
    raw_df = Exports(spark, data_dir).raw("call_records")

    def build_health_snapshot(check_time: datetime) -> DataFrame:
        health_df = daily_network_health(
            CDR_FEED.clean(
                raw_df.filter(F.col("landed_at") <= timestamp_literal(check_time))
            )
        )
        return health_df.select("event_date", *anomalies.CELL, anomalies.NULL_RATE)

    for check_time, health_df in zip(
        check_times, materialize_all(*map(build_health_snapshot, check_times))
    ):
        detection.check_alert(lake, health_df, check_time)
    return lake.table(detection.ALERT_LOG).read()


def any_anomaly_alert(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Evaluate the alert for anomalies of any severity on ``as_of`` and the following day."""
    health_df = Exports(spark, data_dir).health()
    return alerts.evaluate_any_anomaly_alert(
        health_df, [as_of, as_of + timedelta(days=1)]
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the P1 alert over all historical dates."""
    return alerts.backtest_alert(Exports(spark, data_dir).health())


def alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which anomaly events fire, given a 24-hour suppression window per cell and metric."""
    return alerts.suppress_repeated_alerts(Exports(spark, data_dir).events())
