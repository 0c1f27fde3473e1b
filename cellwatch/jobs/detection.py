"""Daily anomaly detection job that runs the null-rate and CSSR detectors on the gold tables."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import timestamp_literal, utc_now
from cellwatch.jobs.gold import HEALTH, PERFORMANCE
from cellwatch.jobs.maintenance import append_unseen
from cellwatch.operators.layout import Layout
from cellwatch.plans import alerts, anomalies, events
from cellwatch.sources.lake import Lake
from cellwatch.sources.table import Table

ALERT_LOG = "triage.alert_log"
NOTIFICATIONS = "triage.notifications"


def events_table(lake: Lake) -> Table:
    return lake.table("triage.events", Layout("as_of"))


def run(lake: Lake, as_of: date, now: datetime | None = None) -> DataFrame:
    """Write anomalies to the ``as_of`` partition of ``triage.events`` and evaluate the alert."""
    health_df = lake.table(HEALTH.name).read()
    performance_table = lake.table(PERFORMANCE.name)
    event_dfs = [
        events.build_null_rate_events(
            anomalies.detect_null_rate_anomalies(health_df, as_of)
        )
    ]
    if performance_table.exists():
        event_dfs.append(
            events.build_cssr_events(
                anomalies.detect_cssr_anomalies(performance_table.read(), as_of)
            )
        )

    table = events_table(lake)
    table.replace(
        reduce(DataFrame.union, event_dfs).withColumn("as_of", F.lit(as_of)),
        [str(as_of)],
    )
    return check_alert(lake, health_df, now or utc_now(), as_of)


def check_alert(
    lake: Lake, health_df: DataFrame, checked_at: datetime, as_of: date | None = None
) -> DataFrame:
    """Evaluate and log the P1 alert, returning the log entry. It fires at most once in 24 hours.

    Each firing is appended to ``triage.notifications`` once. The log is the source of truth: a
    rerun for the same timestamp only backfills notifications missed by an interrupted run.
    """
    log_table = lake.table(ALERT_LOG)
    now = timestamp_literal(checked_at)
    log_table.recover()
    last_checked_at = last_fired_at = None
    if log_table.exists():
        history_df = log_table.read().filter(F.col("checked_at") <= now)
        last_checked_at, last_fired_at = history_df.agg(
            F.max("checked_at"), F.max("last_fired_at")
        ).first()
    if last_checked_at != checked_at:
        check_date = as_of or checked_at.date()
        log_table.append(
            alerts.evaluate_scheduled_p1_alert(
                health_df, check_date, checked_at, last_fired_at
            )
        )
    fired_df = (
        log_table.read()
        .filter(F.col("state") == "fired")
        .drop("state", "last_fired_at")
    )
    append_unseen(lake.table(NOTIFICATIONS), fired_df)
    return log_table.read().filter(F.col("checked_at") == now)
