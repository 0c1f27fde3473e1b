"""Alert rules for the null-rate detector. Alerts are returned as rows for the caller to deliver."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.scoring import SEVERITY_THRESHOLDS
from cellwatch.functions.temporal import timestamp_literal
from cellwatch.operators import baselines, suppression
from cellwatch.plans.anomalies import CELL, NULL_RATE
from cellwatch.runtime.scratch import materialize

_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
}

# Deduplication key used to suppress repeated alerts for posted anomalies.
ALERT_KEY = ["cell_id", "metric"]


@dataclass(frozen=True)
class AlertRule:
    """Threshold rule that fires for rows where ``column <comparison> threshold`` is true."""

    column: str
    comparison: str
    threshold: float
    subject: str
    body: str

    def fires(self) -> Column:
        condition = _COMPARISONS[self.comparison](F.col(self.column), self.threshold)
        return condition.eqNullSafe(True).alias("fires")

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Add the ``fires`` flag, plus ``subject`` and ``body`` for rows where the rule fires."""
        fires = F.col("fires")
        message_cols = {
            "subject": F.when(fires, self.subject),
            "body": F.when(fires, self.body),
        }
        return df.select("*", self.fires()).withColumns(message_cols)


P1_RULE = AlertRule(
    "p1_count",
    ">",
    0,
    subject="[TELECOM P1] CDR Null Rate Anomaly Detected",
    body="On the latest day, at least one cell's null rate lies 5 or more deviations from normal.",
)
ANY_ANOMALY_RULE = AlertRule(
    "anomalies",
    ">",
    0,
    subject="Unusual null rates",
    body="On the latest day, at least one cell's null rate lies 2 or more deviations from normal.",
)


def _counts_by_severity() -> list[Column]:
    return [
        F.count_if(F.col("severity") == severity).alias(f"{severity.lower()}_count")
        for severity in SEVERITY_THRESHOLDS
    ]


def count_anomalies_by_severity(health: DataFrame, as_of: Sequence[date]) -> DataFrame:
    """Count the latest day's anomalous cells by severity.

    Returns one row per ``as_of`` date, even when there is no data.
    """
    as_of_col = F.explode(F.lit(list(as_of))).alias("as_of")
    daily_metrics = health.select(as_of_col, "event_date", *CELL, NULL_RATE)
    scored = baselines.score_latest(
        daily_metrics, ["as_of", *CELL], NULL_RATE, F.col("as_of")
    )
    return (
        baselines.filter_anomalies(scored)
        .select("as_of", "severity")
        .unionByName(
            health.sparkSession.range(1).select(as_of_col), allowMissingColumns=True
        )
        .groupBy("as_of")
        .agg(*_counts_by_severity(), F.count("severity").alias("anomalies"))
    )


def evaluate_p1_alert(health: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the latest day's P1 cell count and, if nonzero, the alert message."""
    return P1_RULE.evaluate(
        count_anomalies_by_severity(health, [as_of]).select("as_of", "p1_count")
    )


def evaluate_scheduled_p1_alert(
    health: DataFrame,
    as_of: date,
    checked_at: datetime,
    last_fired_at: datetime | None,
    suppression_window: timedelta = suppression.SUPPRESSION_WINDOW,
) -> DataFrame:
    """Evaluate the P1 rule, suppressing the alert if it fired within ``suppression_window``.

    Returns one row whose ``state`` is ``ok``, ``fired`` or ``suppressed``.
    """
    can_fire = last_fired_at is None or checked_at - last_fired_at >= suppression_window
    state = F.when(P1_RULE.fires(), "fired" if can_fire else "suppressed").otherwise(
        "ok"
    )
    fired = state == "fired"
    prev_fired_at = last_fired_at and timestamp_literal(last_fired_at)
    return count_anomalies_by_severity(health, [as_of]).select(
        timestamp_literal(checked_at).alias("checked_at"),
        health.select(F.max("event_date")).scalar().alias("scored_date"),
        "p1_count",
        state.alias("state"),
        F.when(fired, timestamp_literal(checked_at))
        .otherwise(prev_fired_at)
        .alias("last_fired_at"),
        F.when(fired, P1_RULE.subject).alias("subject"),
        F.when(fired, P1_RULE.body).alias("body"),
    )


def evaluate_any_anomaly_alert(health: DataFrame, as_of: Sequence[date]) -> DataFrame:
    """For each ``as_of`` date, evaluate the alert that fires on anomalies of any severity."""
    return count_anomalies_by_severity(health, as_of).select(
        "*", ANY_ANOMALY_RULE.fires()
    )


def backtest_alert(health: DataFrame, rule: AlertRule = P1_RULE) -> DataFrame:
    """Evaluate ``rule`` on every historical day, using only earlier days as the baseline."""
    return (
        baselines.assign_severity(
            baselines.score_rolling(health, CELL, NULL_RATE, days=None)
        )
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_cells"),
            F.count("z").alias("scored_cells"),
            *_counts_by_severity(),
            F.count("severity").alias("anomalies"),
        )
        .select("*", rule.fires())
        .drop("anomalies")
    )


def suppress_repeated_alerts(
    events: DataFrame, suppression_window: timedelta = suppression.SUPPRESSION_WINDOW
) -> DataFrame:
    """Flag each posted anomaly as fired or suppressed, and link it to the alert that covers it."""
    alerts = materialize(events.select("request_id", *ALERT_KEY, "received_at"))
    return suppression.flag_fired_alerts(
        alerts, ALERT_KEY, "received_at", "request_id", suppression_window
    )
