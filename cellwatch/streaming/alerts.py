"""Streaming suppression of repeated alerts.

Each key's last firing time is stored in a state table. Every micro-batch looks up its own keys and
upserts those that fired. A keyed state function would have to sort all of a key's alerts in one
task, which scales poorly in an alert flood, when the data is skewed towards a single key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.temporal import interval_literal
from cellwatch.jobs.maintenance import upsert
from cellwatch.operators.merge import filter_by_keys
from cellwatch.operators.schemas import null_safe_key
from cellwatch.operators.suppression import SUPPRESSION_WINDOW, select_fired_alerts
from cellwatch.plans.alerts import ALERT_KEY
from cellwatch.plans.events import extract_accepted_events
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.streams import drain
from cellwatch.sources.lake import Lake
from cellwatch.sources.table import BY_BATCH, Table


def fire_alerts(
    lake: Lake, requests: DataFrame, cooldown: timedelta = SUPPRESSION_WINDOW
) -> Table:
    """Append unsuppressed requests to ``triage.alerts``. Batches must arrive in time order."""
    alerts = lake.table("triage.alerts", BY_BATCH)
    state_table = Table(lake.spark, f"{alerts.path}/last_fired")
    key = null_safe_key(ALERT_KEY).alias("key")

    def to_state_rows(fired_df: DataFrame) -> DataFrame:
        return fired_df.select(key, F.col("received_at").alias("last_fired"))

    def select_new_alerts(events: DataFrame) -> DataFrame:
        state_df = state_table.read_or_empty(to_state_rows(events))
        prior_state = materialize(
            filter_by_keys(state_df, events.select(key).distinct())
        )

        def join_state(df: DataFrame) -> DataFrame:
            return df.select("*", key).join(prior_state, "key", "left")

        cooldown_elapsed = F.col("received_at") >= F.col(
            "last_fired"
        ) + interval_literal(cooldown)
        eligible_df = join_state(events).filter(
            F.isnull("last_fired") | cooldown_elapsed
        )
        previous_in_batch = F.lag("received_at").over(
            Window.partitionBy("key").orderBy("received_at")
        )
        return join_state(
            select_fired_alerts(
                eligible_df, ALERT_KEY, "received_at", "request_id", cooldown
            )
        ).select(
            *events.columns,
            F.coalesce(previous_in_batch, "last_fired").alias("previous_fired_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not alerts.has_applied(batch_id):
            alerts.write_batch(select_new_alerts(materialize(batch_df)), batch_id)
        fired_df = to_state_rows(alerts.read_batches(batch_id, batch_id))
        state_updates = fired_df.groupBy("key").agg(
            F.max("last_fired").alias("last_fired")
        )
        upsert(state_table, state_updates, ["key"], version=["last_fired"])

    events = extract_accepted_events(requests).select(
        "request_id", *ALERT_KEY, "received_at"
    )
    drain(events, process_batch, alerts.checkpoint_path)
    return alerts
