"""Streaming triage: request enrichment and response latency tracking."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import (
    interval_literal,
    micros_between,
    integer_divide,
)
from cellwatch.plans import events, lookups
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import run_concurrently
from cellwatch.runtime.streams import drain
from cellwatch.sources.lake import BY_DATE, Lake
from cellwatch.sources.table import BATCH_ID, BY_BATCH, Table

REPORT_LATENCY_TARGET = timedelta(seconds=60)
ANSWER_WINDOW = timedelta(hours=1)


def enrich_requests(lake: Lake, requests: DataFrame, health_df: DataFrame) -> Table:
    """Append accepted requests, enriched with daily cell metrics, to ``triage.request_context``.

    Rejected requests are written to ``quarantine.streamed_requests`` with the rejection reason.
    """
    context_table = lake.table("triage.request_context", BY_BATCH)
    quarantine_table = lake.table("quarantine.streamed_requests", BY_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, rejected_df = events.split_requests(materialize(batch_df))
        anomalies = accepted_df.select("request_id", "cell_id", "date", "severity")
        run_concurrently(
            lake.spark,
            lambda: context_table.write_batch(
                lookups.with_context(anomalies, health_df, "date"), batch_id
            ),
            lambda: quarantine_table.write_batch(rejected_df, batch_id),
        )

    drain(events.parse_requests(requests), process_batch, context_table.checkpoint_path)
    return context_table


def log_answers(
    lake: Lake,
    requests: DataFrame,
    findings: DataFrame,
    window: timedelta = ANSWER_WINDOW,
) -> Table:
    """Append every request, and its findings submitted within ``window``, to ``triage.answers``.

    A watermarked join would drop late-arriving rows. Instead, each batch is joined to a
    date-partitioned state table of all earlier rows, reading only the dates within ``window`` of
    the batch's rows. Either stream may run ahead, and rows may arrive arbitrarily late.
    """
    table = lake.table("triage.answers", BY_BATCH)
    state_table = Table(lake.spark, f"{table.path}/seen", BY_DATE)
    request_columns = ["request_id", "received_at"]
    finding_columns = ["request_id", "finding_id", "submitted_at"]
    event_time = F.coalesce("received_at", "submitted_at")
    candidate_dates = F.sequence(
        F.to_date(event_time - interval_literal(window)),
        F.to_date(event_time + interval_literal(window)),
    )
    latency = F.col("submitted_at") - F.col("received_at")

    def join_within_window(requests_df: DataFrame, findings_df: DataFrame) -> DataFrame:
        joined_df = (
            requests_df.select(request_columns)
            .dropna()
            .join(findings_df.select(finding_columns).dropna(), "request_id")
        )
        return joined_df.filter(
            latency.between(interval_literal(timedelta(0)), interval_literal(window))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        new_df = materialize(batch_df)
        # A replay may append its rows twice. This is safe because a batch ignores its own state
        # entries and matches are deduplicated.
        state_table.append(
            new_df.withColumns(
                {"event_date": F.to_date(event_time), BATCH_ID: F.lit(batch_id)}
            )
        )
        dates = BY_DATE.count_rows(
            new_df.select(F.explode(candidate_dates).alias("event_date"))
        )
        prior_df = (
            state_table.read(dates)
            .filter(F.col(BATCH_ID) < batch_id)
            .select(new_df.columns)
        )
        matched_df = (
            join_within_window(new_df, new_df.union(prior_df))
            .union(join_within_window(prior_df, new_df))
            .distinct()
        )
        output_df = matched_df.unionByName(
            new_df.select(request_columns).dropna(), allowMissingColumns=True
        )
        table.write_batch(output_df, batch_id)

    combined_stream = requests.select(request_columns).unionByName(
        findings.select(finding_columns), allowMissingColumns=True
    )
    drain(combined_stream, process_batch, table.checkpoint_path)
    return table


def compute_report_latency(
    answers: DataFrame, target: timedelta = REPORT_LATENCY_TARGET
) -> DataFrame:
    """Return each logged request's earliest finding, its latency, and whether it met ``target``."""
    finding_struct = F.when(
        F.isnotnull("finding_id"), F.struct("submitted_at", "finding_id")
    )
    latency_ms = integer_divide(
        micros_between(F.col("received_at"), F.col("first.submitted_at")), 1000
    )
    outcome = (
        F.when(latency_ms.isNull(), "unanswered")
        .when(latency_ms < target // timedelta(milliseconds=1), "on_time")
        .otherwise("slow")
    )
    return (
        answers.groupBy("request_id", "received_at")
        .agg(F.min(finding_struct).alias("first"))
        .select(
            "request_id",
            "received_at",
            "first.finding_id",
            latency_ms.alias("latency_ms"),
            outcome.alias("outcome"),
        )
    )
