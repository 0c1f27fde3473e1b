"""Collect the supporting evidence for each anomaly into one row and derive a diagnosis from it."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.text import file_name
from cellwatch.operators.keyword_search import find_first_matches
from cellwatch.operators.row_functions import RowFunction, apply_to_rows
from cellwatch.plans import lookups

# Minimum evidence sources for a report, out of: daily metrics, a trend and past notes.
MIN_EVIDENCE_SOURCES = 2

_ARRAY_COLUMNS = ("cdr_trend", "kpi_trend", "notes")


def collect_ordered_structs(columns: Sequence[Column | str]) -> Column:
    """Aggregate a small group of rows into an array of structs sorted by ``position``."""
    return F.sort_array(F.collect_list(F.struct("position", *columns)))


def gather_evidence(
    events: DataFrame,
    health: DataFrame,
    performance: DataFrame,
    notes: DataFrame,
    keyword: str = "cell_id",
) -> DataFrame:
    """Enrich events with ``context``, CDR and KPI trends, ``notes`` and ``evidence_sources``.

    ``keyword`` names the column holding the search term for notes; ``note_count`` counts all
    matches. ``events`` and ``health`` are scanned more than once, so they should be materialized.
    """
    cells = events.select(
        "cell_id", F.lit(lookups.DEFAULT_DAYS).alias("days")
    ).distinct()
    call_trends = (
        lookups.get_call_trend(cells, health)
        .groupBy("cell_id")
        .agg(collect_ordered_structs(lookups.CALL_TREND_COLUMNS).alias("cdr_trend"))
    )
    radio_trends = (
        lookups.get_radio_trend(cells, performance)
        .groupBy("cell_id")
        .agg(collect_ordered_structs(lookups.RADIO_TREND_COLUMNS).alias("kpi_trend"))
    )
    search_queries = events.select(
        F.col(keyword).alias("keyword"),
        F.lit(lookups.DEFAULT_MAX_NOTES).alias("wanted"),
    )
    matched_notes = (
        find_first_matches(notes, search_queries, lookups.EXCERPT_LENGTH)
        .groupBy(F.col("keyword").alias(keyword))
        .agg(
            collect_ordered_structs(
                [file_name(F.col("path")).alias("file"), "excerpt"]
            ).alias("notes"),
            F.max("matches").alias("note_count"),
        )
    )

    has_context = F.isnull("error")
    source_flags = [
        has_context,
        F.isnotnull("cdr_trend") | F.isnotnull("kpi_trend"),
        F.isnotnull("notes"),
    ]
    return (
        lookups.with_context(events, health, day="date")
        .join(call_trends.join(radio_trends, "cell_id", "full"), "cell_id", "left")
        .join(matched_notes, keyword, "left")
        .select(
            *events.columns,
            F.when(has_context, F.struct(*lookups.CONTEXT_MEASURES)).alias("context"),
            *[F.coalesce(name, F.array()).alias(name) for name in _ARRAY_COLUMNS],
            F.zeroifnull("note_count").alias("note_count"),
            sum(flag.cast("int") for flag in source_flags).alias("evidence_sources"),
        )
    )


def summarize_requests(evidence: DataFrame) -> DataFrame:
    """Flatten the evidence to one row per request and flag whether it has ``enough`` sources."""
    kpi_labels = F.transform(
        "kpi_trend", lambda row: F.concat_ws("/", row["event_date"], row["technology"])
    )
    return evidence.select(
        "request_id",
        "cell_id",
        "date",
        "context.total_calls",
        "context.null_rate_duration",
        F.array_join(F.col("cdr_trend.event_date").cast("array<string>"), ",").alias(
            "cdr_trend"
        ),
        F.array_join(kpi_labels, ",").alias("kpi_trend"),
        F.array_join("notes.file", ",").alias("note_files"),
        "evidence_sources",
        (F.col("evidence_sources") >= MIN_EVIDENCE_SOURCES).alias("enough"),
    )


def summarize_detections(evidence: DataFrame, performance: DataFrame) -> DataFrame:
    """Return one flat row per null-rate event with its recent peak, lowest CSSR and past notes."""
    daily_min_cssr = performance.groupBy("cell_id", "event_date").agg(
        F.min("avg_call_setup_success_rate").alias("lowest_cssr")
    )
    other_days = F.filter(
        "cdr_trend", lambda row: row["event_date"] != F.col("event_date")
    )
    return (
        evidence.withColumn("event_date", F.to_date("date"))
        .join(daily_min_cssr, ["cell_id", "event_date"], "left")
        .select(
            "event_date",
            F.col("cell_id").alias("cell_tower_id"),
            F.col("value").alias("observed_null_rate"),
            "z_score",
            "severity",
            F.size("cdr_trend").alias("trend_days"),
            F.array_max(other_days["null_rate_duration"]).alias("previous_peak_rate"),
            "lowest_cssr",
            "note_count",
            F.get("notes", 0)["file"].alias("first_note"),
        )
    )


def threshold_diagnosis(summary: dict[str, Any]) -> dict[str, Any]:
    """Diagnose a request summary with fixed thresholds; a minimal default for users to replace."""
    if summary["total_calls"] is None:
        raise LookupError("no context")
    return {
        "hypothesis": (
            "lost durations" if summary["null_rate_duration"] >= 0.2 else "unclear"
        ),
        "confidence": 0.9 if summary["evidence_sources"] == 3 else 0.5,
    }


def diagnose(
    evidence: DataFrame,
    diagnosis_fn: RowFunction = threshold_diagnosis,
    return_schema: str = "hypothesis string, confidence double",
) -> DataFrame:
    """Apply ``diagnosis_fn`` to each request's evidence, recording any failure in ``error``."""
    return apply_to_rows(
        evidence, diagnosis_fn, return_schema, keep=["request_id", "cell_id"]
    )
