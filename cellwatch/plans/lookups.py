"""The three lookup tools available to an investigator, each batching all requests in one plan.

Arguments are only compared as values, so they cannot be used for query injection. The result for
each cell or keyword is computed once and then joined back to all matching requests.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.text import file_name, or_none
from cellwatch.operators.keyword_search import find_first_matches

# Lookup tool names and defaults for omitted arguments.
CONTEXT_TOOL = "get_anomaly_context"
TREND_TOOL = "get_metric_trend"
HISTORY_TOOL = "get_noc_history"
TOOLS = (CONTEXT_TOOL, TREND_TOOL, HISTORY_TOOL)
DEFAULT_DAYS = 5
DEFAULT_MAX_NOTES = 3
EXCERPT_LENGTH = 600

CONTEXT_MEASURES = (
    "total_calls",
    "congestion_drops",
    "drop_rate_pct",
    "avg_duration_sec",
    "null_rate_duration",
    "roaming_calls",
    "avg_data_volume_mb",
)
CALL_TREND_COLUMNS = (
    "event_date",
    "total_calls",
    "drop_rate_pct",
    "null_rate_duration",
    "avg_duration_sec",
)
RADIO_TREND_COLUMNS = (
    "event_date",
    "technology",
    "avg_call_setup_success_rate",
    "avg_handover_success_rate",
    "avg_dl_throughput_mbps",
)

# The only columns that the lookups read from the two daily tables.
HEALTH_COLUMNS = ("event_date", "cell_tower_id", *CONTEXT_MEASURES)
PERFORMANCE_COLUMNS = ("cell_id", *RADIO_TREND_COLUMNS)


def with_context(
    requests: DataFrame, health: DataFrame, day: str = "event_date"
) -> DataFrame:
    """Join health metrics on ``cell_id`` and the ``day`` column, setting ``error`` if unmatched."""
    # An outer join cannot broadcast the requests. This semi-join can, and also prunes dates.
    requested_keys = requests.select(
        F.col("cell_id").alias("cell_tower_id"),
        F.col(day).try_cast("date").alias("event_date"),
    )
    metrics = health.join(
        requested_keys.distinct(), requested_keys.columns, "left_semi"
    ).select(
        F.col("cell_tower_id").alias("cell_id"),
        F.col("event_date").cast("string").alias(day),
        *CONTEXT_MEASURES,
    )
    error = F.format_string(
        "No data found for %s on %s", or_none(F.col("cell_id")), or_none(F.col(day))
    )
    return requests.join(metrics, ["cell_id", day], "left").select(
        *requests.columns,
        *CONTEXT_MEASURES,
        F.when(F.isnull("total_calls"), error).alias("error"),
    )


def get_call_trend(requests: DataFrame, health: DataFrame) -> DataFrame:
    """Return the latest ``days`` health rows for each request's cell, ranked by ``position``."""
    daily_metrics = health.select(
        F.col("cell_tower_id").alias("cell_id"), *CALL_TREND_COLUMNS
    )
    return _join_latest_records(requests, daily_metrics, ties=[])


def get_radio_trend(
    requests: DataFrame, performance: DataFrame, by: Literal["rows", "days"] = "rows"
) -> DataFrame:
    """Return the latest radio performance rows for each request's cell, ranked by ``position``.

    ``days`` limits rows, so a cell with two technologies gets fewer dates, unless ``by="days"``.
    """
    daily_metrics = performance.select("cell_id", *RADIO_TREND_COLUMNS)
    return _join_latest_records(
        requests, daily_metrics, ties=["technology"] if by == "rows" else []
    )


def _join_latest_records(
    requests: DataFrame, daily_metrics: DataFrame, ties: Sequence[str]
) -> DataFrame:
    recency_window = Window.partitionBy("cell_id").orderBy(F.desc("event_date"), *ties)
    requested_metrics = daily_metrics.join(
        requests.select("cell_id").distinct(), "cell_id", "left_semi"
    )
    ranked = requested_metrics.withColumn(
        "position", F.dense_rank().over(recency_window)
    )
    passthrough_columns = [
        name for name in requests.columns if name not in ("cell_id", "days")
    ]
    return (
        requests.join(ranked, "cell_id")
        .filter(F.col("position") <= F.coalesce("days", F.lit(DEFAULT_DAYS)))
        .select(*passthrough_columns, "position", *daily_metrics.columns)
    )


def search_notes(requests: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the first ``max_notes`` notes, by path, that contain each request's ``keyword``.

    A request with no matches yields a single row at ``position`` 0 with a ``message``.
    """
    passthrough_columns = [
        name for name in requests.columns if name not in ("keyword", "max_notes")
    ]
    searches = requests.select(
        *passthrough_columns,
        F.coalesce("keyword", F.lit("")).alias("keyword"),
        F.coalesce("max_notes", F.lit(DEFAULT_MAX_NOTES)).alias("wanted"),
    )
    matches = find_first_matches(notes, searches, EXCERPT_LENGTH).withColumnRenamed(
        "keyword", "_found"
    )
    join_condition = (F.col("keyword") == F.col("_found")) & (
        F.col("position") <= F.col("wanted")
    )
    no_match_message = F.format_string("No NOC notes found matching '%s'", "keyword")
    return searches.join(matches, join_condition, "left").select(
        *passthrough_columns,
        F.zeroifnull("position").alias("position"),
        file_name(F.col("path")).alias("file"),
        "excerpt",
        F.when(F.isnull("path"), no_match_message).alias("message"),
    )
