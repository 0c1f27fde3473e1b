"""Trends and rankings over the daily tables, for the operations dashboard.

Means are computed from already rounded daily values and are not weighted by cell traffic. Each drop
rate is returned both as a percentage and multiplied by 100 (``_x100``) for charts that expect that
scale.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import round_half_away, rounded_mean
from cellwatch.operators.baselines import trailing_days
from cellwatch.operators.ranking import top_k
from cellwatch.plans.anomalies import CSSR, NULL_RATE, anomaly_feed

# The seven dashboard charts, as dataset name -> {chart name: plotted column}.
CHARTS = {
    "network_trend": {"null_rate_pct": "null_rate_pct"},
    "top_cells": {"top_cells": "avg_null_rate_pct"},
    "anomaly_feed": {"anomaly_feed": "z_score"},
    "kpi_trend": {
        name: name for name in ("dl_mbps", "ul_mbps", "handover_pct", "call_setup_pct")
    },
}


def network_trend(health: DataFrame, as_of: date) -> DataFrame:
    """Return the daily network-wide null rate, drop rate and call volume for the last 30 days."""
    return (
        trailing_days(health, as_of)
        .groupBy("event_date")
        .agg(
            rounded_mean(NULL_RATE, 2, times=100).alias("null_rate_pct"),
            rounded_mean("drop_rate_pct", 2).alias("drop_rate_pct"),
            rounded_mean("drop_rate_pct", 2, times=100).alias("drop_rate_x100"),
            F.sum("total_calls").alias("total_calls"),
        )
        .orderBy("event_date")
    )


def compute_cell_health_trend(health: DataFrame, as_of: date) -> DataFrame:
    """Return daily cell metrics for the last 30 days, by descending date and null rate."""
    return (
        trailing_days(health, as_of)
        .select(
            "event_date",
            "cell_tower_id",
            round_half_away(F.col(NULL_RATE) * 100, 2).alias("null_rate_pct"),
            "drop_rate_pct",
            round_half_away(F.col("drop_rate_pct") * 100, 2).alias("drop_rate_x100"),
            "total_calls",
        )
        .orderBy(F.desc("event_date"), F.desc("null_rate_pct"), "cell_tower_id")
    )


def rank_cells_by_null_rate(health: DataFrame, as_of: date, k: int = 10) -> DataFrame:
    """Return the ``k`` cells with the highest mean null rate over the last 30 days."""
    cell_metrics = (
        trailing_days(health, as_of)
        .groupBy("cell_tower_id")
        .agg(
            rounded_mean(NULL_RATE, 2, times=100).alias("avg_null_rate_pct"),
            rounded_mean("drop_rate_pct", 2).alias("avg_drop_rate_pct"),
            rounded_mean("drop_rate_pct", 2, times=100).alias("avg_drop_rate_x100"),
            F.sum("total_calls").alias("total_calls_30d"),
        )
    )
    return top_k(cell_metrics, [F.desc("avg_null_rate_pct"), "cell_tower_id"], k)


def top_cells(health: DataFrame, as_of: date, k: int = 10) -> DataFrame:
    """Return the top ``k`` cells by null rate for the bar chart, without the drop rate columns."""
    return rank_cells_by_null_rate(health, as_of, k).drop(
        "avg_drop_rate_pct", "avg_drop_rate_x100"
    )


def _aggregate_radio_trend(
    performance: DataFrame, as_of: date, *group_cols: str
) -> DataFrame:
    return (
        trailing_days(performance, as_of)
        .groupBy("event_date", *group_cols)
        .agg(
            rounded_mean("avg_dl_throughput_mbps", 2).alias("dl_mbps"),
            rounded_mean("avg_ul_throughput_mbps", 2).alias("ul_mbps"),
            rounded_mean("avg_handover_success_rate", 2, times=100).alias(
                "handover_pct"
            ),
            rounded_mean(CSSR, 2, times=100).alias("call_setup_pct"),
        )
    )


def kpi_trend(performance: DataFrame, as_of: date) -> DataFrame:
    """Return daily network-wide throughput and success rates for the last 30 days."""
    return _aggregate_radio_trend(performance, as_of).orderBy("event_date")


def compute_kpi_trend_by_technology(performance: DataFrame, as_of: date) -> DataFrame:
    """Return daily throughput and success rates per technology (last 30 days, newest first)."""
    trend = _aggregate_radio_trend(performance, as_of, "technology")
    return trend.orderBy(F.desc("event_date"), "technology")


def build_datasets(
    health: DataFrame, performance: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build the four datasets used by the charts, keyed by name."""
    return {
        "network_trend": network_trend(health, as_of),
        "top_cells": top_cells(health, as_of),
        "anomaly_feed": anomaly_feed(health),
        "kpi_trend": kpi_trend(performance, as_of),
    }


def build_chart_points(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the output of ``build_datasets`` to one row per chart point; unused axes are null."""
    unpivoted = []
    for name, charts in CHARTS.items():
        axes = [
            axis
            for axis in ("event_date", "cell_tower_id")
            if axis in datasets[name].columns
        ]
        value_cols = [F.col(column).alias(chart) for chart, column in charts.items()]
        unpivoted.append(datasets[name].unpivot(axes, value_cols, "chart", "value"))
    points = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), unpivoted)
    return points.select("chart", "event_date", "cell_tower_id", "value")
