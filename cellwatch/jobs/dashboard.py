"""Publish the dashboard datasets."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cellwatch.operators.baselines import trailing_days
from cellwatch.plans import dashboard
from cellwatch.runtime.scratch import materialize_all
from cellwatch.runtime.session import run_concurrently
from cellwatch.sources.lake import Lake


def refresh(
    lake: Lake, health_df: DataFrame, performance_df: DataFrame, as_of: date
) -> DataFrame:
    """Overwrite the four ``dashboard.*`` tables and return their chart points.

    All four are computed from one snapshot of the daily tables, so the charts stay consistent
    even if a concurrent load modifies those tables.
    """
    chart_columns = [
        "event_date",
        "cell_tower_id",
        "total_calls",
        "drop_rate_pct",
        "null_rate_duration",
    ]
    snapshot = materialize_all(
        health_df.select(chart_columns), trailing_days(performance_df, as_of)
    )
    datasets = dashboard.build_datasets(*snapshot, as_of)
    tables = {name: lake.table(f"dashboard.{name}") for name in datasets}
    run_concurrently(
        lake.spark, *[partial(tables[name].replace, datasets[name]) for name in tables]
    )
    return dashboard.build_chart_points(
        {name: table.read() for name, table in tables.items()}
    )
