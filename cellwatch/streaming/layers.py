"""Incremental updates of the silver and daily gold tables from a stream of raw rows.

A correction can arrive at any time and move a call to another day or cell. A streaming aggregation
could only retract the old version by keeping every call in state indefinitely. The silver table
already holds that state, so each batch is merged into it and the affected dates are recomputed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cellwatch.jobs import gold, silver
from cellwatch.plans.silver import KeyedFeed
from cellwatch.runtime.session import run_concurrently
from cellwatch.runtime.streams import drain
from cellwatch.sources.lake import Lake
from cellwatch.sources.table import Table


def update_layers(
    lake: Lake,
    feed: KeyedFeed,
    raw_df: DataFrame,
    daily_tables: Sequence[gold.DailyTable] = (),
) -> Table:
    """Process available rows, including late and out-of-order ones, and return the silver table."""
    silver_table = lake.table(f"silver.{feed.name}")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            partial(silver.quarantine, lake, feed, batch_df),
            partial(silver.merge_clean, lake, feed, batch_df),
        )
        run_concurrently(
            lake.spark, *[partial(gold.refresh, lake, daily) for daily in daily_tables]
        )

    drain(raw_df, process_batch, silver_table.checkpoint_path)
    return silver_table
