"""Hourly per-cell call metrics, updated on arrival as an early warning ahead of the daily load."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import round_half_away
from cellwatch.functions.temporal import interval_literal, start_of_hour
from cellwatch.plans.audits import LATE_ARRIVAL_THRESHOLD
from cellwatch.plans.silver import CDR_FEED, is_congestion_drop, is_duration_null
from cellwatch.runtime.streams import drain
from cellwatch.sources.lake import BY_DATE, Lake
from cellwatch.sources.table import Table
from cellwatch.streaming.first_arrivals import deduplicate_across_batches

_COUNT_COLUMNS = ("total_calls", "null_durations", "congestion_drops")


def update_hourly_null_rate(
    lake: Lake, raw_calls: DataFrame, max_lateness: timedelta = LATE_ARRIVAL_THRESHOLD
) -> Table:
    """Aggregate newly arrived calls, in ``landed_at`` order, into ``gold.hourly_null_rate``.

    Calls are deduplicated by id and start time, keeping the first to arrive. Corrections and calls
    that exceed ``max_lateness`` are left to the daily load, so a batch rewrites only its latest one
    or two date partitions.
    """
    table = lake.table("gold.hourly_null_rate", BY_DATE)
    dedup_keys = ["cdr_id", "start_timestamp"]
    arrival_order = ["landed_at", "record_seq"]
    is_on_time = F.col("landed_at") <= F.col("start_timestamp") + interval_literal(
        max_lateness
    )
    calls = raw_calls.filter(CDR_FEED.passes(raw_calls) & is_on_time).select(
        *dedup_keys,
        *arrival_order,
        "cell_tower_id",
        is_duration_null().cast("int").alias("null_durations"),
        is_congestion_drop().eqNullSafe(True).cast("int").alias("congestion_drops"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        new_calls = deduplicate_across_batches(
            batch_df, batch_id, table, dedup_keys, arrival_order, "start_timestamp"
        )
        counts = new_calls.withColumns(
            {
                "event_date": F.to_date("start_timestamp"),
                "window_start": start_of_hour(F.col("start_timestamp")),
                "total_calls": F.lit(1),
            }
        )
        affected_dates = BY_DATE.count_rows(counts)
        if table.exists():
            counts = counts.unionByName(
                table.read(affected_dates), allowMissingColumns=True
            )
        table.replace(_sum_by_hour(counts), affected_dates, batch_id=batch_id)

    drain(calls, process_batch, table.checkpoint_path)
    return table


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("event_date", "window_start", "cell_tower_id")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .withColumn(
            "null_rate",
            round_half_away(F.col("null_durations") / F.col("total_calls"), 4),
        )
    )
