"""Sessionization of each device's SNMP traps into bursts, for trap storm detection.

Traps may arrive arbitrarily late, and a late trap may merge two bursts of any age. A session window
could never close, so bursts are stored in a table and each batch replaces only those it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import interval_literal
from cellwatch.jobs.maintenance import replace_rows_by_key
from cellwatch.operators.timeline import merge_intervals
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.streams import drain
from cellwatch.sources.lake import BY_DATE, Lake
from cellwatch.sources.table import Table
from cellwatch.streaming.first_arrivals import deduplicate_across_batches

MAX_GAP = timedelta(minutes=5)
MIN_STORM_SIZE = 5


def update_trap_bursts(
    lake: Lake, raw_traps: DataFrame, max_gap: timedelta = MAX_GAP
) -> Table:
    """Merge new traps into ``gold.trap_bursts``, which is partitioned by burst start date."""
    table = lake.table("gold.trap_bursts", BY_DATE)
    traps = raw_traps.dropna(subset=["device_id", "trap_time"]).select(
        "trap_id", "device_id", "trap_time", "severity"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        new_traps = deduplicate_across_batches(
            batch_df, batch_id, table, ["trap_id"], ["trap_time"], "trap_time"
        )
        intervals = new_traps.select(
            "device_id",
            F.col("trap_time").alias("first_trap"),
            F.col("trap_time").alias("last_trap"),
            F.lit(1).alias("traps"),
            F.col("severity")
            .eqNullSafe("CRITICAL")
            .cast("int")
            .alias("critical_traps"),
            F.to_date("trap_time").alias("event_date"),
        )
        longest_days = table.bookmark("longest_days", 0)
        candidate_bursts = intervals.limit(0)
        if table.exists():
            candidate_bursts = materialize(
                _find_candidate_bursts(table, intervals, max_gap, longest_days)
            )
        merged_df = merge_intervals(
            intervals.unionByName(candidate_bursts),
            ["device_id"],
            ("first_trap", "last_trap"),
            max_gap,
            sums=["traps", "critical_traps"],
        )
        bursts = materialize(
            merged_df.withColumn("event_date", F.to_date("first_trap"))
        )
        batch_longest_days = (
            bursts.agg(F.max(F.datediff("last_trap", "first_trap"))).first()[0] or 0
        )
        replaced_keys = candidate_bursts.select("event_date", "device_id", "first_trap")
        replace_rows_by_key(
            table,
            replaced_keys,
            bursts,
            batch_id=batch_id,
            longest_days=max(longest_days, batch_longest_days),
        )

    drain(traps, process_batch, table.checkpoint_path)
    return table


def _find_candidate_bursts(
    bursts_table: Table, new_traps: DataFrame, max_gap: timedelta, longest_days: int
) -> DataFrame:
    """Return stored bursts that may merge with a new trap, reading only the relevant partitions."""
    daily_bounds = new_traps.groupBy("device_id", F.col("event_date").alias("day")).agg(
        F.min("first_trap").alias("earliest"), F.max("last_trap").alias("latest")
    )
    padding_days = max_gap.days + 1
    candidate_dates = F.sequence(
        F.date_sub("day", longest_days + padding_days), F.date_add("day", padding_days)
    )
    stored_bursts = bursts_table.read(
        BY_DATE.count_rows(
            daily_bounds.select(F.explode(candidate_dates).alias("event_date"))
        )
    )

    range_start = F.col("first_trap") - interval_literal(max_gap)
    range_end = F.col("last_trap") + interval_literal(max_gap)
    return (
        stored_bursts.withColumn(
            "day", F.explode(F.sequence(F.to_date(range_start), F.to_date(range_end)))
        )
        .join(daily_bounds, ["device_id", "day"])
        .filter((range_start <= F.col("latest")) & (F.col("earliest") <= range_end))
        .select(stored_bursts.columns)
        .distinct()
    )


def filter_storms(bursts: DataFrame, size: int = MIN_STORM_SIZE) -> DataFrame:
    """Return the bursts with at least ``size`` traps."""
    return bursts.filter(F.col("traps") >= size).drop("event_date")
