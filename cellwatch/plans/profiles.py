"""Data profiles and previews for inspecting a table after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import rounded_mean
from cellwatch.operators.ranking import top_k
from cellwatch.operators.schemas import null_safe_key
from cellwatch.plans.anomalies import CSSR, NULL_RATE
from cellwatch.plans.silver import is_duration_null


def sample_rows(df: DataFrame, k: int = 3, seed: int | None = None) -> DataFrame:
    """Return ``k`` rows to preview a feed.

    Takes the first available rows or, given a ``seed``, a deterministic sample of the whole table.
    """
    if seed is not None:
        df = df.orderBy(F.xxhash64(F.lit(seed), null_safe_key(df.columns)))
    return df.limit(k)


def count_readings_by_technology(raw_readings: DataFrame) -> DataFrame:
    """Count raw readings by technology, without normalizing the values."""
    return raw_readings.groupBy("technology").agg(F.count("*").alias("records"))


def count_traps_by_severity(raw_traps: DataFrame) -> DataFrame:
    """Count raw traps by severity, highest count first, without normalizing the values."""
    counts = raw_traps.groupBy("severity").agg(F.count("*").alias("trap_count"))
    return counts.orderBy(F.desc("trap_count"), "severity")


def profile_daily_calls(calls: DataFrame) -> DataFrame:
    """Compute the daily row count, null duration count and mean duration of cleaned calls."""
    return (
        calls.groupBy("event_date")
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(is_duration_null()).alias("null_duration"),
            rounded_mean("duration_sec", 1).alias("avg_duration_sec"),
        )
        .orderBy("event_date")
    )


def profile_daily_readings(readings: DataFrame) -> DataFrame:
    """Compute the row count and mean success rates of cleaned readings by technology and day."""
    return (
        readings.groupBy("technology", "event_date")
        .agg(
            F.count("*").alias("readings"),
            rounded_mean("handover_success_rate", 4).alias("avg_handover"),
            rounded_mean("call_setup_success_rate", 4).alias("avg_cssr"),
        )
        .orderBy("technology", "event_date")
    )


def get_top_null_rate_days(health: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` cell-days with the highest duration null rate, regardless of call volume."""
    keys = ["event_date", "cell_tower_id"]
    daily_metrics = health.select(
        *keys, "total_calls", NULL_RATE, "drop_rate_pct", "avg_duration_sec"
    )
    return top_k(daily_metrics, [F.desc(NULL_RATE), *keys], k)


def get_worst_cell_day(health: DataFrame) -> DataFrame:
    """Return the cell-day with the highest duration null rate."""
    return get_top_null_rate_days(health, 1).select(
        "cell_tower_id", "event_date", NULL_RATE
    )


def get_lowest_cssr_days(performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` daily rows with the lowest call setup success rate. Nulls sort first."""
    keys = ["event_date", "cell_id", "technology"]
    daily_metrics = performance.select(
        *keys, CSSR, "min_call_setup_success_rate", "avg_dl_throughput_mbps"
    )
    return top_k(daily_metrics, [CSSR, *keys], k)


def preview_health(health: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` health rows, ordered by date and then by descending null rate."""
    return top_k(health, ["event_date", F.desc(NULL_RATE), "cell_tower_id"], k)


def summarize_experience(experience: DataFrame) -> DataFrame:
    """Return active subscribers, call count, mean duration and drop rate, ordered by date."""
    return experience.select(
        "event_date",
        "active_subscribers",
        "total_calls",
        "avg_call_duration_sec",
        "network_drop_rate_pct",
    ).orderBy("event_date")
