"""Queries that build or update the silver, quarantine and gold tables and read them back."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.jobs import gold, silver
from cellwatch.jobs.maintenance import compact, upsert
from cellwatch.operators.file_statistics import compute_file_ranges
from cellwatch.operators.layout import Layout
from cellwatch.operators.merge import with_actions
from cellwatch.plans.silver import CDR_FEED, KPI_FEED, KeyedFeed
from cellwatch.queries.exports import (
    FIRST_LOAD_DATE,
    LAST_LOAD_DATE,
    Exports,
    get_load_time,
    split_by_arrival_date,
)
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import run_concurrently
from cellwatch.sources.lake import BY_DATE, Lake
from cellwatch.sources.table import in_partitions

CLEAN_CALL_COLUMNS = (
    "cdr_id",
    "record_seq",
    "caller_msisdn_hashed",
    "callee_msisdn_hashed",
    "call_type",
    "start_timestamp",
    "duration_sec",
    "cell_tower_id",
    "disconnect_reason",
    "roaming_flag",
    "data_volume_mb",
    "landed_at",
    "event_date",
    "hour",
)


def silver_cdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver CDR table with one pseudonymised row per call, quarantining invalid rows."""
    lake = Lake.scratch(spark)
    silver.load(lake, CDR_FEED, Exports(spark, data_dir).raw("call_records"))
    return lake.table("silver.cdr").read().select(*CLEAN_CALL_COLUMNS)


def silver_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver KPI table, deduplicated by cell and timestamp.

    Metrics are rounded and invalid rows are quarantined.
    """
    lake = Lake.scratch(spark)
    silver.load(lake, KPI_FEED, Exports(spark, data_dir).raw("kpi_readings"))
    return lake.table("silver.kpi").read()


def gold_network_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily network health per cell."""
    return gold.rebuild(
        Lake.scratch(spark), gold.HEALTH, Exports(spark, data_dir).calls()
    ).read()


def gold_kpi_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of daily radio performance per cell and technology."""
    readings_df = Exports(spark, data_dir).readings()
    return gold.rebuild(Lake.scratch(spark), gold.PERFORMANCE, readings_df).read()


def gold_customer_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network-wide daily customer experience table and return it ordered by date."""
    calls_df = Exports(spark, data_dir).calls()
    return (
        gold.rebuild(Lake.scratch(spark), gold.EXPERIENCE, calls_df)
        .read()
        .orderBy("event_date")
    )


def _quarantine_overlapping_loads(
    feed: KeyedFeed, raw_df: DataFrame, first_load_date: date, last_load_date: date
) -> DataFrame:
    lake = Lake.scratch(raw_df.sparkSession)
    silver.quarantine(
        lake,
        feed,
        split_by_arrival_date(raw_df, first_load_date)[0],
        get_load_time(first_load_date),
    )
    silver.quarantine(lake, feed, raw_df, get_load_time(last_load_date))
    return lake.table(f"quarantine.{feed.name}").read_or_empty(
        feed.rejects(raw_df, get_load_time(last_load_date))
    )


def cdr_quarantine(
    spark: SparkSession,
    data_dir: str,
    first_load_date: date = FIRST_LOAD_DATE,
    last_load_date: date = LAST_LOAD_DATE,
) -> DataFrame:
    """Return distinct quarantined calls after two overlapping loads, with first-seen timestamps."""
    raw_df = Exports(spark, data_dir).raw("call_records")
    return _quarantine_overlapping_loads(
        CDR_FEED, raw_df, first_load_date, last_load_date
    )


def kpi_quarantine(
    spark: SparkSession,
    data_dir: str,
    first_load_date: date = FIRST_LOAD_DATE,
    last_load_date: date = LAST_LOAD_DATE,
) -> DataFrame:
    """Return distinct quarantined readings after two overlapping loads."""
    raw_df = Exports(spark, data_dir).raw("kpi_readings")
    return _quarantine_overlapping_loads(
        KPI_FEED, raw_df, first_load_date, last_load_date
    )


def _upsert_incremental_rows(
    feed: KeyedFeed, raw_df: DataFrame, since: date
) -> DataFrame:
    table = Lake.scratch(raw_df.sparkSession).table(f"silver.{feed.name}")
    initial_df, incremental_df = split_by_arrival_date(raw_df, since)
    upsert_batch = partial(
        upsert,
        table,
        keys=feed.keys,
        keys_fix_partition=feed.key_holds_time,
        finish=feed.pseudonymise,
    )
    _, source_df = run_concurrently(
        table.spark,
        lambda: upsert_batch(silver.newest_by_date(feed, initial_df)),
        lambda: materialize(silver.newest_by_date(feed, incremental_df)),
    )
    merge_actions = upsert_batch(source_df)
    return with_actions(table.read(), merge_actions, feed.keys)


def cdr_upsert(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Upsert calls landed on or after ``since``; return all silver rows with merge actions."""
    raw_df = Exports(spark, data_dir).raw("call_records")
    merged_df = _upsert_incremental_rows(CDR_FEED, raw_df, since)
    unchanged_row_date = F.when(F.col("action") == "kept", F.col("event_date"))
    return merged_df.select(
        "cdr_id",
        "record_seq",
        "event_date",
        "start_timestamp",
        "cell_tower_id",
        "caller_msisdn_hashed",
        "duration_sec",
        "data_volume_mb",
        "action",
        F.coalesce("previous", unchanged_row_date).alias("previous_date"),
    )


def kpi_upsert(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Upsert readings landed on or after ``since``; return all silver rows with merge actions."""
    raw_df = Exports(spark, data_dir).raw("kpi_readings")
    return _upsert_incremental_rows(KPI_FEED, raw_df, since).select(
        *raw_df.columns, "event_date", "action"
    )


def incremental_gold_refresh(
    spark: SparkSession, data_dir: str, since: date = LAST_LOAD_DATE
) -> DataFrame:
    """Incrementally refresh the health table with calls landed on or after ``since``.

    Return the full table, flagging rows in recomputed date partitions.
    """
    lake = Lake.scratch(spark)
    health_table = lake.table(gold.HEALTH.name)
    for batch_df in split_by_arrival_date(
        Exports(spark, data_dir).raw("call_records"), since
    ):
        previous_revision = health_table.note().revision
        silver.merge_clean(lake, CDR_FEED, batch_df)
        gold.refresh(lake, gold.HEALTH)
    recomputed_partitions = health_table.note().changed_since(previous_revision)
    return health_table.read().withColumn(
        "recomputed", in_partitions("event_date", recomputed_partitions)
    )


def zorder_kpi_layout(
    spark: SparkSession, data_dir: str, files_per_date: int = 4
) -> DataFrame:
    """Rewrite the gold KPI performance table in Z-order and return per-file min/max statistics.

    A filter on cell or technology can skip files whose range excludes the filter value. The largest
    date partition gets at least ``files_per_date`` files, since a single file prevents data skipping.
    """
    lake = Lake.scratch(spark)
    table_name = gold.PERFORMANCE.name
    unclustered_table = lake.table(table_name, BY_DATE)
    default_layout = lake.table(table_name).layout
    unclustered_table.replace(Exports(spark, data_dir).performance())
    max_partition_rows = max(
        BY_DATE.count_rows(unclustered_table.read()).values(), default=1
    )
    rows_per_file = min(
        default_layout.rows_per_file, -(-max_partition_rows // files_per_date)
    )

    table = lake.table(
        table_name, Layout("event_date", default_layout.cluster_by, rows_per_file)
    )
    compact(table)
    file_number = F.row_number().over(Window.partitionBy("event_date").orderBy("file"))
    return compute_file_ranges(
        table.read(), "event_date", default_layout.cluster_by
    ).withColumn("file", file_number)
