"""File and row count audits: landing zone inventory, load summaries and layer reconciliation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.temporal import interval_literal
from cellwatch.plans.silver import KeyedFeed

# Feed directories expected in a complete landing zone.
EXPECTED_FEEDS = (
    "cdr",
    "customers",
    "inventory",
    "kpi",
    "snmp",
    "mediation",
    "app_events",
    "noc_notes",
    "transcripts",
    "syslogs",
    "pdfs",
)

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def build_landing_inventory(
    listing: DataFrame, prefix: str = "", feeds: Sequence[str] = EXPECTED_FEEDS
) -> DataFrame:
    """Count files per expected feed and flag whether its directory was ``found``.

    A feed's entries are those at or below ``<prefix><feed>`` in a recursive listing. The result
    includes a ``TOTAL`` row.
    """
    entries = listing.filter(F.col("path").startswith(prefix)).select(
        F.substring_index(F.substr("path", F.lit(len(prefix) + 1)), "/", 1).alias(
            "feed"
        ),
        "is_directory",
    )
    expected = listing.sparkSession.range(1).select(
        F.explode(F.lit(list(feeds))).alias("feed")
    )
    counts = (
        entries.filter(F.col("feed").isin(*feeds))
        .unionByName(expected, allowMissingColumns=True)
        .rollup("feed")
        .agg(
            F.count_if(~F.col("is_directory")).alias("file_count"),
            F.count("is_directory").alias("entries"),
        )
    )
    found_count = F.when(F.isnull("feed"), F.col("file_count")).otherwise(
        F.col("entries")
    )
    return counts.select(
        F.coalesce("feed", F.lit("TOTAL")).alias("feed"),
        "file_count",
        (found_count > 0).alias("found"),
    )


def summarize_daily_loads(
    raw: DataFrame, feed: str, sequence_col: str, event_time_col: str | None
) -> DataFrame:
    """Count a raw table's added rows, deliveries, duplicates and late arrivals per load date.

    Duplicates are identified by the collector's ``sequence_col`` to avoid shuffling whole rows.
    """
    is_late = F.lit(False)
    if event_time_col:
        is_late = F.col("landed_at") > F.col(event_time_col) + interval_literal(
            LATE_ARRIVAL_THRESHOLD
        )
    record_counts = raw.groupBy("landed_at", sequence_col).agg(
        F.count("*").alias("rows"), F.count_if(is_late).alias("late")
    )
    daily_loads = record_counts.groupBy(F.to_date("landed_at").alias("load_date")).agg(
        F.sum("rows").alias("rows_added"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
    )
    return daily_loads.select(F.lit(feed).alias("feed"), "*")


def with_cumulative_row_count(daily_loads: DataFrame) -> DataFrame:
    """Add a running row count per feed to the output of ``summarize_daily_loads``."""
    cumulative_window = Window.partitionBy("feed").orderBy("load_date")
    return daily_loads.withColumn(
        "rows_after_load", F.sum("rows_added").over(cumulative_window)
    )


def summarize_ingest_batches(bronze: DataFrame) -> DataFrame:
    """Count the rows and files that each ingest batch added to a bronze table."""
    return (
        bronze.groupBy("batch_id", "ingest_date")
        .agg(
            F.count("*").alias("rows_added"),
            F.count_distinct("source_file").alias("files"),
        )
        .orderBy("batch_id")
    )


def reconcile_layers(
    raw: DataFrame, feed: KeyedFeed, daily_keys: Sequence[str]
) -> DataFrame:
    """Reconcile a feed's row counts across validation, quarantine, deduplication and aggregation.

    Returns one row from a single scan: valid rows are grouped by key and rejected rows by
    ``record_seq``, then the deduplicated valid rows by date and the gold table's ``daily_keys``.
    """
    passed = F.col("passed")
    deduplicated = (
        raw.withColumn("passed", feed.passes(raw))
        .groupBy(
            passed,
            F.when(~passed, F.col("record_seq")),
            *[F.when(passed, F.col(key)) for key in feed.keys],
        )
        .agg(
            F.count("*").alias("rows"),
            F.max_by(F.struct(F.to_date(feed.time), *daily_keys), "record_seq").alias(
                "daily_key"
            ),
        )
    )
    daily_counts = deduplicated.groupBy(passed, F.when(passed, F.col("daily_key"))).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("kept")
    )
    row_count = F.col("rows")
    distinct_count = F.col("kept")
    return daily_counts.select(
        F.lit(feed.name).alias("feed"),
        _sum_or_zero(row_count).alias("bronze_rows"),
        _sum_or_zero(F.when(passed, row_count)).alias("passed_rows"),
        _sum_or_zero(F.when(~passed, row_count)).alias("rejected_rows"),
        _sum_or_zero(F.when(~passed, distinct_count)).alias("quarantined_rows"),
        _sum_or_zero(F.when(passed, distinct_count)).alias("silver_rows"),
        _sum_or_zero(F.when(passed, row_count - distinct_count)).alias(
            "superseded_rows"
        ),
        F.count_if(passed).alias("gold_rows"),
    )


def find_superseded_directories(listing: DataFrame) -> DataFrame:
    """Return the directories in a lake listing that a write replaced, with file count and size.

    ``revision`` is the table's write sequence number. No job reads these directories, so they are
    all safe to expire.
    """
    pattern = r"^((.+?)/replaced/([0-9]+)-[0-9a-f]{8})/"
    folder, table, revision = (
        F.regexp_extract("path", pattern, group) for group in (1, 2, 3)
    )
    return (
        listing.filter(F.col("path").rlike(pattern) & ~F.col("is_directory"))
        .groupBy(
            F.translate(table, "/", ".").alias("table_name"),
            revision.cast("long").alias("revision"),
            folder.alias("folder"),
        )
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
