"""Queries for auditing the landing zone and ingestion, and for profiling tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cellwatch.jobs import reading_files
from cellwatch.plans import audits, documents, gold, profiles
from cellwatch.plans.silver import CDR_FEED, KPI_FEED
from cellwatch.queries.exports import FIRST_LOAD_DATE, Exports, split_by_arrival_date
from cellwatch.sources.lake import Lake

# Exported table -> (feed name, collector sequence column, event time column).
_AUDITED_TABLES = {
    "call_records": ("cdr", "record_seq", "start_timestamp"),
    "kpi_readings": ("kpi", "record_seq", "timestamp"),
    "snmp_traps": ("snmp", "trap_id", "trap_time"),
    "subscribers": ("customers", "record_seq", None),
}


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landed files per expected feed, flagging missing feeds and adding a grand total."""
    return audits.build_landing_inventory(
        Exports(spark, data_dir).raw("landing_listing"), "landing/"
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingestion per raw table: rows, deliveries, duplicates and late arrivals."""
    exports = Exports(spark, data_dir)
    loads = [
        audits.summarize_daily_loads(exports.raw(name), *feed)
        for name, feed in _AUDITED_TABLES.items()
    ]
    return audits.with_cumulative_row_count(reduce(DataFrame.unionByName, loads))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw call and reading counts from validation through to the daily tables."""
    exports = Exports(spark, data_dir)
    calls = exports.raw("call_records")
    readings = exports.raw("kpi_readings")
    return audits.reconcile_layers(calls, CDR_FEED, ["cell_tower_id"]).unionByName(
        audits.reconcile_layers(readings, KPI_FEED, ["cell_id", "technology"])
    )


def kpi_schema_inference(
    spark: SparkSession, data_dir: str, first_load_date: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Infer the JSON feed's schema from an initial load, then evolve it with the later files."""
    lake = Lake.scratch(spark)
    files = Exports(spark, data_dir).raw("kpi_json_files")
    initial_files, later_files = split_by_arrival_date(
        files, first_load_date, "modification_time"
    )
    reading_files.evolve_schema(lake, initial_files, load_number=0)
    return reading_files.evolve_schema(lake, later_files, load_number=1)


def kpi_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON file's readings by validation status and quarantine the invalid ones."""
    files = Exports(spark, data_dir).raw("kpi_json_files")
    return reading_files.validate_and_quarantine(Lake.scratch(spark), files)


def kpi_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw readings by technology."""
    return profiles.count_readings_by_technology(
        Exports(spark, data_dir).raw("kpi_readings")
    )


def traps_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw traps by severity, highest count first."""
    return profiles.count_traps_by_severity(Exports(spark, data_dir).raw("snmp_traps"))


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three raw customer records from the whole table."""
    return profiles.sample_rows(Exports(spark, data_dir).raw("subscribers"), seed=0)


def note_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest engineer notes."""
    return documents.preview_notes(Exports(spark, data_dir).notes())


def transcript_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest customer-care transcripts."""
    return documents.preview_transcripts(Exports(spark, data_dir).transcripts())


def cdr_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily row count, null duration count and mean duration of cleaned calls."""
    return profiles.profile_daily_calls(Exports(spark, data_dir).calls())


def kpi_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean success rates of cleaned readings by technology and day."""
    return profiles.profile_daily_readings(Exports(spark, data_dir).readings())


def top_null_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cell-days with the highest duration null rate."""
    return profiles.get_top_null_rate_days(Exports(spark, data_dir).health())


def worst_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-day with the highest duration null rate."""
    return profiles.get_worst_cell_day(Exports(spark, data_dir).health())


def lowest_cssr_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten daily radio performance rows with the lowest call setup success rate."""
    return profiles.get_lowest_cssr_days(Exports(spark, data_dir).performance())


def health_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten health rows, ordered by date and then by descending null rate."""
    return profiles.preview_health(Exports(spark, data_dir).health())


def experience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active subscribers, call count, mean duration and drop rate by date."""
    experience = gold.customer_experience_daily(Exports(spark, data_dir).calls())
    return profiles.summarize_experience(experience)
