"""Input datasets and default dates for the built-in queries."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.temporal import timestamp_literal
from cellwatch.plans import documents, events, gold
from cellwatch.plans.silver import CDR_FEED, KPI_FEED
from cellwatch.runtime.session import apply_defaults

# Default as-of date for reports. Baselines end before it, and trend windows look back from it.
REPORT_DATE = date(2025, 6, 30)
# The first load ingests rows that landed before its date, which are also the model training data.
# The last load ingests the remaining rows on the morning after the report date.
FIRST_LOAD_DATE = date(2025, 6, 20)
LAST_LOAD_DATE = date(2025, 7, 1)


def get_load_time(load_date: date) -> datetime:
    """Return the scheduled load time on ``load_date``, in UTC."""
    return datetime.combine(load_date, time(6))


def split_by_arrival_date(
    df: DataFrame, cutoff: date, arrival_col: str = "landed_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before ``cutoff`` and rows that arrived on or after it."""
    return df.filter(F.col(arrival_col) < timestamp_literal(cutoff)), df.filter(
        F.col(arrival_col) >= timestamp_literal(cutoff)
    )


@dataclass(frozen=True)
class Exports:
    """Reads a directory with one ``<name>.parquet`` per raw table and computes derived layers."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def calls(self) -> DataFrame:
        return CDR_FEED.clean(self.raw("call_records"))

    def readings(self) -> DataFrame:
        return KPI_FEED.clean(self.raw("kpi_readings"))

    def health(self) -> DataFrame:
        return gold.daily_network_health(self.calls())

    def performance(self) -> DataFrame:
        return gold.kpi_daily_performance(self.readings())

    def notes(self) -> DataFrame:
        return documents.parse_notes(self.raw("noc_note_files"))

    def searchable_notes(self) -> DataFrame:
        return documents.searchable_notes(self.raw("noc_note_files"))

    def transcripts(self) -> DataFrame:
        return documents.parse_transcripts(self.raw("transcript_files"))

    def events(self) -> DataFrame:
        return events.extract_accepted_events(self.raw("anomaly_requests"))

    def lookups(self, tool: str, *argument_cols: str) -> DataFrame:
        return (
            self.raw("lookup_calls")
            .filter(F.col("tool") == tool)
            .select("lookup_id", *argument_cols)
        )
