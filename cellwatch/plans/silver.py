"""Silver layer: validate and deduplicate raw records into one row per call or radio reading."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import to_utc
from cellwatch.operators import quality
from cellwatch.operators.ranking import first_per_key
from cellwatch.sources.formats import LINEAGE_COLUMNS
from cellwatch.sources.table import BATCH_ID

NULL_MANDATORY_FIELD = "null_mandatory_field"
BAD_TIMESTAMP = "bad_timestamp"

# Versions of a key are ordered by the collector's sequence number, then by batch ID.
_VERSION_COLUMNS = ("record_seq", BATCH_ID)


@dataclass(frozen=True)
class KeyedFeed:
    """Cleaning rules for one feed. Columns not covered by a rule pass through unchanged."""

    name: str
    required: tuple[str, ...]
    keys: tuple[str, ...]
    time: str
    casts: Mapping[str, str] = field(default_factory=dict)
    places: Mapping[str, int] = field(default_factory=dict)
    phone_numbers: tuple[str, ...] = ()
    secret: str = field(default="", repr=False)
    stamps_rejects: bool = False
    # If disabled, an unparseable timestamp string produces a row with a null date.
    rejects_unreadable_time: bool = True

    @property
    def key_holds_time(self) -> bool:
        """Whether the key includes the timestamp, so corrections cannot change a row's date."""
        return self.time in self.keys

    def passes(self, raw_df: DataFrame) -> Column:
        """Return the validation predicate. Empty strings and null measures are allowed."""
        is_complete = quality.is_complete(self.required)
        timestamp = to_utc(F.col(self.time), raw_df.schema[self.time].dataType)
        return (
            is_complete & timestamp.isNotNull()
            if self.rejects_unreadable_time
            else is_complete
        )

    def gate(self, raw_df: DataFrame) -> quality.ValidationSplit:
        """Split the input into valid and rejected rows without modifying them."""
        return quality.split(raw_df, self.passes(raw_df))

    def rejects(self, raw_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Return deduplicated rejected rows with their original values and a quarantine reason."""
        reason = F.when(quality.is_complete(self.required), BAD_TIMESTAMP)
        return quality.add_quarantine_metadata(
            quality.deduplicate_rows(self.gate(raw_df).rejected, LINEAGE_COLUMNS),
            reason.otherwise(NULL_MANDATORY_FIELD),
            now if self.stamps_rejects else None,
        )

    def version(self, raw_df: DataFrame) -> list[str]:
        """Return the columns present in ``raw_df`` that order the versions of a key."""
        return [name for name in _VERSION_COLUMNS if name in raw_df.columns]

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest valid row per key: cast, rounded, pseudonymised and with date columns.

        Deduplication runs first, so the long hashes are never shuffled, and are not computed at all
        unless a downstream query selects them.
        """
        return self.pseudonymise(self.newest(raw_df))

    def newest(
        self, raw_df: DataFrame, deduplicate: Callable[..., DataFrame] = first_per_key
    ) -> DataFrame:
        """Return cleaned rows with raw phone numbers. ``deduplicate`` keeps each key's first row."""
        valid_df = quality.normalize_to_utc(self.gate(raw_df).passed, self.time)
        return (
            deduplicate(valid_df, self.keys, self._newest_first(valid_df))
            .transform(quality.cast_columns, self.casts)
            .transform(quality.round_columns, self.places)
            .transform(quality.with_time_parts, self.time)
        )

    def pseudonymise(self, df: DataFrame) -> DataFrame:
        """Replace phone numbers in the output of ``newest`` with daily pseudonyms."""
        return quality.pseudonymise(df, self.phone_numbers, "event_date", self.secret)

    def _newest_first(self, df: DataFrame) -> list[Column]:
        version_columns = self.version(df)
        order_by = [F.desc(name) for name in version_columns]
        # Rows with the same record_seq are duplicates. Other ties need a deterministic tiebreaker.
        return (
            order_by
            if version_columns == ["record_seq"]
            else [*order_by, F.xxhash64("*")]
        )


CDR_FEED = KeyedFeed(
    name="cdr",
    # Null durations must pass validation because they are the signal for anomaly detection.
    required=("cdr_id", "caller_msisdn", "start_timestamp", "cell_tower_id"),
    keys=("cdr_id",),
    time="start_timestamp",
    casts={
        "duration_sec": "int",
        "data_volume_mb": "double",
        "roaming_flag": "boolean",
    },
    phone_numbers=("caller_msisdn", "callee_msisdn"),
    stamps_rejects=True,
)

KPI_FEED = KeyedFeed(
    name="kpi",
    required=("cell_id", "timestamp", "technology"),
    keys=("cell_id", "timestamp"),
    time="timestamp",
    places={
        "handover_success_rate": 4,
        "call_setup_success_rate": 4,
        "dl_prb_utilization": 4,
        "dl_throughput_mbps": 2,
        "ul_throughput_mbps": 2,
    },
)


def is_congestion_drop() -> Column:
    """Return whether a call was dropped due to congestion, or null if the reason is missing."""
    return F.col("disconnect_reason") == "CONGESTION"


def is_duration_null() -> Column:
    return F.col("duration_sec").isNull()
