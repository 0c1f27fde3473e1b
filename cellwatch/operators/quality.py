"""Data quality checks and cleaning transformations."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import round_half_away
from cellwatch.functions.privacy import daily_pseudonym
from cellwatch.functions.temporal import timestamp_literal, to_utc
from cellwatch.operators.ranking import first_per_key
from cellwatch.operators.schemas import quoted, tag_columns


class ValidationSplit(NamedTuple):
    """The passed and rejected rows of a validation check."""

    passed: DataFrame
    rejected: DataFrame


def split(rows: DataFrame, condition: Column) -> ValidationSplit:
    """Split rows into passed and rejected. Rows where the condition is null are rejected."""
    return ValidationSplit(
        rows.filter(condition), rows.filter(~condition.eqNullSafe(True))
    )


def is_complete(required_cols: Sequence[str]) -> Column:
    """Check that all required columns are non-null. Empty strings count as present."""
    return reduce(and_, [F.col(name).isNotNull() for name in required_cols])


def deduplicate_rows(rows: DataFrame, lineage_cols: Collection[str] = ()) -> DataFrame:
    """Drop duplicate rows, ignoring ``lineage_cols`` and keeping the lowest lineage values."""
    order_cols = [name for name in lineage_cols if name in rows.columns]
    if not order_cols:
        return rows.distinct()
    return first_per_key(
        rows, [quoted(c) for c in rows.columns if c not in order_cols], order_cols
    )


def add_quarantine_metadata(
    rejected_df: DataFrame, reason: Column, timestamp: datetime | None = None
) -> DataFrame:
    """Add ``quarantine_reason`` and, if a timestamp is given, ``quarantine_ts``."""
    labelled_df = rejected_df.withColumn("quarantine_reason", reason)
    return (
        labelled_df.withColumn("quarantine_ts", timestamp_literal(timestamp))
        if timestamp
        else labelled_df
    )


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; a value that cannot be cast becomes null."""
    return rows.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def round_columns(rows: DataFrame, places: Mapping[str, int]) -> DataFrame:
    """Round each column to the given number of decimal places."""
    return rows.withColumns(
        {name: round_half_away(name, scale) for name, scale in places.items()}
    )


def normalize_to_utc(rows: DataFrame, time: str) -> DataFrame:
    """Convert a column of timezone-aware timestamps or ISO strings to timezone-naive UTC."""
    return rows.withColumn(time, to_utc(F.col(time), rows.schema[time].dataType))


def with_time_parts(rows: DataFrame, time: str) -> DataFrame:
    """Add ``event_date`` and ``hour``."""
    return rows.withColumns({"event_date": F.to_date(time), "hour": F.hour(time)})


def pseudonymise(
    rows: DataFrame, phone_cols: Sequence[str], date_col: str, secret: str = ""
) -> DataFrame:
    """Replace each phone number column with ``<name>_hashed``, tagged as pseudonymised."""
    hashed_cols = {
        f"{c}_hashed": daily_pseudonym(F.col(c), F.col(date_col), secret)
        for c in phone_cols
    }
    tags = {
        f"{c}_hashed": {"pii": "pseudonymised", "original_field": c} for c in phone_cols
    }
    return tag_columns(rows.withColumns(hashed_cols).drop(*phone_cols), tags)
