"""Time arithmetic on UTC values of type ``timestamp_ntz``.

These helpers do not depend on the session time zone. Built-ins such as ``date_trunc`` and
``date_format`` do, and shift timestamps that fall into a daylight-saving gap.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

_UNIX_EPOCH = datetime(1970, 1, 1)
_TIMEZONE_SUFFIX_PATTERN = r":\d\d(\.\d+)?\s*(Z|[+-]\d\d(:?\d\d)?)$"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for jobs run without an explicit time."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from a timedelta."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the bucket containing ``time``. ``width`` must be whole seconds."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"a time slice must be a positive number of whole seconds, not {width}"
        )
    # Measure from year 1 to keep the offset positive, so integer division rounds down.
    since_year_one = (
        time
        - timestamp_literal(_UNIX_EPOCH)
        + interval_literal(_UNIX_EPOCH - datetime.min)
    )
    return integer_divide(since_year_one.cast("long"), seconds)


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def iso_seconds(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SSZ, truncating fractional seconds."""
    return F.concat(
        F.translate(F.substring(time.cast("string"), 1, 19), " ", "T"), F.lit("Z")
    )


def to_zoned(time: Column) -> Column:
    """Convert to the equivalent ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(micros_between(timestamp_literal(_UNIX_EPOCH), time))


def to_utc(value: Column, data_type: DataType) -> Column:
    """Convert a zoned or naive timestamp, or an ISO string, to UTC. Invalid strings become null."""
    if isinstance(data_type, TimestampType):
        return timestamp_literal(_UNIX_EPOCH) + interval_literal(
            timedelta(microseconds=1)
        ) * F.unix_micros(value)
    naive_ts = value.try_cast("timestamp_ntz")
    if isinstance(data_type, StringType):
        utc_ts = to_utc(value.try_cast("timestamp"), TimestampType())
        return F.when(value.rlike(_TIMEZONE_SUFFIX_PATTERN), utc_ts).otherwise(naive_ts)
    return naive_ts
