"""Rounding and counting helpers shared by all metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with partitioning. Values within this tolerance of a rounding
# tie or threshold are treated as equal to it, which keeps results reproducible.
TOLERANCE = 1e-9

_LARGEST_EXACT_INTEGER = 2.0**53


def round_half_away(value: Column | str, decimals: int) -> Column:
    """Round half away from zero to ``decimals`` places. Null, NaN and infinities pass through.

    Uses double arithmetic, whereas Spark's ``round`` allocates a decimal object for every value.
    """
    value = F.col(value) if isinstance(value, str) else value
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    units = F.floor(scaled + (0.5 + TOLERANCE * scale))
    # Adding zero normalizes -0.0 to 0.0.
    rounded = F.signum(value) * units / scale + 0.0
    return F.when(scaled < _LARGEST_EXACT_INTEGER, rounded).otherwise(value)


def rounded_mean(column: str, decimals: int, times: float = 1) -> Column:
    """Average the non-null values, multiply by ``times`` and round the result."""
    return round_half_away(F.avg(column) * times, decimals)


def hits(condition: Column) -> Column:
    """Count rows where ``condition`` is true. Returns null, not 0, if it is null in every row."""
    return F.sum(condition.cast("long"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it exceeds any threshold."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")
