"""Z-scores and severity classification."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwatch.functions.numeric import TOLERANCE, nan_to_null

Direction = Literal["up", "down", "both"]

# Minimum z-score for each severity: P1 (act now), P2 (investigate today), P3 (monitor).
SEVERITY_THRESHOLDS = {"P1": 5.0, "P2": 3.0, "P3": 2.0}

# A standard deviation at or below this value is floating-point noise in a constant series.
STDDEV_EPSILON = 1e-12


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null for NaN or a zero-variance baseline."""
    return nan_to_null(
        F.when(stddev > STDDEV_EPSILON, F.try_divide(value - mean, stddev))
    )


def zero_if_negligible(stddev: Column) -> Column:
    """Replace a standard deviation that is only floating-point noise with zero."""
    return F.when(stddev <= STDDEV_EPSILON, 0.0).otherwise(stddev)


def meets_threshold(
    z: Column, threshold: float, direction: Direction = "both"
) -> Column:
    """Check whether the unrounded z-score reaches ``threshold`` in the given direction."""
    directional_z = {"up": z, "down": -z, "both": F.abs(z)}[direction]
    return directional_z >= threshold - TOLERANCE


def severity(
    z: Column,
    direction: Direction = "both",
    thresholds: Mapping[str, float] = SEVERITY_THRESHOLDS,
) -> Column:
    """Return the label of the highest threshold the z-score meets, or null if it meets none."""
    labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return F.coalesce(
        *[
            F.when(meets_threshold(z, thresholds[label], direction), label)
            for label in labels
        ]
    )
