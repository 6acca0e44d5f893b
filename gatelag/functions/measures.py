"""Definitions shared by reports and models for consistency: delay rates, buckets and floating-point tolerance."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are floating-point noise from interpolation, not data.
TOLERANCE = 1e-9

# Start hour of each time-of-day bucket.
TIMES_OF_DAY = {
    "Overnight": 0,
    "Morning": 5,
    "Afternoon": 12,
    "Evening": 17,
    "Late night": 21,
}
# Lower bound of each visibility band, in miles.
VISIBILITY_BANDS = {
    "Very low (<2)": float("-inf"),
    "Low (2–5)": 2,
    "Moderate (5–8)": 5,
    "Good (8+)": 8,
}
# Display labels for delay target values 0 and 1.
ON_TIME, DELAYED = "On time", "Delayed 15+ min"


def bucketize(value: Column, lower_bounds: dict) -> Column:
    """Return the label of the left-closed bucket containing `value`, or null for null. Bounds must be ascending."""
    (label, lower_bound), *lower_buckets = reversed(lower_bounds.items())
    result = F.when(value >= lower_bound, label)
    for label, lower_bound in lower_buckets:
        result = result.when(value >= lower_bound, label)
    return result


def round_float_noise(value: Column) -> Column:
    """Round a computed value to nine decimal places for comparison or grouping.

    `round` would do the same through a decimal conversion per value, which is far slower.
    """
    return F.rint(value * 1e9) / 1e9


def snap_to_zero(value: Column) -> Column:
    """Replace values within `TOLERANCE` of zero, including negative zero, with exactly 0."""
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def count_conditions(flags: Sequence[str]) -> Column:
    """Count the weather flags that are set. The count is 0 for a departure with no weather match."""
    zero = F.lit(0)
    return sum((F.coalesce(flag, zero) for flag in flags), zero)


def delay_rates() -> list[Column]:
    """Return the standard rate aggregates: total flights and the percentage delayed among non-null outcomes."""
    return [
        F.count("*").alias("n_flights"),
        (F.avg("dep_del15") * 100).alias("dep_rate"),
        (F.avg("arr_del15") * 100).alias("arr_rate"),
    ]
