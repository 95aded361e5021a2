"""Delay arithmetic that is independent of row order.

Summing decimal fractions as doubles introduces errors that vary with partitioning and affect
tie-breaking and rounding. Delays are therefore summed as fixed-point *ticks* of 1/10,000 of a
minute. These sums are exact up to 2**53 ticks, lose only the least significant bits beyond that,
and are much cheaper than decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_MINUTE = 10_000.0

LATE_MINUTES = 15
"""Minimum arrival delay for a flight to count as late."""


def is_finite(delay: Column) -> Column:
    """Check that the delay is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(delay) < float("inf")


def finite_or_null(delay: Column) -> Column:
    return F.when(is_finite(delay), delay)


def to_ticks(minutes: Column) -> Column:
    """Convert minutes to ticks. Values with more than four decimal places are not rounded."""
    scaled = minutes * TICKS_PER_MINUTE
    rounded = F.rint(scaled)
    return F.when(rounded / TICKS_PER_MINUTE == minutes, rounded).otherwise(scaled)


def mean_from_totals(
    total_ticks: Column, count: Column, scale: int | None = None
) -> Column:
    """Return the mean in minutes, or null if ``count`` is zero.

    If ``scale`` is given, round to that many decimal places, with ties away from zero.
    """
    mean = F.try_divide(total_ticks, count * TICKS_PER_MINUTE)
    return mean if scale is None else F.round(mean, scale)


def mean_delay(minutes: Column, scale: int | None = None) -> Column:
    """Return an aggregate expression for the mean of the non-null delays in a group."""
    return mean_from_totals(F.sum(to_ticks(minutes)), F.count(minutes), scale)
