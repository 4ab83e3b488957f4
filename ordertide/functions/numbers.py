"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for threshold comparisons, so floating-point error does not change the outcome.
EPSILON = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def in_hash_fraction(hash_value: Column, fraction: float) -> Column:
    """Check whether a 64-bit hash falls in the lowest ``fraction`` of its range."""
    return hash_value < int(fraction * 2**64) - 2**63 if fraction < 1 else F.lit(True)


def bin_index(
    value: Column, low: float | None, high: float | None, num_bins: int
) -> Column:
    """Return a value's zero-based index among ``num_bins`` equal-width bins. The last includes ``high``."""
    if low == high:
        return F.lit(0)
    position = num_bins * (value.cast("double") - low) / (high - low)
    return F.least(F.floor(position + EPSILON), F.lit(num_bins - 1)).cast("int")
