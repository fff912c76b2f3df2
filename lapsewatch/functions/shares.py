"""Thresholds, ratios and percentages that avoid floating-point error at boundary values."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import bround, try_divide


def to_exact_fraction(share: float) -> Fraction:
    """Convert `share` to a fraction using its decimal form rather than its binary approximation."""
    return Fraction(str(share))


def share_of(total: Column, share: float) -> Column:
    """Multiply a count by `share`. Dividing last makes 7% of 100 exactly 7, unlike 0.07 * 100."""
    fraction = to_exact_fraction(share)
    return total.cast("double") * fraction.numerator / fraction.denominator


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half to even; null if `total` is 0."""
    return bround(try_divide(part * 100, total)).cast("int")
