"""Column helpers: null markers, one-decimal ratings, exact means, comma lists.

Ratings are delivered as 32-bit floats with one decimal in the source, so 8.1 is
stored as 8.100000381... Every report compares and averages ratings at one
decimal. To make means independent of summation order (and therefore identical
on every cluster layout), ratings are aggregated as integer tenths and only
divided at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters the source writes for a null cell.
NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unmarked(c: Column | str) -> Column:
    """The text cell, or null when it is null or holds the null marker."""
    c = _col(c)
    return F.when(c != F.lit(NULL_MARKER), c)


def rating_tenths(c: Column | str) -> Column:
    """A rating as a whole number of tenths (8.1 -> 81); null stays null."""
    return F.round(_col(c).cast("double") * 10).cast("long")


def rating_1dp(c: Column | str) -> Column:
    """A rating rounded to one decimal, as a double."""
    return rating_tenths(c).cast("double") / 10


def mean_from_tenths(sum_tenths: Column | str, count: Column | str) -> Column:
    """Unrounded mean of ratings given the sum of their tenths and their count.

    Null when the count is zero.
    """
    return _col(sum_tenths).cast("double") / (F.nullif(_col(count), F.lit(0)) * 10)


def round2_half_up_from_tenths(weighted_tenths: Column | str, weights: Column | str) -> Column:
    """Mean rounded half up to two decimals, computed exactly in integers.

    With S = sum(tenths * weight) and W = sum(weight) the mean is S / (10 W) and
    its value in hundredths, rounded half up, is floor((20 S + W) / (2 W)).
    Null when W is zero or null. Assumes non-negative ratings and weights.
    """
    s = _col(weighted_tenths).cast("long")
    w = F.nullif(_col(weights).cast("long"), F.lit(0))
    numerator = s * 20 + w
    denominator = w * 2
    # exact integer quotient: subtract the remainder before dividing
    hundredths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return hundredths.cast("double") / 100


def list_elements(c: Column | str) -> Column:
    """Comma-joined list as an array; elements are not trimmed; null stays null."""
    return F.split(_col(c), ",", -1)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
