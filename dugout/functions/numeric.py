"""Numeric expressions: null-safe sums and divisions and the two rounding rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c) -> Column:
    """Sum of a group where nulls add 0, so a group holding only nulls sums to 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def div_or_null(num, den) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_scaled_half_even(c, digits: int) -> Column:
    """Scale by 10^digits, round half to even to an integer, scale back.

    This is how rates (averages, innings, ERA) are rounded.  Adding 0.0 turns -0.0
    into 0.0 so equal values always compare and hash equal.
    """
    k = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(k)) / F.lit(k) + F.lit(0.0)


def round_binary_half_even(c, digits: int) -> Column:
    """Round a double by its exact binary value, halves to even (0.15 -> 0.1).

    format_number rounds the exact binary expansion; its grouping commas are
    removed before the value is read back as a double.
    """
    text = F.regexp_replace(F.format_number(_col(c).cast("double"), digits), ",", "")
    return text.cast("double") + F.lit(0.0)
