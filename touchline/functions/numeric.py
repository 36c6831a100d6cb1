"""Numeric helpers: lenient casts, guarded ratios and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Integer value, NULL when it cannot be read. Goes through double so '57.5' gives 57."""
    return _col(c).try_cast("double").try_cast("int")


def to_float(c: Column | str) -> Column:
    """32-bit float value, NULL when it cannot be read."""
    return _col(c).try_cast("float")


def safe_ratio(num: Column | str, den: Column | str, scale: float | None = 100.0) -> Column:
    """``num / den * scale`` as a float; NULL when the denominator is zero, negative or NULL."""
    num, den = _col(num), _col(den)
    value = num / den
    if scale is not None:
        value = value * F.lit(scale)
    return F.when(den > 0, value.cast("float"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Half-up rounding of the value read as a double (Spark ``round``, not ``bround``)."""
    return F.round(_col(c).cast("double"), places)


def per90(c: Column | str, minutes: Column | str = "minutes_played") -> Column:
    """Value per 90 minutes played, as a double; NULL when minutes are not positive."""
    m = _col(minutes)
    return F.when(m > 0, _col(c).cast("double") * F.lit(90.0) / m)
