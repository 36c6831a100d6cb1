"""Text cleaning for display values and grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_display(c: Column | str) -> Column:
    """Trim leading and trailing spaces and keep the case (tabs and other white space stay)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def clean_key(c: Column | str) -> Column:
    """Grouping key: lower-case, then trim spaces. Accents are not recomposed."""
    return F.trim(F.lower(F.col(c) if isinstance(c, str) else c))


def clean_key_value(value: str | None) -> str | None:
    """The same cleaning applied to a Python parameter, so a cohort name matches its key."""
    if value is None:
        return None
    return value.lower().strip(" ")


def extract_number(c: Column | str) -> Column:
    """First run of ASCII digits as an int: '185 cm' -> 185, '1.85 m' -> 1, 'n/a' -> NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int")
