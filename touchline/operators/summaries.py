"""Grouped and global summaries: counts, sums and half-up rounded means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import round_half_up


def count_of(c: str, name: str) -> Column:
    """Rows where ``c`` is not NULL (not distinct)."""
    return F.count(F.col(c)).alias(name)


def sum_of(c: str, name: str) -> Column:
    return F.sum(F.col(c)).cast("bigint").alias(name)


def mean_of(c: str, name: str, places: int) -> Column:
    """Mean of the non-NULL values, half-up rounded; NULL when there are none."""
    return round_half_up(F.avg(F.col(c)), places).alias(name)


def summarize(df: DataFrame, measures: Sequence[Column], group_by: Sequence[str] = ()) -> DataFrame:
    """``groupBy(keys).agg(...)`` (partial aggregation before the shuffle), or one global row.
    A NULL key is its own group; an empty input without keys still gives one row."""
    if group_by:
        return df.groupBy(*group_by).agg(*measures)
    return df.agg(*measures)
