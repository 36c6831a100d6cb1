"""Shaping nested records: explode, flatten, latest-row deduplication and zero-fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(df: DataFrame, array_col: str, as_col: str) -> DataFrame:
    """One row per non-NULL array element. NULL and empty arrays give no row (``explode``,
    not ``explode_outer``), and NULL elements, which ``explode`` keeps, are removed."""
    return df.withColumn(as_col, F.explode(F.col(array_col))).filter(F.col(as_col).isNotNull())


def flatten(df: DataFrame, fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """Project nested paths to flat, renamed columns in one ``select``."""
    return df.select(*[expr.alias(name) for name, expr in fields])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the largest ``order`` tuple wins, remaining ties go to the largest
    payload, so the survivor is deterministic.

    Expressed as one ``max`` over a struct, which Spark runs as a partial aggregate before the
    shuffle: a key that is polled very often is reduced to one row inside every map task, so hot
    keys never pile up in a single reducer.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in (payload or df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in order + payload])


def fill_counters(df: DataFrame, counters: Sequence[str]) -> DataFrame:
    """NULL becomes 0 in the counter columns only; other NULLs keep meaning 'unknown'."""
    return df.fillna(0, subset=list(counters))
