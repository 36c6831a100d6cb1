"""Gapless numbers within groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 10_000


def numbered(df: DataFrame, group: str, by: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within ``group``, in an order that depends on the rows only.

    A group is cut into slices by a hash of ``by``; each slice is numbered by itself and starts
    behind the slices before it. ``df`` is read three times and should be a stored table. Equal rows
    get different numbers."""
    slices = max(1, -(-df.count() // SLICE_ROWS))
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*by), F.lit(slices)))
    sizes = cut.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*by)) - 1
    joined = cut.withColumn("_own", own).join(starts, [group, "_slice"])
    return joined.select(*df.columns, (F.col("_own") + F.col("_start")).cast("long").alias(out))
