"""Running values in a global order without one task seeing all rows.

Rows are range-partitioned on the order, each slice computes its own running value, and the
values of earlier slices (one row per slice) are combined and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import _sliced


def max_before(df: DataFrame, order_by: Sequence[Column], value: str, out: str, num_slices: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly earlier in ``order_by`` (NULL for the
    first row). ``order_by`` must be a total order (unique)."""
    n = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = _sliced(df, list(order_by), n)
    w = Window.partitionBy("_slice").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.max(value).over(w))
    # An aggregate, not a window: a slice shrinks to one row before any shuffle, so no task gathers whole slices.
    per_slice = sliced.groupBy("_slice").agg(F.max(value).alias("_m"))
    prev = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(F.col("_slice").alias("_o_slice"), F.max("_m").over(prev).alias("_before"))
    joined = local.join(offsets, local["_slice"] == offsets["_o_slice"])
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_before"))).select(*df.columns, out)
