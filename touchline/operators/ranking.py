"""Ranking that never funnels a whole group through one task.

``rank()`` over a window needs every row of a partition-by group in one task, and with no
partition-by the whole input lands in a single task. :func:`rank_within` instead range-partitions
the rows on (group, order), so a large group is spread over many tasks, ranks each slice locally,
and adds the number of the group's rows in earlier slices. Range partitioning sends equal sort keys
to the same slice, so ties still share a rank and gaps are kept, exactly like ``rank()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir


def _sliced(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Range slices with their slice id, fixed once: the range partitioner samples the data, so
    the slicing is checkpointed (lazily, to the shared checkpoint folder) and every later branch
    reads the same slices, also when tasks are retried after an executor is lost."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *sort_keys).withColumn("_slice", F.spark_partition_id())
    return ranged.checkpoint(eager=False)


def rank_within(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: SQL ``rank()`` over ``partition_by`` ordered by ``order_by``."""
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)

    sliced = _sliced(df, sort_keys, n)
    local_w = Window.partitionBy("_slice", *groups).orderBy(*order_by)
    count_w = Window.partitionBy("_slice", *groups)
    local = sliced.withColumns(
        {"_local_rank": F.rank().over(local_w), "_slice_rows": F.count(F.lit(1)).over(count_w)}
    )
    # One row per (slice, group): at most slices + groups rows, since each slice holds a
    # contiguous range of groups.
    sizes = local.groupBy("_slice", *groups).agg(F.first("_slice_rows").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [local["_slice"] == offsets["_o_slice"]] + [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in groups]
    out = local.join(offsets, cond, "inner")
    keep = [c for c in df.columns]
    return out.select(*keep, (F.col("_local_rank") + F.col("_offset")).cast("int").alias(rank_col))


def top_ranked(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``k`` (ties at the cut are all kept). Spark cuts
    every task's rows to the first ``k`` ranks before the shuffle, so a large group stays small."""
    rank = F.rank().over(Window.partitionBy(*partition_by).orderBy(*order_by)).cast("int")
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
