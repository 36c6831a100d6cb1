"""Approximate aggregates with bounded error, all mergeable across partitions (computed partially
before the shuffle): HyperLogLog++ distinct counts and Greenwald-Khanna style quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, group_by: Sequence[str], out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of ``col`` per group (relative standard deviation ``rsd``) and
    the exact row count."""
    return df.groupBy(*group_by).agg(
        F.approx_count_distinct(col, rsd).alias(out), F.count(F.lit(1)).alias("rows")
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    group_by: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact row count and values of ``col`` at the given ranks, each within
    ``1/accuracy`` of the rank; every returned value occurs in the group."""
    g = df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(col, list(probs), accuracy).alias("_q"),
    )
    return g.select(*group_by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their count and share.

    The key counts are an ordinary partial aggregate, so each count is exact (zero counting
    error) and the cost is one shuffle of at most (map tasks x keys) rows; the total is a
    single-row aggregate of those counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    joined = counts.crossJoin(F.broadcast(total))
    share = F.col("n").cast("double") / F.col("_total")
    return joined.withColumn("share", share).filter(F.col("share") >= F.lit(min_share)).drop("_total")


def bernoulli_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key
    and ``seed``: the same key is always kept or always dropped, whatever the partitioning."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))
