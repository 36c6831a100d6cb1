"""Min-max normalisation and weighted composite scores.

Bounds are aggregated inside the same plan as the rows they scale, so they always come from the
same data. Without groups the bounds are exactly one row (a global aggregate), which is broadcast;
with groups they are one row per group and Spark's adaptive planner picks the join at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_bounds(df: DataFrame, cols: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """``min_<c>`` and ``max_<c>`` for each column, over all rows or per group."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)


def attach_bounds(df: DataFrame, bounds: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Put each row's bounds beside it: broadcast the single global row, or join per group."""
    if not group_by:
        return df.crossJoin(F.broadcast(bounds))
    renamed = bounds.select(*[F.col(g).alias(f"_b_{g}") for g in group_by], *[c for c in bounds.columns if c not in group_by])
    cond = [F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in group_by]
    return df.join(renamed, cond, "inner").drop(*[f"_b_{g}" for g in group_by])


def minmax_scaled(c: str, as_float: bool = True) -> Column:
    """``(x - min) / range * 100`` with ``range`` 1 when max equals min (a constant column gives 0).
    Needs the ``min_<c>``/``max_<c>`` columns from :func:`attach_bounds`."""
    lo, hi = F.col(f"min_{c}"), F.col(f"max_{c}")
    rng = F.when(hi == lo, F.lit(1)).otherwise(hi - lo)
    value = (F.col(c) - lo) / rng * F.lit(100)
    return value.cast("float") if as_float else value


def minmax_normalize(
    df: DataFrame,
    cols: Mapping[str, str],
    group_by: Sequence[str] = (),
    only_when: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a normalised 0-100 column per ``{source: output}`` pair. ``only_when`` restricts a
    column to rows matching a condition (others get 0), while its bounds still use every row."""
    only_when = dict(only_when or {})
    bounds = metric_bounds(df, list(cols), group_by)
    joined = attach_bounds(df, bounds, group_by)
    new_cols = {}
    for src, out in cols.items():
        scaled = minmax_scaled(src)
        if src in only_when:
            scaled = F.when(only_when[src], scaled).otherwise(F.lit(0.0).cast("float"))
        new_cols[out] = scaled
    bound_cols = [f"{p}_{c}" for c in cols for p in ("min", "max")]
    return joined.withColumns(new_cols).drop(*bound_cols)


def composite_score(
    category: Column,
    inputs: Sequence[str],
    weights: Mapping[str, Sequence[float]],
) -> Column:
    """Weighted sum picked by category, NULL inputs counted as 0, summed left to right in double
    and narrowed to a 32-bit float. An unknown or NULL category scores 0."""
    expr = None
    for cat, ws in weights.items():
        total = None
        for name, w in zip(inputs, ws):
            if w == 0:
                continue
            term = F.coalesce(F.col(name).cast("double"), F.lit(0.0)) * F.lit(float(w))
            total = term if total is None else total + term
        score = (total if total is not None else F.lit(0.0)).cast("float")
        expr = F.when(category == F.lit(cat), score) if expr is None else expr.when(category == F.lit(cat), score)
    return expr.otherwise(F.lit(0.0).cast("float"))
