"""Change tracking over successive polls: deltas against the previous poll and versioned
(type-2) histories with validity periods.

Both use ``lag``/``lead`` over one entity's polls. The input is first collapsed to one row per
(entity, poll) with a partial aggregate, so a window partition holds one row per poll of one
entity; Spark's window buffer spills to disk if an entity has very many polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` (the value at the previous ``order`` of the same key) and ``next_<order>``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    extra = {f"{prefix}{c}": F.lag(c).over(w) for c in cols}
    extra[f"next_{order}"] = F.lead(order).over(w)
    return df.withColumns(extra)


def deltas(df: DataFrame, keys: Sequence[str], order: str, measures: Sequence[str]) -> DataFrame:
    """``<m>_delta`` = current minus previous poll (NULL for the first), plus ``prev_<order>``
    and ``next_<order>``."""
    prev = with_previous(df, keys, order, [order, *measures])
    return prev.withColumns({f"{m}_delta": F.col(m) - F.col(f"prev_{m}") for m in measures}).drop(
        *[f"prev_{m}" for m in measures]
    )


def versions(df: DataFrame, keys: Sequence[str], order: str, attrs: Sequence[str]) -> DataFrame:
    """Type-2 history: one row per run of equal attributes (NULL equals NULL), with
    ``valid_from``, ``valid_to`` (next version's start, NULL for the latest) and ``is_current``.
    Returning to earlier values starts a new version."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    packed = F.struct(*[F.col(a) for a in attrs])
    marked = df.withColumn("_attrs", packed).withColumn("_prev", F.lag("_attrs").over(w))
    starts = marked.filter(F.col("_prev").isNull() | ~F.col("_attrs").eqNullSafe(F.col("_prev")))
    w2 = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    out = starts.withColumn("valid_to", F.lead(order).over(w2)).withColumnRenamed(order, "valid_from")
    return out.withColumn("is_current", F.col("valid_to").isNull()).drop("_attrs", "_prev")
