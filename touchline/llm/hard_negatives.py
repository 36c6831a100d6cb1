"""Hard negatives: rows of another label that score nearly as high as a positive.

A vector is cut into segments, each summed up by its mean and deviation. The products of two vectors'
means, plus or minus those of their deviations, enclose their inner product. Rows that these bounds
rule out are dropped, the rest are looked at again with finer segments, and only what is left is
scored. Anchors and rows meet in blocks of bounded size; positives are looked for within blocks of
one label, which a frequent label has many of.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
SEGMENTS = (2, 8, 32)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """List values as the rows of a matrix; shorter ones are filled up with zeros."""
    lists = pa.concat_arrays(column.chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class Summaries:
    """Means and deviations of the segments of many vectors, from few segments to many. Both are
    scaled by the root of the segment's length, so that products of segments simply add up."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        self.norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        for n in SEGMENTS:
            size = -(-max(1, vectors.shape[1]) // n)
            padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, n * size - vectors.shape[1])))
            parts = padded.reshape(len(vectors), n, size)
            self.levels.append((parts.mean(axis=2) * size**0.5, parts.std(axis=2) * size**0.5))


def bounds(a: Summaries, one: int, b: Summaries, rows: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner products of vector ``one`` of ``a`` with ``rows`` of ``b``."""
    (mean, deviation), (means, deviations) = a.levels[level], b.levels[level]
    middle = means[rows] @ mean[one]
    room = deviations[rows] @ deviation[one] + 1e-9 * a.norms[one] * b.norms[rows] + 1e-6  # and rounding
    return middle - room, middle + room


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def scored(a: Summaries, one: int, b: Summaries, rows: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, scores)`` of those ``rows`` that are ``possible(lowest, highest)`` at every level."""
    for level in range(len(SEGMENTS)):
        rows = rows[possible(*bounds(a, one, b, rows, level))]
    return rows, b.vectors[rows] @ a.vectors[one]


def _summaries(*tables: pa.Table) -> list[Summaries]:
    width = max((len(v) for t in tables for v in t.column("vector")), default=0)
    return [Summaries(matrix(t.column("vector"), width)) for t in tables]


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    order = np.lexsort((ids[rows], -scores))[:k]
    return list(zip(ids[rows[order]].tolist(), scores[order].tolist()))


def _rows_to_table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, list(zip(*rows)) or [()] * len(names))})


def _meet(anchors: DataFrame, rows: DataFrame, sizes: DataFrame, keys: list[str], search: Callable, names: tuple[str, ...]) -> DataFrame:
    """Bring every block of anchors together with every block of rows that has the same ``keys``."""
    spread = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    sized = lambda df: df.join(sizes, keys) if keys else df.crossJoin(F.broadcast(sizes))  # one row without keys
    own = lambda df: [F.col(c).alias(c) for c in df.columns]  # both sides come from one table
    left = sized(anchors).select(*own(anchors), place("anchor_blocks").alias("a"), spread("row_blocks").alias("b"))
    right = sized(rows).select(*own(rows), spread("anchor_blocks").alias("a"), place("row_blocks").alias("b"))
    pairs = left.groupBy(*keys, "a", "b").cogroup(right.groupBy(*keys, "a", "b"))
    return pairs.applyInArrow(search, ", ".join(f"{n} long" for n in names))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector`` (array<long>, short enough for scores to be
    longs). A score is an inner product; the highest come first, equal ones by smaller vec_id. An
    anchor's positives are the first ``positives`` other rows of its label. Each one gets the first
    ``negatives`` rows of other labels that score from ``least`` to ``most`` percent of it; there may
    be fewer, or none.

    Rows with a null take no part. A shorter vector counts as filled up with zeros. Of rows that repeat
    a vec_id, the one with the smallest label and vector counts. Other columns are not read."""
    whole = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    one = whole.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("v")).select("vec_id", "v.*")
    rows = stored(one.withColumn("asks", F.coalesce(is_anchor, F.lit(False))), "vectors")
    anchors = rows.filter("asks").drop("asks")
    rows = rows.drop("asks")
    blocks = lambda n, size: F.greatest(F.ceil(n / size), F.lit(1)).cast("long")
    anchor = F.coalesce(is_anchor, F.lit(False))
    sizes = [blocks(F.count_if(anchor), ANCHOR_BLOCK).alias("anchor_blocks"), blocks(F.count(F.lit(1)), ROW_BLOCK).alias("row_blocks")]

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found, names = [], ("anchor_id", "positive_id", "positive_score")
        if len(left) and len(right):
            (a, b), asking, ids = _summaries(left, right), left.column("vec_id").to_pylist(), right.column("vec_id").to_numpy()
            for i, own in enumerate(asking):
                best = lambda low, high: high >= _kth_largest(low, positives)
                near = scored(a, i, b, np.flatnonzero(ids != own), best)
                found += [(own, *p) for p in _best(*near, ids, positives)]
        return _rows_to_table(found, names)

    names = ("anchor_id", "positive_id", "positive_score")
    near = _meet(anchors, rows, rows.groupBy("label").agg(*sizes), ["label"], find_positives, names)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives)
    lists = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = anchors.join(lists, anchors["vec_id"] == lists["anchor_id"]).select(*anchors.columns, "positives")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found, names = [], ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        if len(left) and len(right):
            (a, b), ids, labels = _summaries(left, right), right.column("vec_id").to_numpy(), right.column("label").to_numpy()
            for i, (own, label, own_positives) in enumerate(zip(*(left.column(c).to_pylist() for c in ("vec_id", "label", "positives")))):
                goals = [(p["positive_id"], p["positive_score"]) for p in own_positives]

                def wanted(low, high):
                    keep = np.zeros(len(low), bool)
                    for _, score in goals:
                        top = most * score / 100
                        enough = max(least * score / 100, _kth_largest(low[high <= top], negatives))
                        keep |= (low <= top) & (high >= enough)
                    return keep

                near, scores = scored(a, i, b, np.flatnonzero(labels != label), wanted)
                for positive, score in goals:
                    fits = (100 * scores >= least * score) & (100 * scores <= most * score)
                    found += [(own, positive, n, score, s) for n, s in _best(near[fits], scores[fits], ids, negatives)]
        return _rows_to_table(found, names)

    names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    near = _meet(stored(asking, "anchors"), rows, rows.agg(*sizes), [], find_negatives, names)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_components(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with every component of ``embedding`` times ``scale``, rounded down. Rows
    whose embedding is null or holds a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = rows.filter(F.coalesce(F.forall("embedding", finite), F.lit(False)))
    return good.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
