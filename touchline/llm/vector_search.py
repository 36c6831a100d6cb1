"""Exact top-k inner products from an impact-ordered index.

Vectors are integers. A component other than 0 is a posting, whose impact is its size. A block's
postings are stored in segments of equal quantised impact, and within these by component. A search
adds up scores segment by segment, from the greatest impact down. After each one, the norm of what
is left bounds every score from both sides, and a vector whose upper bound lies below the k-th best
lower bound cannot be a member. Once that leaves few vectors, these are scored exactly and the
segments of less impact are never read. Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

VECTOR_BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 8192, 4096, 256
IMPACTS = 16
# Exact scores of this share of the vectors cost less than reading another segment.
FEW = 0.15


def posting_segments(vectors: np.ndarray) -> list[tuple[list, np.ndarray, bool]]:
    """``(postings, norm of what the later segments hold, whether that tells members apart)`` by falling
    impact; postings are ``(component, numbers of the vectors, their values)``.

    Scores of unrelated vectors spread by about 1 / sqrt(width) of their norms' product. Bounds wider
    than that rule out next to nothing."""
    size, values, width = np.abs(vectors), vectors.astype(np.float64), vectors.shape[1]
    impact = size * IMPACTS // (size.max(initial=0) + 1)
    norm, out = np.sqrt((values**2).sum(axis=1)), []
    # Scores are added up in 32 bits.
    rounding = (width + 4) * np.finfo(np.float32).eps * norm
    for level in range(IMPACTS - 1, -1, -1):
        component, vector = np.nonzero((impact == level).T & (size > 0).T)
        if len(vector):
            ends = np.searchsorted(component, np.arange(width + 1))
            lists = [(c, vector[i:j]) for c, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
            left = np.sqrt((np.where(impact < level, values, 0) ** 2).sum(axis=1))
            postings = [(c, v, values[v, c].astype(np.float32)) for c, v in lists]
            out.append((postings, left + rounding, bool(left.mean() * np.sqrt(width) <= norm.mean())))
    return out


def possible_members(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, segments: list, k: int) -> tuple[np.ndarray, int]:
    """Which vectors (rows) may be among the ``k`` best of which queries (columns), and how many
    segments it took to tell. No vector is a member for a query of its own id."""
    q, norm = queries.T.astype(np.float32), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    score = np.zeros((len(ids), len(own)), np.float32)
    score[ids[:, None] == own[None, :]] = -np.inf
    possible, read = score > -np.inf, 0
    for postings, left, telling in segments:
        if k >= len(ids) or possible.mean() <= FEW:
            break
        for component, vectors, values in postings:
            score[vectors] += values[:, None] * q[component]
        read += 1
        if telling:
            slack = left[:, None] * norm + 1e-6
            cut = np.partition(score - slack, -k, axis=0)[-k]
            possible = (score + slack >= cut) & (score > -np.inf)
    return possible, read


def _top(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, segments: list, k: int):
    """``(query number, vec_id, score)`` of the k best per query."""
    possible, _ = possible_members(queries, own, ids, segments, k)
    for i, row in enumerate(possible.T):
        members = np.flatnonzero(row)
        exact = vectors[members] @ queries[i]
        best = np.lexsort((ids[members], -exact))[:k]
        yield from ((i, int(ids[members[b]]), int(exact[b])) for b in best)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column.to_pylist()):
        out[i, : len(v)] = v
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every row chosen by
    ``is_query`` with all rows of another vec_id; all, if there are fewer. Equal scores go to the
    smaller vec_id. ``vectors`` holds ``vec_id`` and ``vector`` (array<long>); a shorter vector counts
    as filled up with zeros. Of repeated (vec_id, vector) rows each takes part."""
    rows = stored(vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, -(-n // VECTOR_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    place = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count))
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    queries = rows.filter("asks").select("vec_id", "vector", place(groups).alias("g"), all_of(blocks).alias("b"))
    index = rows.select("vec_id", "vector", all_of(groups).alias("g"), place(blocks).alias("b"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            width = max(len(v) for t in (left, right) for v in t.column("vector").to_pylist())
            q, v = _matrix(left.column("vector"), width), _matrix(right.column("vector"), width)
            asking, ids, segments = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy(), posting_segments(v)
            for at in range(0, len(q), QUERIES_AT_ONCE):
                own = asking[at : at + QUERIES_AT_ONCE]
                found += [(int(own[i]), vec, s) for i, vec, s in _top(q[at : at + QUERIES_AT_ONCE], own, v, ids, segments, k)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("query_id", "vec_id", "score"), columns)})

    near = queries.groupBy("g", "b").cogroup(index.groupBy("g", "b")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among the whole ``embeddings`` table, with
    components in 64ths. Vectors that are null or hold a null or non-finite component are left out."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = rows.filter(F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_inner_products(good.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
