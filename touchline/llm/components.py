"""Connected components by alternating large-star and small-star steps.

A large-star step points every larger neighbour of a node at the node's smallest neighbour, a
small-star step does the same for the smaller ones; the edges become stars around the smallest
node of each component after a logarithmic number of steps. Minima are partial aggregates joined
back, so a node with very many edges is reduced before the shuffle and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).filter("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``: two columns of one ordered type);
    the component is its smallest node. Self-links and repeated edges are allowed, rows with a
    null end are left out, and no edges give no rows. Steps repeat until the edges stay the same."""
    known = stored(edges.filter("u is not null and v is not null"), "links")  # read twice by a step
    state = stored(_small_star(known), "components")
    mark = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        state = stored(_small_star(_large_star(state)), "components")
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
