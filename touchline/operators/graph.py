"""Graph algorithms over membership lists: a node (club) belongs to groups (a player's season),
and two nodes are linked when they share a group.

Memberships are reduced to links between nodes or to distinct sets of nodes before anything
iterates, so a step's cost follows the number of clubs, not of player seasons. All pairs of a group
are never built. State is written to the shared folder after every step, so lineage stays short, and
steps repeat until the result stands, however many that takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import fresh_work_dir


class _Steps:
    """Iteration state written as a table per step in the shared checkpoint folder: one job per
    step, and the next step reads a short plan instead of the whole history."""

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.root = fresh_work_dir(self.spark, job)
        self.step = 0

    def cut(self, df: DataFrame) -> DataFrame:
        self.step += 1
        path = f"{self.root}/step={self.step}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def cut_with_max(self, df: DataFrame, col: str) -> tuple[DataFrame, float | None]:
        """Write a step and return the largest value of ``col``, observed while writing."""
        from pyspark.sql import Observation

        obs = Observation(f"step_{self.step + 1}")
        out = self.cut(df.observe(obs, F.max(col).alias("m")))
        return out, obs.get.get("m")


def connected_components(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node id of its component) for every node of ``nodes``.
    ``members`` holds distinct ``node, group`` rows; a node in no shared group is alone.

    Every node is linked to the smallest one of each of its groups. A step offers the smallest label
    around a node to the node and to the one it is labelled with, so whole parts join at once; then
    every node takes the label of its label. The number of steps grows with the logarithm of the size."""
    steps = _Steps(nodes, "components")
    hubs = members.groupBy("group").agg(F.min("node").alias("hub"))
    spokes = members.join(hubs, "group").filter(F.col("node") != F.col("hub")).select("node", "hub").distinct()
    links = steps.cut(spokes.unionByName(spokes.select(F.col("hub").alias("node"), F.col("node").alias("hub"))))
    everyone = nodes.select("node").unionByName(members.select("node")).distinct()
    state, changed = steps.cut(everyone.select("node", F.col("node").alias("label"))), 1
    while changed:
        near = links.join(state.withColumnRenamed("node", "hub"), "hub").groupBy("node").agg(F.min("label").alias("near"))
        seen = near.join(state, "node")
        offers = seen.select("node", "near").unionByName(seen.select(F.col("label").alias("node"), "near"))
        near = offers.groupBy("node").agg(F.min("near").alias("near"))
        hooked = state.join(near, "node", "left").withColumn("next", F.least("label", "near"))
        labels = hooked.select(F.col("node").alias("next"), F.col("next").alias("further"))
        moved = hooked.join(labels, "next").select(
            "node", F.col("further").alias("label"), (F.col("further") != F.col("label")).cast("int").alias("changed")
        )
        state, changed = steps.cut_with_max(moved, "changed")
        state = state.drop("changed")
    return state.select("node", F.col("label").alias("component"))


STEPS_PER_WRITE = 8


def _pagerank_step(state: DataFrame, linked: DataFrame, n: int, damping: float) -> DataFrame:
    """One power-iteration step. ``state`` is one row per node (``node, W, pr``), joined to the sets it
    belongs to; the sums of x = pr / W come from a window over the set (a handful of clubs), and each
    node's new value is a partial aggregate by node."""
    lx = linked.join(state, "node").withColumn("x", F.col("pr") / F.col("W"))
    with_s = lx.withColumn("S", F.sum("x").over(Window.partitionBy("set")))
    contrib = with_s.groupBy("node").agg(
        F.first("W").alias("W"), F.first("pr").alias("prev"), F.sum(F.col("times") * (F.col("S") - F.col("x"))).alias("c")
    )
    value = F.lit((1 - damping) / n) + F.lit(damping) * F.col("c")
    return contrib.select("node", "W", value.alias("pr"), (F.abs(value - F.col("prev")) / F.col("prev")).alias("change"))


def weighted_pagerank(members: DataFrame, damping: float = 0.85, tol: float = 2e-5) -> DataFrame:
    """PageRank on the graph where w(a, b) counts the groups holding both a and b, without
    building the pairs: with x(u) = pr(u) / W(u) and S(g) = sum of x over g's members,
    sum_u pr(u) w(u, v) / W(u) = sum over v's groups of (S(g) - x(v)). Groups with the same members
    are one set with a count. Nodes without a link are left out. Returns ``node, pagerank`` (values
    sum to 1).

    Iterates until the largest relative change of a step is below ``tol``; the remaining error
    of every value is then about ``tol * d / (1 - d)`` (about 1e-4), well inside 0.1%."""
    steps = _Steps(members, "pagerank")
    groups = members.groupBy("group").agg(F.array_sort(F.collect_set("node")).alias("set")).filter(F.size("set") >= 2)
    sets = groups.groupBy("set").agg(F.count(F.lit(1)).alias("times"))
    linked = steps.cut(sets.select("set", "times", F.explode("set").alias("node")))
    state = steps.cut(linked.groupBy("node").agg(F.sum(F.col("times") * (F.size("set") - 1)).alias("W")))
    n = state.count()
    if n == 0:
        return state.select("node", F.lit(0.0).alias("pagerank"))
    state, delta = state.select("node", "W", F.lit(1.0 / n).alias("pr")), None
    while delta is None or delta >= tol:
        for _ in range(STEPS_PER_WRITE):
            state = _pagerank_step(state.select("node", "W", "pr"), linked, n, damping)
        state, delta = steps.cut_with_max(state, "change")
    return state.select("node", F.col("pr").alias("pagerank"))


def neighbour_counts(members: DataFrame) -> DataFrame:
    """``node, degree``: distinct other nodes sharing at least one group.

    Groups are first reduced to their distinct member sets, so however many rows or groups share
    one set of clubs, that set is expanded once; the expansion is bounded by the distinct
    neighbourhoods, not by the number of rows."""
    sets = members.groupBy("group").agg(F.array_sort(F.collect_set("node")).alias("set"))
    distinct_sets = sets.filter(F.size("set") >= 2).select("set").distinct()
    expanded = distinct_sets.select(F.explode("set").alias("node"), "set")
    nbrs = expanded.select("node", F.explode("set").alias("other")).filter(F.col("node") != F.col("other"))
    return nbrs.distinct().groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
