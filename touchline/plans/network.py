"""The club network: clubs are linked by players who played for both in the same season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components, neighbour_counts, weighted_pagerank
from touchline.plans.silver import silver_all_leagues_rows
from touchline.sources.tables import read_table


def club_memberships(silver_all: DataFrame) -> DataFrame:
    """Distinct (club, player season) memberships; a player season is the group linking clubs."""
    return silver_all.select(
        F.col("team_id").alias("node"), F.struct("player_id", "season").alias("group")
    ).distinct()


def club_components(silver_all: DataFrame) -> DataFrame:
    nodes = silver_all.select(F.col("team_id").alias("node")).distinct()
    labels = connected_components(nodes, club_memberships(silver_all))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("team_id"), F.col("component").alias("component_id"), "component_size"
    )


def club_pagerank(silver_all: DataFrame) -> DataFrame:
    members = club_memberships(silver_all)
    pr = weighted_pagerank(members)
    deg = neighbour_counts(members)
    return pr.join(deg, "node").select(F.col("node").alias("team_id"), "pagerank", "degree")


def club_transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected networks of clubs linked by shared player seasons."""
    return club_components(silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players")))


def club_transfer_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank and degree of every linked club."""
    return club_pagerank(silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players")))
