"""Ratings of all competitions on one scale, judged by players who were rated in several of them.

A rating is read as player level + competition level, fitted by least squares weighted by minutes.
Taking each player's own weighted mean off both sides removes the player levels, so the fit has one
unknown per competition, however many players there are.
"""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components
from touchline.operators.records import latest_per_key
from touchline.plans.silver import ALL_LEAGUES_KEY, ORDER_COLUMNS, flat_elements
from touchline.session import fresh_work_dir
from touchline.sources.tables import read_table


def rated_rows(bronze: DataFrame) -> DataFrame:
    """``player_id, league_id, minutes, rating`` of the newest poll of every player, club, competition
    and season with minutes and a finite rating. If a poll holds a key twice, the element with more
    minutes counts, then the higher rating."""
    flat = flat_elements(bronze).filter("player_id IS NOT NULL AND league_id IS NOT NULL")
    latest = latest_per_key(flat, ALL_LEAGUES_KEY, ORDER_COLUMNS, ["minutes_played", "rating"])
    rating = F.col("rating").cast("double")
    played = latest.filter((F.col("minutes_played") > 0) & ~F.isnan("rating") & (F.abs("rating") < float("inf")))
    return played.select("player_id", "league_id", F.col("minutes_played").cast("double").alias("minutes"), rating.alias("rating"))


def competition_levels(rated: DataFrame, groups: DataFrame) -> DataFrame:
    """``league_id, level`` of every competition that shares players with others, relative to the one
    that names its group. ``rated`` holds one row per player and competition; ``groups`` holds
    ``league_id, group_id``. The driver keeps one number per competition, as the fitted model does."""
    spark = rated.sparkSession
    unknown = [r.league_id for r in groups.filter("league_id != group_id").sort("league_id").collect()]
    if not unknown:
        return spark.createDataFrame([], "league_id long, level double")
    place = {league: i for i, league in enumerate(unknown)}

    @F.udf(VectorUDT())
    def away_from_mean(league, leagues, minutes):
        """This competition's unknown less the player's average of unknowns."""
        total = sum(minutes)
        parts = {place[other]: (other == league) - m / total for other, m in zip(leagues, minutes) if other in place}
        return Vectors.sparse(len(place), parts)

    careers = rated.groupBy("player_id").agg(
        F.collect_list(F.struct("league_id", "minutes", "rating")).alias("parts"),
        (F.sum(F.col("minutes") * F.col("rating")) / F.sum("minutes")).alias("mean"),
    ).filter(F.size("parts") > 1)
    rows = careers.select("parts", "mean", F.explode("parts").alias("p")).select(
        away_from_mean("p.league_id", "parts.league_id", "parts.minutes").alias("features"),
        (F.col("p.rating") - F.col("mean")).alias("label"),
        F.col("p.minutes").alias("weight"),
    )
    model = LinearRegression(weightCol="weight", fitIntercept=False, tol=1e-12, maxIter=1000).fit(rows)
    return spark.createDataFrame([(k, float(model.coefficients[i])) for k, i in place.items()], "league_id long, level double")


def rating_levels(bronze: DataFrame) -> DataFrame:
    """Per competition its group (linked by shared players, named by the smallest id), players, mean
    rating by minutes, and the rating adjusted for how strictly it rates. Adjusted ratings compare
    within a group only, whose mean they keep; a competition alone in its group keeps its own mean."""
    points = F.sum(F.col("minutes") * F.col("rating"))
    rows = rated_rows(bronze).groupBy("player_id", "league_id").agg(F.sum("minutes").alias("minutes"), (points / F.sum("minutes")).alias("rating"))
    path = fresh_work_dir(bronze.sparkSession, "rating_levels")
    rows.write.parquet(path)
    rated = bronze.sparkSession.read.parquet(path)
    members = rated.select(F.col("league_id").alias("node"), F.col("player_id").alias("group"))
    groups = connected_components(members.select("node").distinct(), members)
    groups = groups.select(F.col("node").alias("league_id"), F.col("component").alias("group_id"))
    leagues = rated.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("players"), F.sum("minutes").alias("minutes"), (points / F.sum("minutes")).alias("avg_rating"))
    levels = leagues.join(groups, "league_id").join(competition_levels(rated, groups), "league_id", "left").fillna(0.0, ["level"])
    shift = levels.groupBy("group_id").agg(
        (F.sum(F.col("minutes") * (F.col("avg_rating") - F.col("level"))) / F.sum("minutes")).alias("shift"))
    return levels.join(shift, "group_id").select(
        "league_id", "group_id", "players", "avg_rating", (F.col("level") + F.col("shift")).alias("adjusted_rating"))


def league_rating_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of all competitions on one scale, from the whole Bronze table."""
    return rating_levels(read_table(spark, tables_dir, "bronze_players"))
