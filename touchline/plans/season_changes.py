"""What changed from one season to the next: club squads, and players' own figures.

Each row speaks for its own season and, as the earlier one, for the season after it. Grouping by
season then brings both together without joining the table to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import per90
from touchline.plans.silver import silver_all_leagues_rows
from touchline.sources.tables import read_table


def squad_turnover(silver: DataFrame) -> DataFrame:
    """Per club and season with a squad in the season before: who stayed, arrived and left, and the
    share of the earlier season's minutes that was played by those who stayed."""
    played = silver.filter("minutes_played > 0 AND team_id IS NOT NULL AND season IS NOT NULL")
    speaks_for = lambda season, now, minutes: F.struct(season.alias("season"), F.lit(now).alias("now"), minutes.alias("earlier_minutes"))
    season = F.col("season")
    seasons = F.explode(F.array(speaks_for(season, True, F.lit(0)), speaks_for(season + 1, False, F.col("minutes_played"))))
    squads = played.select("team_id", "player_id", seasons.alias("s")).groupBy("team_id", "s.season", "player_id").agg(
        F.bool_or("s.now").alias("now"), F.bool_or(~F.col("s.now")).alias("earlier"), F.sum("s.earlier_minutes").alias("minutes")
    )
    now, earlier = F.col("now"), F.col("earlier")
    kept = F.sum(F.when(now, F.col("minutes")).otherwise(0)).cast("double")
    return squads.groupBy("team_id", "season").agg(
        F.count_if(now).alias("players"),
        F.count_if(now & earlier).alias("kept"),
        F.count_if(now & ~earlier).alias("arrived"),
        F.count_if(~now).alias("left_club"),
        (F.lit(100.0) * kept / F.sum("minutes")).alias("minutes_kept_percent"),
    ).filter("players > 0 AND kept + left_club > 0")


def season_progress(silver: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Per player and season, if both it and the season before reach ``min_minutes``: minutes, goals and
    assists per 90 minutes, and the rating weighted by minutes, each beside its earlier value."""
    rated = F.when(F.col("rating").isNotNull(), F.col("minutes_played"))
    totals = silver.filter("minutes_played > 0 AND season IS NOT NULL").groupBy("player_id", "season").agg(
        F.sum("minutes_played").alias("minutes_played"),
        F.sum(F.col("goals_total").cast("long") + F.col("assists_total")).alias("contributions"),
        (F.sum(F.col("rating").cast("double") * rated) / F.sum(rated)).alias("rating"),
    )
    figures = totals.filter(F.col("minutes_played") >= min_minutes).select(
        "player_id", "season", "minutes_played", per90("contributions").alias("per90"), "rating"
    )
    by_season = Window.partitionBy("player_id").orderBy("season")

    def before(name: str) -> Column:
        return F.lag(name).over(by_season)

    pairs = figures.select(
        "*", before("season").alias("_season"), before("minutes_played").alias("previous_minutes"),
        before("per90").alias("previous_per90"), before("rating").alias("previous_rating"),
    ).filter(F.col("_season") == F.col("season") - 1)
    return pairs.select(
        "player_id", "season", "minutes_played", "previous_minutes",
        F.col("per90").alias("contributions_per90"), "previous_per90", (F.col("per90") - F.col("previous_per90")).alias("per90_change"),
        "rating", "previous_rating", (F.col("rating") - F.col("previous_rating")).alias("rating_change"),
    )


# Jobs over a folder of tables -------------------------------------------------------------


def club_squad_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club's squad beside its squad of the season before, over all competitions."""
    return squad_turnover(silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players")))


def player_season_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every qualified player season beside the season before, over all clubs and competitions."""
    return season_progress(silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players")))
