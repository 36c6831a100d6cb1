"""The cohort reports computed for every nationality at once, and per-competition rankings.

Each nationality gets its own bounds and rank order, so one job replaces one run per cohort.
Groups are never funnelled through a single task: aggregates combine partially before the
shuffle and ranks are computed over range-partitioned slices (see ``operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import PipelineConfig
from touchline.functions import round_half_up
from touchline.operators.ranking import rank_within
from touchline.operators.summaries import summarize
from touchline.plans.gold import (
    position_measures,
    qualified,
    rank_order,
    ranked_rows,
    score_rows,
    summary_measures,
    team_measures,
)
from touchline.plans.silver import checked_silver, silver_all_leagues_rows
from touchline.sources.tables import read_table


def rankings_by_nationality(silver: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """The cohort ranking for each non-NULL nationality; cohorts without qualified rows vanish."""
    rows = qualified(silver.filter(F.col("nationality").isNotNull()), config.min_minutes)
    ranked = ranked_rows(rows, config, group_by=["nationality"])
    return ranked.select(
        "nationality",
        "player_id",
        "team_id",
        "season",
        "performance_rank",
        round_half_up("composite_score", 2).alias("composite_score"),
        round_half_up("norm_goals", 1).alias("normalized_goals"),
        round_half_up("norm_assists", 1).alias("normalized_assists"),
    )


def rankings_by_league_position(silver_all: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Bounds per competition and season; rank within competition, season and position."""
    rows = qualified(silver_all, config.min_minutes)
    scored = score_rows(rows, config, group_by=["league_id", "season"])
    ranked = rank_within(scored, rank_order(), ["league_id", "season", "position"], "position_rank")
    return ranked.select(
        "league_id",
        "season",
        "position",
        "player_id",
        "team_id",
        "position_rank",
        round_half_up("composite_score", 2).alias("composite_score"),
    )


def nationality_rankings(spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Cohort ranking of every nationality at once."""
    silver = checked_silver(read_table(spark, tables_dir, "bronze_players"), config)
    return rankings_by_nationality(silver, config)


def league_position_rankings(
    spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Position rankings within every competition and season."""
    return rankings_by_league_position(silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players")), config)


def team_contribution_all_nationalities(
    spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Per-club contribution of every nationality."""
    silver = checked_silver(read_table(spark, tables_dir, "bronze_players"), config)
    return summarize(silver, team_measures(), ["nationality", "team_name", "season"])


def position_breakdown_all_nationalities(
    spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Position and season breakdown of qualified rows of every nationality."""
    silver = checked_silver(read_table(spark, tables_dir, "bronze_players"), config)
    return summarize(qualified(silver, config.min_minutes), position_measures(), ["nationality", "position", "season"])


def nationality_summaries(
    spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """The one-row cohort summary for every nationality in Silver."""
    silver = checked_silver(read_table(spark, tables_dir, "bronze_players"), config)
    return summarize(silver, summary_measures(), ["nationality"])
