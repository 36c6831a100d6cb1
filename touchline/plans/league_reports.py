"""Reports over Silver for every competition: discipline, season totals, transfers, squad and
nationality profiles, scorers and per-90 leaders, goalkeepers.

All are aggregates (partial aggregation before the shuffle) or ranks over range-partitioned
slices; shares divide by a per-competition total that is itself an aggregate joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import PipelineConfig
from touchline.operators.ranking import top_ranked, rank_within
from touchline.plans.silver import checked_silver, silver_all_leagues_rows
from touchline.sources.tables import read_table


def _share(part: Column | str, total: Column | str) -> Column:
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    return F.when(total != 0, part.cast("double") / total * F.lit(100.0))


def with_group_share(df: DataFrame, value: str, group_by: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = value / (sum of value in its group) * 100, NULL when that sum is 0.
    The group totals are an aggregate joined back on the (already aggregated) rows."""
    totals = df.groupBy(*group_by).agg(F.sum(value).alias("_total"))
    totals = totals.select(*[F.col(g).alias(f"_t_{g}") for g in group_by], "_total")
    cond = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group_by]
    joined = df.join(totals, cond, "inner")
    return joined.withColumn(out, _share(value, "_total")).select(*df.columns, out)


def discipline(silver_all: DataFrame) -> DataFrame:
    """Cards, fouls and cards per 90 minutes per club, competition and season."""
    g = silver_all.groupBy("league_id", "season", "team_id").agg(
        F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("red_cards"),
        F.sum("fouls_committed").cast("bigint").alias("fouls_committed"),
        F.sum("minutes_played").cast("bigint").alias("minutes"),
    )
    per90 = F.when(
        F.col("minutes") != 0, (F.col("yellow_cards") + F.col("red_cards")).cast("double") * 90.0 / F.col("minutes")
    )
    return g.withColumn("cards_per90", per90)


def season_totals(silver_all: DataFrame, min_minutes: int = 900) -> DataFrame:
    """A player's club rows combined per competition and season, rates recomputed from sums."""
    sums = ["appearances", "minutes_played", "goals_total", "assists_total", "shots_total",
            "shots_on_target", "duels_total", "duels_won"]
    g = silver_all.groupBy("player_id", "league_id", "season").agg(
        F.countDistinct("team_id").alias("clubs"), *[F.sum(c).cast("bigint").alias(c) for c in sums]
    )
    return g.withColumns(
        {
            "shot_accuracy_percent": F.when(
                F.col("shots_total") != 0, F.col("shots_on_target").cast("double") / F.col("shots_total") * 100.0
            ),
            "duel_win_rate": F.when(
                F.col("duels_total") != 0, F.col("duels_won").cast("double") / F.col("duels_total") * 100.0
            ),
            "qualified": F.col("minutes_played") >= F.lit(min_minutes),
        }
    )


def transfers(silver_all: DataFrame) -> DataFrame:
    """Players with rows for two or more clubs in one season, with the sorted club ids."""
    per_club = silver_all.groupBy("player_id", "season", "team_id").agg(
        F.sum("minutes_played").cast("bigint").alias("m")
    )
    g = per_club.groupBy("player_id", "season").agg(
        F.count(F.col("team_id")).alias("clubs"),
        F.array_sort(F.collect_list("team_id")).alias("team_ids"),
        F.sum("m").cast("bigint").alias("minutes_played"),
    )
    return g.filter(F.col("clubs") >= 2)


def nationality_mix(silver_all: DataFrame) -> DataFrame:
    """Distinct nationalities per club and season, the most common one and its share."""
    people = silver_all.select("team_id", "season", "player_id", "nationality").distinct()
    players = people.groupBy("team_id", "season").agg(F.countDistinct("player_id").alias("players"))
    by_nat = (
        people.filter(F.col("nationality").isNotNull())
        .groupBy("team_id", "season", "nationality")
        .agg(F.countDistinct("player_id").alias("n"))
    )
    top = by_nat.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("nationalities"),
        F.min_by("nationality", F.struct(-F.col("n"), F.col("nationality"))).alias("top_nationality"),
        F.max("n").alias("top_n"),
    )
    out = players.join(top, ["team_id", "season"], "left")
    return out.select(
        "team_id",
        "season",
        "players",
        F.coalesce(F.col("nationalities"), F.lit(0)).cast("bigint").alias("nationalities"),
        "top_nationality",
        F.when(F.col("top_n").isNotNull(), F.col("top_n").cast("double") / F.col("players") * 100.0).alias("top_share"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age <= 20, "u21")
        .when(age <= 24, "21-24")
        .when(age <= 29, "25-29")
        .otherwise("30+")
    )


def age_profile(silver_all: DataFrame) -> DataFrame:
    """Rows, players and minutes per age band of every competition and season."""
    g = silver_all.withColumn("age_band", age_band(F.col("age"))).groupBy("league_id", "season", "age_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("player_id").alias("players"),
        F.sum("minutes_played").cast("bigint").alias("minutes"),
    )
    return with_group_share(g, "minutes", ["league_id", "season"], "minutes_share")


def nationality_presence(silver_all: DataFrame) -> DataFrame:
    """Players, minutes, goals and share of minutes per nationality in every competition."""
    g = silver_all.groupBy("league_id", "season", "nationality").agg(
        F.countDistinct("player_id").alias("players"),
        F.sum("minutes_played").cast("bigint").alias("minutes"),
        F.sum("goals_total").cast("bigint").alias("goals"),
    )
    return with_group_share(g, "minutes", ["league_id", "season"], "minutes_share")


def squad_profile(silver_all: DataFrame) -> DataFrame:
    """Squad size, average age and height, nationality spread, minutes and goals per club."""
    keys = ["team_id", "league_id", "season"]
    names = (
        silver_all.filter(F.col("team_name").isNotNull())
        .groupBy(*keys, "team_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.min_by("team_name", F.struct(-F.col("n"), F.col("team_name"))).alias("team_name"))
    )
    g = silver_all.groupBy(*keys).agg(
        F.countDistinct("player_id").alias("players"),
        F.avg("age").alias("avg_age"),
        F.avg("height_cm").alias("avg_height_cm"),
        F.countDistinct("nationality").alias("nationalities"),
        F.sum("minutes_played").cast("bigint").alias("total_minutes"),
        F.sum("goals_total").cast("bigint").alias("total_goals"),
    )
    return g.join(names, keys, "left").select(
        *keys, "team_name", "players", "avg_age", "avg_height_cm", "nationalities", "total_minutes", "total_goals"
    )


def scorers(silver_all: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` scorers per competition and season, ties at the cut kept."""
    rows = silver_all.filter(F.col("goals_total") > 0)
    top = top_ranked(rows, [F.col("goals_total").desc_nulls_last()], ["league_id", "season"], k, "scorer_rank")
    return top.select("league_id", "season", "scorer_rank", "player_id", "team_id", "player_name",
                      "goals_total", "assists_total")


def per90_leaders(silver_all: DataFrame, min_minutes: int = 900, k: int = 20) -> DataFrame:
    """Goals plus assists per 90 minutes, top ``k`` per competition and season."""
    rows = silver_all.filter(F.col("minutes_played") >= F.lit(min_minutes)).withColumn(
        "contributions_per90",
        (F.col("goals_total") + F.col("assists_total")).cast("double") * 90.0 / F.col("minutes_played"),
    )
    top = top_ranked(rows, [F.col("contributions_per90").desc_nulls_last()], ["league_id", "season"], k, "per90_rank")
    return top.select("league_id", "season", "per90_rank", "player_id", "team_id", "minutes_played",
                      "contributions_per90")


def goalkeepers(silver: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Qualified goalkeepers with save percentage, goals conceded per 90 and rank per season."""
    rows = silver.filter((F.col("position") == "goalkeeper") & (F.col("minutes_played") >= F.lit(min_minutes)))
    faced = F.col("saves") + F.col("goals_conceded")
    rows = rows.withColumns(
        {
            "save_percent": F.when(faced != 0, F.col("saves").cast("double") / faced * 100.0),
            "conceded_per90": F.col("goals_conceded").cast("double") * 90.0 / F.col("minutes_played"),
        }
    )
    ranked = rank_within(rows, [F.col("save_percent").desc_nulls_last()], ["season"], "gk_rank")
    return ranked.select("season", "gk_rank", "player_id", "team_id", "player_name", "minutes_played", "saves",
                         "goals_conceded", "penalties_saved", "save_percent", "conceded_per90")


# Jobs over a folder of tables -------------------------------------------------------------


def _all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players"))


def discipline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discipline(_all(spark, tables_dir))


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_totals(_all(spark, tables_dir))


def transfer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfers(_all(spark, tables_dir))


def club_nationality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nationality_mix(_all(spark, tables_dir))


def age_profile_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_profile(_all(spark, tables_dir))


def nationality_league_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nationality_presence(_all(spark, tables_dir))


def club_squad_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return squad_profile(_all(spark, tables_dir))


def top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorers(_all(spark, tables_dir))


def per90_leaders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per90_leaders(_all(spark, tables_dir))


def goalkeeper_report(spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    silver = checked_silver(read_table(spark, tables_dir, "bronze_players"), config)
    return goalkeepers(silver, config.min_minutes)
