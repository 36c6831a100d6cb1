"""Audits of the raw Bronze table: spellings, measurement formats, poll-to-poll changes, stale
figures, exact duplicates, coverage, club-name conflicts, profile history and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import clean_display, clean_key, extract_number
from touchline.operators.history import deltas, versions
from touchline.operators.records import explode_records
from touchline.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample
from touchline.plans.silver import checked_silver, silver_all_leagues_rows
from touchline.sources.tables import read_table

AUDIT_SEED = 20240801


def spellings(bronze: DataFrame) -> DataFrame:
    """Raw nationality texts with their cleaned key, rows and distinct players."""
    return bronze.groupBy(F.col("player.nationality").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("player.id").alias("players")
    ).select("raw_value", clean_key("raw_value").alias("clean_value"), "rows", "players")


def measurement_formats(bronze: DataFrame) -> DataFrame:
    """Height and weight texts by pattern (digit runs shown as N) and how many give a number."""
    fields = F.explode(
        F.array(
            F.struct(F.lit("height").alias("field"), F.col("player.height").alias("text")),
            F.struct(F.lit("weight").alias("field"), F.col("player.weight").alias("text")),
        )
    )
    texts = bronze.filter(F.col("player").isNotNull()).select(fields.alias("t")).select("t.field", "t.text")
    return texts.groupBy("field", F.regexp_replace("text", "[0-9]+", "N").alias("pattern")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(extract_number("text").isNotNull()).alias("parsed")
    )


SNAPSHOT_KEY = ["player_id", "team_id", "league_id", "season"]


def snapshots(bronze: DataFrame) -> DataFrame:
    """One row per (player, club, competition, season, poll), repeated rows collapsed to the
    largest minutes, goals and appearances (NULL read as 0)."""
    elems = explode_records(bronze, "statistics", "s").select(
        F.col("player.id").alias("player_id"),
        F.col("s.team.id").alias("team_id"),
        F.col("s.league.id").alias("league_id"),
        F.col("s.league.season").try_cast("int").alias("season"),
        F.col("_run_ts").alias("run_ts"),
        F.coalesce(F.col("s.games.minutes"), F.lit(0)).alias("minutes"),
        F.coalesce(F.col("s.goals.total"), F.lit(0)).alias("goals"),
        F.coalesce(F.col("s.games.appearences"), F.lit(0)).alias("appearances"),
    )
    elems = elems.filter(" AND ".join(f"{k} IS NOT NULL" for k in SNAPSHOT_KEY))
    return elems.groupBy(*SNAPSHOT_KEY, "run_ts").agg(
        *[F.max(c).cast("bigint").alias(c) for c in ("minutes", "goals", "appearances")]
    )


def snapshot_changes(bronze: DataFrame) -> DataFrame:
    """Snapshots with changes since the previous poll of the same key."""
    return deltas(snapshots(bronze), SNAPSHOT_KEY, "run_ts", ["minutes", "goals", "appearances"])


def stale(bronze: DataFrame) -> DataFrame:
    """Polls whose totals went backwards, flagged when they are the newest of their key."""
    d = snapshot_changes(bronze)
    back = (F.col("minutes_delta") < 0) | (F.col("goals_delta") < 0) | (F.col("appearances_delta") < 0)
    return d.filter(back).select(
        *SNAPSHOT_KEY, "run_ts", "prev_run_ts", "minutes_delta", "goals_delta", "appearances_delta",
        F.col("next_run_ts").isNull().alias("is_latest"),
    )


def exact_duplicates(bronze: DataFrame) -> DataFrame:
    """Contents stored more than once (every column equal, NULL equal to NULL)."""
    g = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.filter(F.col("copies") >= 2).select(
        F.col("player.id").alias("player_id"), "_source_file", "_run_ts", "copies"
    )


def coverage(bronze: DataFrame, leagues: DataFrame) -> DataFrame:
    """Clubs, players, polls and first/last poll per competition and season."""
    e = explode_records(bronze, "statistics", "s").select(
        F.col("s.league.id").alias("league_id"),
        F.col("s.league.season").try_cast("int").alias("season"),
        F.col("s.team.id").alias("team_id"),
        F.col("player.id").alias("player_id"),
        "_run_ts",
    ).filter(F.col("league_id").isNotNull() & F.col("season").isNotNull())
    g = e.groupBy("league_id", "season").agg(
        F.countDistinct("team_id").alias("clubs"),
        F.countDistinct("player_id").alias("players"),
        F.countDistinct("_run_ts").alias("polls"),
        F.min("_run_ts").alias("first_poll"),
        F.max("_run_ts").alias("last_poll"),
        F.count(F.lit(1)).alias("elements"),
    )
    names = leagues.select(F.col("league_id").alias("_lid"), "league_name")
    out = g.join(names, g["league_id"] == names["_lid"], "left")
    return out.select("league_id", "season", "league_name", "clubs", "players", "polls", "first_poll",
                      "last_poll", "elements")


def name_conflicts(bronze: DataFrame, clubs: DataFrame) -> DataFrame:
    """Cleaned club names carried by several ids, and ids carried with several names."""
    pairs = (
        explode_records(bronze, "statistics", "s")
        .select(F.col("s.team.id").alias("team_id"), clean_key(F.col("s.team.name")).alias("name"))
        .filter(F.col("team_id").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    known = clubs.select(F.col("club_id").alias("_cid")).distinct()
    flagged = pairs.join(known, pairs["team_id"] == known["_cid"], "left").select(
        "team_id", "name", F.col("_cid").isNotNull().alias("known")
    )
    shared = flagged.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list("team_id")).alias("_ids"),
        F.bool_and("known").alias("in_register"),
    ).filter(F.col("count") >= 2).select(
        F.lit("name_shared").alias("kind"), F.col("name").alias("value"), "count",
        F.transform("_ids", lambda x: x.cast("string")).alias("members"), "in_register",
    )
    renamed = flagged.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list("name")).alias("members"),
        F.bool_and("known").alias("in_register"),
    ).filter(F.col("count") >= 2).select(
        F.lit("id_renamed").alias("kind"), F.col("team_id").cast("string").alias("value"), "count", "members",
        "in_register",
    )
    return shared.unionByName(renamed)


def attribute_history(bronze: DataFrame) -> DataFrame:
    """Versioned profile attributes per player, one row per change, with validity periods."""
    polls = bronze.filter(F.col("player.id").isNotNull()).groupBy(
        F.col("player.id").alias("player_id"), F.col("_run_ts")
    ).agg(
        F.min(clean_display(F.col("player.name"))).alias("player_name"),
        F.min(clean_key(F.col("player.nationality"))).alias("nationality"),
        F.min(extract_number(F.col("player.height"))).alias("height_cm"),
        F.min(extract_number(F.col("player.weight"))).alias("weight_kg"),
    )
    v = versions(polls, ["player_id"], "_run_ts", ["player_name", "nationality", "height_cm", "weight_kg"])
    return v.select("player_id", "valid_from", "valid_to", "player_name", "nationality", "height_cm", "weight_kg",
                    "is_current")


# Jobs over a folder of tables -------------------------------------------------------------


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_players")


def nationality_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spellings(_bronze(spark, tables_dir))


def body_measurement_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measurement_formats(_bronze(spark, tables_dir))


def snapshot_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(_bronze(spark, tables_dir)).drop("prev_run_ts", "next_run_ts")


def stale_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale(_bronze(spark, tables_dir))


def bronze_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(_bronze(spark, tables_dir))


def league_season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage(_bronze(spark, tables_dir), read_table(spark, tables_dir, "leagues"))


def club_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_conflicts(_bronze(spark, tables_dir), read_table(spark, tables_dir, "clubs"))


def player_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_history(_bronze(spark, tables_dir))


def approx_distinct_players_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _bronze(spark, tables_dir).filter(F.col("player.id").isNotNull()).select(
        clean_key(F.col("player.nationality")).alias("nationality"), F.col("player.id").alias("player_id")
    )
    return approx_distinct(rows, "player_id", ["nationality"], "players_estimate")


def approx_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = silver_all_leagues_rows(_bronze(spark, tables_dir))
    return approx_quantiles(
        rows, "minutes_played", ["league_id", "season", "position"], [0.25, 0.5, 0.75, 0.9],
        ["p25", "p50", "p75", "p90"],
    )


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = checked_silver(_bronze(spark, tables_dir))
    return bernoulli_sample(silver, ["player_id", "team_id", "season"], 0.01, AUDIT_SEED)
