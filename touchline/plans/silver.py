"""Silver: one typed, flat, checked row per player, club and season.

Plan: explode the statistics array (NULL and empty arrays give nothing, NULL elements are
removed), project the 43 nested paths with their cleaning, keep the target competition, keep the
newest poll per key, zero-fill the counters, derive five rates, then apply the quality rules.
The league filter sits before the deduplication shuffle, so only target rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import PipelineConfig
from touchline.functions import clean_display, clean_key, extract_number, safe_ratio, to_float, to_int
from touchline.operators.quality import (
    Rule,
    apply_expectations,
    expectation_metrics,
    keep_passing,
    violations,
    with_fail_guard,
    write_checked,
)
from touchline.operators.records import explode_records, fill_counters, latest_per_key
from touchline.session import fresh_work_dir
from touchline.sources.tables import read_table, version_path

S = "s"  # alias of one exploded statistics element


def _p(path: str) -> Column:
    return F.col(f"player.{path}")


def _s(path: str) -> Column:
    return F.col(f"{S}.{path}")


def field_specs() -> list[tuple[str, Column]]:
    """Silver columns in output order: (name, expression over ``player`` and one element ``s``)."""
    return [
        ("player_id", _p("id")),
        ("player_name", clean_display(_p("name"))),
        ("first_name", clean_display(_p("firstname"))),
        ("last_name", clean_display(_p("lastname"))),
        ("age", to_int(_p("age"))),
        ("height_cm", extract_number(_p("height"))),
        ("weight_kg", extract_number(_p("weight"))),
        ("nationality", clean_key(_p("nationality"))),
        ("team_id", _s("team.id")),
        ("team_name", clean_key(_s("team.name"))),
        ("league_id", _s("league.id")),
        ("league_name", clean_key(_s("league.name"))),
        ("season", to_int(_s("league.season"))),
        ("appearances", to_int(_s("games.appearences"))),
        ("lineups", to_int(_s("games.lineups"))),
        ("minutes_played", to_int(_s("games.minutes"))),
        ("sub_in", to_int(_s("substitutes.in"))),
        ("sub_out", to_int(_s("substitutes.out"))),
        ("position", clean_key(_s("games.position"))),
        ("rating", to_float(_s("games.rating"))),
        ("goals_total", to_int(_s("goals.total"))),
        ("assists_total", to_int(_s("goals.assists"))),
        ("shots_total", to_int(_s("shots.total"))),
        ("shots_on_target", to_int(_s("shots.on"))),
        ("penalties_scored", to_int(_s("penalty.scored"))),
        ("penalties_missed", to_int(_s("penalty.missed"))),
        ("passes_total", to_int(_s("passes.total"))),
        ("key_passes", to_int(_s("passes.key"))),
        ("pass_accuracy_percent", to_int(_s("passes.accuracy"))),
        ("dribble_attempts", to_int(_s("dribbles.attempts"))),
        ("dribbles_successful", to_int(_s("dribbles.success"))),
        ("duels_total", to_int(_s("duels.total"))),
        ("duels_won", to_int(_s("duels.won"))),
        ("tackles_total", to_int(_s("tackles.total"))),
        ("interceptions", to_int(_s("tackles.interceptions"))),
        ("blocks", to_int(_s("tackles.blocks"))),
        ("fouls_committed", to_int(_s("fouls.committed"))),
        ("fouls_drawn", to_int(_s("fouls.drawn"))),
        ("yellow_cards", to_int(_s("cards.yellow"))),
        ("red_cards", to_int(_s("cards.red"))),
        ("goals_conceded", to_int(_s("goals.conceded"))),
        ("saves", to_int(_s("goals.saves"))),
        ("penalties_saved", to_int(_s("penalty.saved"))),
    ]

FLAT_COLUMNS = [
    "player_id", "player_name", "first_name", "last_name", "age", "height_cm", "weight_kg", "nationality",
    "team_id", "team_name", "league_id", "league_name", "season", "appearances", "lineups", "minutes_played",
    "sub_in", "sub_out", "position", "rating", "goals_total", "assists_total", "shots_total", "shots_on_target",
    "penalties_scored", "penalties_missed", "passes_total", "key_passes", "pass_accuracy_percent",
    "dribble_attempts", "dribbles_successful", "duels_total", "duels_won", "tackles_total", "interceptions",
    "blocks", "fouls_committed", "fouls_drawn", "yellow_cards", "red_cards", "goals_conceded", "saves",
    "penalties_saved",
]

# The 27 counters whose NULL means "no activity" and becomes 0.
COUNTERS = [
    c
    for c in FLAT_COLUMNS[FLAT_COLUMNS.index("appearances"):]
    if c not in ("position", "rating", "pass_accuracy_percent")
]

RATE_COLUMNS = {
    "shot_accuracy_percent": ("shots_on_target", "shots_total", 100.0),
    "dribble_success_rate": ("dribbles_successful", "dribble_attempts", 100.0),
    "duel_win_rate": ("duels_won", "duels_total", 100.0),
    "goal_conversion_rate": ("goals_total", "shots_total", 100.0),
    "minutes_per_goal": ("minutes_played", "goals_total", None),
}

SILVER_COLUMNS = FLAT_COLUMNS + list(RATE_COLUMNS)

# Bronze bookkeeping columns that decide which poll is the newest.
ORDER_COLUMNS = ["_run_ts", "_ingested_at", "_source_file"]

SILVER_KEY = ["player_id", "team_id", "season"]
ALL_LEAGUES_KEY = ["player_id", "team_id", "league_id", "season"]

# Quality rules of the Silver table, all evaluated on the same deduplicated rows.
SILVER_RULES = [
    Rule("valid_player_id", "player_id IS NOT NULL", "fail"),
    Rule("active_players_only", "minutes_played > 0", "drop"),
    Rule("valid_shot_consistency", "shots_on_target <= shots_total", "warn"),
    Rule("valid_dribble_consistency", "dribbles_successful <= dribble_attempts", "warn"),
    Rule("valid_duel_consistency", "duels_won <= duels_total", "warn"),
    Rule(
        "valid_pass_accuracy",
        "pass_accuracy_percent IS NULL OR (pass_accuracy_percent >= 0 AND pass_accuracy_percent <= 100)",
        "warn",
    ),
    Rule("valid_minutes_if_appeared", "appearances = 0 OR minutes_played > 0", "warn"),
]


def flat_elements(bronze: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One cleaned, typed row per non-NULL statistics element, with the poll-order columns."""
    exploded = explode_records(bronze, "statistics", S)
    return exploded.select(*[expr.alias(name) for name, expr in field_specs()], *order)


def finish_rows(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Zero-fill the counters and derive the five rates; output in Silver column order,
    followed by the ``extra`` columns."""
    filled = fill_counters(df, COUNTERS)
    rates = {name: safe_ratio(num, den, scale) for name, (num, den, scale) in RATE_COLUMNS.items()}
    return filled.withColumns(rates).select(*SILVER_COLUMNS, *extra)


def silver_candidates(
    bronze: DataFrame, config: PipelineConfig = PipelineConfig(), with_order: bool = False, guarded: bool = False,
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Rows of the target competition, newest poll per (player, club, season), zero-filled and
    with rates: the rows every Silver rule is evaluated on. ``with_order`` keeps the poll-order
    columns, which incremental merges need to compare a stored row with a new one. ``guarded`` rows
    fail when read if the target competition holds a row without a player id. ``order`` names the
    Bronze columns that tell which poll is newer."""
    target = F.col("league_id") == F.lit(config.target_league_id)
    flat = flat_elements(bronze, order)
    rows = with_fail_guard(flat, SILVER_RULES, within=target) if guarded else flat.filter(target)
    latest = latest_per_key(rows, SILVER_KEY, order, FLAT_COLUMNS)
    return finish_rows(latest, tuple(order) if with_order else ())


def all_league_candidates(bronze: DataFrame, with_order: bool = False) -> DataFrame:
    """Newest cleaned row per (player, club, competition, season) over every competition."""
    rows = flat_elements(bronze).filter(F.col("league_id").isNotNull())
    latest = latest_per_key(rows, ALL_LEAGUES_KEY, ORDER_COLUMNS, FLAT_COLUMNS)
    return finish_rows(latest, tuple(ORDER_COLUMNS) if with_order else ())


def build_silver(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> tuple[DataFrame, list]:
    """Silver rows and the rule metrics. Raises when a ``fail`` rule is broken, before anything
    can be written; the returned rows pass every ``drop`` rule."""
    return apply_expectations(silver_candidates(bronze, config), SILVER_RULES)


def checked_silver(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Silver rows as one lazy plan: reading them fails if a ``fail`` rule is broken, and the
    ``drop`` rules are applied. Use :func:`build_silver` when the rule counts are needed too."""
    return keep_passing(silver_candidates(bronze, config, guarded=True), SILVER_RULES)


def store_silver(bronze: DataFrame, root: str, config: PipelineConfig = PipelineConfig()) -> str:
    """Write Silver below ``root`` and return its folder. The rules are counted during the write, and
    the counts kept in ``<root>/metrics/silver``; if a ``fail`` rule is broken this raises, and the
    folder must not be published."""
    path = version_path(f"{root}/silver/players_cleaned")
    write_checked(silver_candidates(bronze, config), SILVER_RULES, path, f"{root}/metrics/silver")
    return path


def silver_all_leagues_rows(bronze: DataFrame) -> DataFrame:
    """Silver for every competition: NULL player ids are dropped, nothing else is."""
    return all_league_candidates(bronze).filter(F.col("player_id").isNotNull())


def silver_rule_metrics(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Passed and failed counts for each Silver rule on the same candidate rows."""
    return expectation_metrics(silver_candidates(bronze, config), SILVER_RULES)


VIOLATION_COLUMNS = [
    "player_id",
    "team_id",
    "season",
    "minutes_played",
    "appearances",
    "shots_total",
    "shots_on_target",
    "dribble_attempts",
    "dribbles_successful",
    "duels_total",
    "duels_won",
    "pass_accuracy_percent",
]


def silver_rule_violations(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """One row per candidate row and broken drop or warn rule, with the values the rules read."""
    rules = [r for r in SILVER_RULES if r.action != "fail"]
    v = violations(silver_candidates(bronze, config), rules, VIOLATION_COLUMNS)
    return v.select(
        "player_id", "team_id", "season", "rule", "action", *VIOLATION_COLUMNS[3:]
    )


# Jobs over a folder of tables -------------------------------------------------------------


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver table (league 135, newest poll per player, club and season), stored once its rules are
    counted and hold."""
    return spark.read.parquet(store_silver(read_table(spark, tables_dir, "bronze_players"), fresh_work_dir(spark, "silver")))


def silver_all_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver for every competition, rules counted elsewhere and nothing dropped."""
    return silver_all_leagues_rows(read_table(spark, tables_dir, "bronze_players"))


def expectation_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts per Silver rule."""
    return silver_rule_metrics(read_table(spark, tables_dir, "bronze_players"))


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate row that breaks a drop or warn rule, one row per broken rule."""
    return silver_rule_violations(read_table(spark, tables_dir, "bronze_players"))
