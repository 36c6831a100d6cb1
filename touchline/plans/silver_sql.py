"""Independent SQL (DuckDB dialect) stating what the Silver jobs return, used by the tests as an
independent check. Views named after the tables (``bronze_players`` ...) must exist."""

# Flat, typed rows of every non-NULL statistics element, with the poll-order columns.
FLAT_ELEMENTS_SQL = """
flat_elements AS (
  SELECT
    player.id AS player_id,
    trim(player.name, ' ') AS player_name,
    trim(player.firstname, ' ') AS first_name,
    trim(player.lastname, ' ') AS last_name,
    TRY_CAST(player.age AS INTEGER) AS age,
    TRY_CAST(regexp_extract(player.height, '([0-9]+)', 1) AS INTEGER) AS height_cm,
    TRY_CAST(regexp_extract(player.weight, '([0-9]+)', 1) AS INTEGER) AS weight_kg,
    trim(lower(player.nationality), ' ') AS nationality,
    s.team.id AS team_id,
    trim(lower(s.team.name), ' ') AS team_name,
    s.league.id AS league_id,
    trim(lower(s.league.name), ' ') AS league_name,
    TRY_CAST(s.league.season AS INTEGER) AS season,
    TRY_CAST(s.games.appearences AS INTEGER) AS appearances,
    TRY_CAST(s.games.lineups AS INTEGER) AS lineups,
    TRY_CAST(s.games.minutes AS INTEGER) AS minutes_played,
    TRY_CAST(s.substitutes."in" AS INTEGER) AS sub_in,
    TRY_CAST(s.substitutes."out" AS INTEGER) AS sub_out,
    trim(lower(s.games.position), ' ') AS position,
    TRY_CAST(s.games.rating AS FLOAT) AS rating,
    TRY_CAST(s.goals.total AS INTEGER) AS goals_total,
    TRY_CAST(s.goals.assists AS INTEGER) AS assists_total,
    TRY_CAST(s.shots.total AS INTEGER) AS shots_total,
    TRY_CAST(s.shots."on" AS INTEGER) AS shots_on_target,
    TRY_CAST(s.penalty.scored AS INTEGER) AS penalties_scored,
    TRY_CAST(s.penalty.missed AS INTEGER) AS penalties_missed,
    TRY_CAST(s.passes.total AS INTEGER) AS passes_total,
    TRY_CAST(s.passes."key" AS INTEGER) AS key_passes,
    TRY_CAST(s.passes.accuracy AS INTEGER) AS pass_accuracy_percent,
    TRY_CAST(s.dribbles.attempts AS INTEGER) AS dribble_attempts,
    TRY_CAST(s.dribbles.success AS INTEGER) AS dribbles_successful,
    TRY_CAST(s.duels.total AS INTEGER) AS duels_total,
    TRY_CAST(s.duels.won AS INTEGER) AS duels_won,
    TRY_CAST(s.tackles.total AS INTEGER) AS tackles_total,
    TRY_CAST(s.tackles.interceptions AS INTEGER) AS interceptions,
    TRY_CAST(s.tackles.blocks AS INTEGER) AS blocks,
    TRY_CAST(s.fouls."committed" AS INTEGER) AS fouls_committed,
    TRY_CAST(s.fouls.drawn AS INTEGER) AS fouls_drawn,
    TRY_CAST(s.cards.yellow AS INTEGER) AS yellow_cards,
    TRY_CAST(s.cards.red AS INTEGER) AS red_cards,
    TRY_CAST(s.goals.conceded AS INTEGER) AS goals_conceded,
    TRY_CAST(s.goals.saves AS INTEGER) AS saves,
    TRY_CAST(s.penalty.saved AS INTEGER) AS penalties_saved,
    _run_ts, _ingested_at, _source_file
  FROM (SELECT player, unnest(statistics) AS s, _run_ts, _ingested_at, _source_file FROM bronze_players)
  WHERE s IS NOT NULL
)"""

_FLAT_NAMES = [
    "player_id", "player_name", "first_name", "last_name", "age", "height_cm", "weight_kg", "nationality",
    "team_id", "team_name", "league_id", "league_name", "season", "appearances", "lineups", "minutes_played",
    "sub_in", "sub_out", "position", "rating", "goals_total", "assists_total", "shots_total", "shots_on_target",
    "penalties_scored", "penalties_missed", "passes_total", "key_passes", "pass_accuracy_percent",
    "dribble_attempts", "dribbles_successful", "duels_total", "duels_won", "tackles_total", "interceptions",
    "blocks", "fouls_committed", "fouls_drawn", "yellow_cards", "red_cards", "goals_conceded", "saves",
    "penalties_saved",
]


def _payload_order(keys: tuple[str, ...]) -> str:
    """Newest poll first; remaining ties go to the largest payload, column by column."""
    rest = [f"{c} DESC NULLS LAST" for c in _FLAT_NAMES if c not in keys]
    return ", ".join(["_run_ts DESC", "_ingested_at DESC", "_source_file DESC", *rest])


_PAYLOAD_ORDER = _payload_order(("player_id", "team_id", "season"))
_PAYLOAD_ORDER_ALL = _payload_order(("player_id", "team_id", "league_id", "season"))

_FINISH = """
    player_id, player_name, first_name, last_name, age, height_cm, weight_kg, nationality, team_id, team_name,
    league_id, league_name, season,
    coalesce(appearances, 0) AS appearances, coalesce(lineups, 0) AS lineups,
    coalesce(minutes_played, 0) AS minutes_played, coalesce(sub_in, 0) AS sub_in, coalesce(sub_out, 0) AS sub_out,
    position, rating,
    coalesce(goals_total, 0) AS goals_total, coalesce(assists_total, 0) AS assists_total,
    coalesce(shots_total, 0) AS shots_total, coalesce(shots_on_target, 0) AS shots_on_target,
    coalesce(penalties_scored, 0) AS penalties_scored, coalesce(penalties_missed, 0) AS penalties_missed,
    coalesce(passes_total, 0) AS passes_total, coalesce(key_passes, 0) AS key_passes, pass_accuracy_percent,
    coalesce(dribble_attempts, 0) AS dribble_attempts, coalesce(dribbles_successful, 0) AS dribbles_successful,
    coalesce(duels_total, 0) AS duels_total, coalesce(duels_won, 0) AS duels_won,
    coalesce(tackles_total, 0) AS tackles_total, coalesce(interceptions, 0) AS interceptions,
    coalesce(blocks, 0) AS blocks, coalesce(fouls_committed, 0) AS fouls_committed,
    coalesce(fouls_drawn, 0) AS fouls_drawn, coalesce(yellow_cards, 0) AS yellow_cards,
    coalesce(red_cards, 0) AS red_cards, coalesce(goals_conceded, 0) AS goals_conceded,
    coalesce(saves, 0) AS saves, coalesce(penalties_saved, 0) AS penalties_saved"""

_RATES = """
    CASE WHEN shots_total > 0 THEN CAST(shots_on_target / shots_total * 100 AS FLOAT) END AS shot_accuracy_percent,
    CASE WHEN dribble_attempts > 0 THEN CAST(dribbles_successful / dribble_attempts * 100 AS FLOAT) END AS dribble_success_rate,
    CASE WHEN duels_total > 0 THEN CAST(duels_won / duels_total * 100 AS FLOAT) END AS duel_win_rate,
    CASE WHEN shots_total > 0 THEN CAST(goals_total / shots_total * 100 AS FLOAT) END AS goal_conversion_rate,
    CASE WHEN goals_total > 0 THEN CAST(minutes_played / goals_total AS FLOAT) END AS minutes_per_goal"""

# Newest row per (player, club, season) in league 135, zero-filled, with rates.
CANDIDATES_SQL = (
    FLAT_ELEMENTS_SQL
    + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, team_id, season ORDER BY """
    + _PAYLOAD_ORDER
    + """) AS rn
    FROM flat_elements WHERE league_id = 135) WHERE rn = 1
),
filled AS (SELECT """
    + _FINISH
    + """ FROM latest),
candidates AS (SELECT *, """
    + _RATES
    + """ FROM filled),
silver AS (SELECT * FROM candidates WHERE minutes_played > 0)"""
)

# Newest row per (player, club, competition, season) over every competition.
ALL_LEAGUES_SQL = (
    FLAT_ELEMENTS_SQL
    + """,
latest_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, team_id, league_id, season ORDER BY """
    + _PAYLOAD_ORDER_ALL
    + """) AS rn
    FROM flat_elements WHERE league_id IS NOT NULL) WHERE rn = 1
),
filled_all AS (SELECT """
    + _FINISH
    + """ FROM latest_all),
silver_all AS (SELECT *, """
    + _RATES
    + """ FROM filled_all WHERE player_id IS NOT NULL)"""
)

BRONZE_TO_SILVER_SQL = "WITH " + CANDIDATES_SQL + "\nSELECT * FROM silver"

SILVER_ALL_LEAGUES_SQL = "WITH " + ALL_LEAGUES_SQL + "\nSELECT * FROM silver_all"

EXPECTATION_METRICS_SQL = (
    "WITH "
    + CANDIDATES_SQL
    + """,
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT coalesce(player_id IS NOT NULL, false)) AS f1,
    count(*) FILTER (WHERE NOT coalesce(minutes_played > 0, false)) AS f2,
    count(*) FILTER (WHERE NOT coalesce(shots_on_target <= shots_total, false)) AS f3,
    count(*) FILTER (WHERE NOT coalesce(dribbles_successful <= dribble_attempts, false)) AS f4,
    count(*) FILTER (WHERE NOT coalesce(duels_won <= duels_total, false)) AS f5,
    count(*) FILTER (WHERE NOT coalesce(pass_accuracy_percent IS NULL OR (pass_accuracy_percent >= 0 AND pass_accuracy_percent <= 100), false)) AS f6,
    count(*) FILTER (WHERE NOT coalesce(appearances = 0 OR minutes_played > 0, false)) AS f7
  FROM candidates)
SELECT rule, action, CAST(n - failed AS BIGINT) AS passed, CAST(failed AS BIGINT) AS failed FROM (
  SELECT 'valid_player_id' AS rule, 'fail' AS action, n, f1 AS failed FROM counts UNION ALL
  SELECT 'active_players_only', 'drop', n, f2 FROM counts UNION ALL
  SELECT 'valid_shot_consistency', 'warn', n, f3 FROM counts UNION ALL
  SELECT 'valid_dribble_consistency', 'warn', n, f4 FROM counts UNION ALL
  SELECT 'valid_duel_consistency', 'warn', n, f5 FROM counts UNION ALL
  SELECT 'valid_pass_accuracy', 'warn', n, f6 FROM counts UNION ALL
  SELECT 'valid_minutes_if_appeared', 'warn', n, f7 FROM counts)"""
)

RULE_VIOLATIONS_SQL = (
    "WITH "
    + CANDIDATES_SQL
    + """,
checks AS (
  SELECT *, unnest([
    {'rule': 'active_players_only', 'action': 'drop', 'ok': coalesce(minutes_played > 0, false)},
    {'rule': 'valid_shot_consistency', 'action': 'warn', 'ok': coalesce(shots_on_target <= shots_total, false)},
    {'rule': 'valid_dribble_consistency', 'action': 'warn', 'ok': coalesce(dribbles_successful <= dribble_attempts, false)},
    {'rule': 'valid_duel_consistency', 'action': 'warn', 'ok': coalesce(duels_won <= duels_total, false)},
    {'rule': 'valid_pass_accuracy', 'action': 'warn', 'ok': coalesce(pass_accuracy_percent IS NULL OR (pass_accuracy_percent >= 0 AND pass_accuracy_percent <= 100), false)},
    {'rule': 'valid_minutes_if_appeared', 'action': 'warn', 'ok': coalesce(appearances = 0 OR minutes_played > 0, false)}
  ]) AS r FROM candidates)
SELECT player_id, team_id, season, r.rule AS rule, r.action AS action, minutes_played, appearances, shots_total,
  shots_on_target, dribble_attempts, dribbles_successful, duels_total, duels_won, pass_accuracy_percent
FROM checks WHERE NOT r.ok"""
)
