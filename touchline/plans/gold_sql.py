"""Independent SQL (DuckDB dialect) for the cohort reports, used by the tests as an independent
check. Half-up rounding is spelled through the decimal text of the value, as Spark rounds."""

from touchline.config import POSITION_WEIGHTS, SCORE_INPUTS
from touchline.plans.silver_sql import CANDIDATES_SQL


def _round(expr: str, places: int) -> str:
    return f"CAST(CAST(round(CAST(CAST(CAST({expr} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS VARCHAR) AS DOUBLE)"


def _score_case() -> str:
    arms = []
    for pos, ws in POSITION_WEIGHTS.items():
        terms = [f"coalesce(CAST({c} AS DOUBLE), 0) * CAST({w!r} AS DOUBLE)" for c, w in zip(SCORE_INPUTS, ws) if w]
        arms.append(f"WHEN position = '{pos}' THEN CAST({' + '.join(terms)} AS FLOAT)")
    return "CASE " + " ".join(arms) + " ELSE CAST(0 AS FLOAT) END"


def ranking_ctes(source: str, partition: tuple[str, ...] = (), min_minutes: int = 900) -> str:
    """CTEs ``q`` (qualified rows), ``bounds``, ``scored`` and ``ranked`` over CTE ``source``."""
    on = " AND ".join(f"q.{c} IS NOT DISTINCT FROM bounds.{c}" for c in partition) or "true"
    group = ", ".join(partition)
    part = f"PARTITION BY {group}" if partition else ""

    def norm(c: str) -> str:
        return (
            f"CAST((q.{c} - bounds.min_{c}) / (CASE WHEN bounds.max_{c} = bounds.min_{c} THEN 1 "
            f"ELSE bounds.max_{c} - bounds.min_{c} END) * 100 AS FLOAT)"
        )

    return f"""
q AS (SELECT * FROM {source} WHERE minutes_played >= {min_minutes}),
bounds AS (
  SELECT {group + ',' if group else ''} min(goals_total) AS min_goals_total, max(goals_total) AS max_goals_total,
    min(assists_total) AS min_assists_total, max(assists_total) AS max_assists_total,
    min(saves) AS min_saves, max(saves) AS max_saves
  FROM q {'GROUP BY ' + group if group else ''}),
normed AS (
  SELECT q.*, {norm('goals_total')} AS norm_goals, {norm('assists_total')} AS norm_assists,
    CASE WHEN q.position = 'goalkeeper' THEN {norm('saves')} ELSE CAST(0 AS FLOAT) END AS norm_saves
  FROM q JOIN bounds ON {on}),
scored AS (SELECT *, {_score_case()} AS composite_score FROM normed),
ranked AS (
  SELECT *, CAST(rank() OVER ({part} ORDER BY composite_score DESC NULLS LAST, rating DESC NULLS LAST,
    minutes_played DESC NULLS LAST) AS INTEGER) AS performance_rank
  FROM scored)"""


COHORT_SQL = "WITH " + CANDIDATES_SQL + ",\ncohort AS (SELECT * FROM silver WHERE nationality = 'colombia')"

PLAYER_PERFORMANCE_SQL = COHORT_SQL + "\nSELECT * FROM cohort"

PLAYER_RANKING_SQL = (
    COHORT_SQL
    + ","
    + ranking_ctes("cohort")
    + f"""
SELECT performance_rank, player_name, team_name, position, appearances, minutes_played, goals_total, assists_total,
  goals_total + assists_total AS goal_contributions,
  {_round('composite_score', 2)} AS composite_score, {_round('rating', 2)} AS rating,
  {_round('norm_goals', 1)} AS normalized_goals, {_round('norm_assists', 1)} AS normalized_assists,
  {_round('duel_win_rate', 1)} AS duel_win_rate, pass_accuracy_percent,
  {_round('shot_accuracy_percent', 1)} AS shot_accuracy_percent, {_round('dribble_success_rate', 1)} AS dribble_success_rate
FROM ranked"""
)

TEAM_MEASURES_SQL = f"""count(player_id) AS total_players, CAST(sum(goals_total) AS BIGINT) AS total_goals,
  CAST(sum(assists_total) AS BIGINT) AS total_assists, CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
  {_round('avg(rating)', 2)} AS avg_rating, {_round('avg(pass_accuracy_percent)', 2)} AS avg_pass_accuracy"""

POSITION_MEASURES_SQL = f"""count(player_id) AS total_players, CAST(sum(goals_total) AS BIGINT) AS total_goals,
  CAST(sum(assists_total) AS BIGINT) AS total_assists, {_round('avg(minutes_played)', 0)} AS avg_minutes_played,
  {_round('avg(rating)', 2)} AS avg_rating, {_round('avg(duel_win_rate)', 2)} AS avg_duel_win_rate,
  {_round('avg(shot_accuracy_percent)', 2)} AS avg_shot_accuracy"""

SUMMARY_MEASURES_SQL = f"""count(player_id) AS total_players, CAST(sum(goals_total) AS BIGINT) AS total_goals,
  CAST(sum(assists_total) AS BIGINT) AS total_assists, CAST(sum(minutes_played) AS BIGINT) AS total_minutes_played,
  {_round('avg(rating)', 2)} AS avg_player_rating, {_round('avg(pass_accuracy_percent)', 2)} AS avg_pass_accuracy,
  {_round('avg(duel_win_rate)', 2)} AS avg_duel_win_rate, CAST(sum(yellow_cards) AS BIGINT) AS total_yellow_cards,
  CAST(sum(red_cards) AS BIGINT) AS total_red_cards"""

TEAM_NATIONALITY_CONTRIBUTION_SQL = (
    COHORT_SQL + f"\nSELECT team_name, season, {TEAM_MEASURES_SQL} FROM cohort GROUP BY team_name, season"
)

POSITION_PERFORMANCE_BREAKDOWN_SQL = (
    COHORT_SQL
    + f"\nSELECT position, season, {POSITION_MEASURES_SQL} FROM cohort WHERE minutes_played >= 900 GROUP BY position, season"
)

LEAGUE_NATIONALITY_SUMMARY_SQL = COHORT_SQL + f"\nSELECT {SUMMARY_MEASURES_SQL} FROM cohort"

COHORT_GUARD_SQL = (
    "WITH "
    + CANDIDATES_SQL
    + """
SELECT nationality, count(*) AS rows, count(*) FILTER (WHERE minutes_played >= 900) AS qualified_rows,
  count(*) FILTER (WHERE minutes_played >= 900) = 0 AS would_abort
FROM silver GROUP BY nationality"""
)

# Every nationality at once ------------------------------------------------------------------

NATIONALITY_RANKINGS_SQL = (
    "WITH "
    + CANDIDATES_SQL
    + ",\nnat AS (SELECT * FROM silver WHERE nationality IS NOT NULL),"
    + ranking_ctes("nat", ("nationality",))
    + f"""
SELECT nationality, player_id, team_id, season, performance_rank, {_round('composite_score', 2)} AS composite_score,
  {_round('norm_goals', 1)} AS normalized_goals, {_round('norm_assists', 1)} AS normalized_assists
FROM ranked"""
)

TEAM_CONTRIBUTION_ALL_NATIONALITIES_SQL = (
    "WITH "
    + CANDIDATES_SQL
    + f"\nSELECT nationality, team_name, season, {TEAM_MEASURES_SQL} FROM silver GROUP BY nationality, team_name, season"
)

POSITION_BREAKDOWN_ALL_NATIONALITIES_SQL = (
    "WITH "
    + CANDIDATES_SQL
    + f"\nSELECT nationality, position, season, {POSITION_MEASURES_SQL} FROM silver WHERE minutes_played >= 900"
    " GROUP BY nationality, position, season"
)

NATIONALITY_SUMMARIES_SQL = (
    "WITH " + CANDIDATES_SQL + f"\nSELECT nationality, {SUMMARY_MEASURES_SQL} FROM silver GROUP BY nationality"
)
