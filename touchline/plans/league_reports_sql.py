"""Independent SQL (DuckDB dialect) for the per-competition reports, used by the tests."""

from touchline.plans.gold_sql import ranking_ctes, _round
from touchline.plans.silver_sql import ALL_LEAGUES_SQL, CANDIDATES_SQL

_W = "WITH " + ALL_LEAGUES_SQL

DISCIPLINE_REPORT_SQL = _W + """
SELECT league_id, season, team_id, CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards,
  CAST(sum(red_cards) AS BIGINT) AS red_cards, CAST(sum(fouls_committed) AS BIGINT) AS fouls_committed,
  CAST(sum(minutes_played) AS BIGINT) AS minutes,
  CASE WHEN sum(minutes_played) <> 0 THEN CAST(sum(yellow_cards) + sum(red_cards) AS DOUBLE) * 90.0 / sum(minutes_played) END AS cards_per90
FROM silver_all GROUP BY league_id, season, team_id"""

PLAYER_SEASON_TOTALS_SQL = _W + """
SELECT player_id, league_id, season, count(DISTINCT team_id) AS clubs,
  CAST(sum(appearances) AS BIGINT) AS appearances, CAST(sum(minutes_played) AS BIGINT) AS minutes_played,
  CAST(sum(goals_total) AS BIGINT) AS goals_total, CAST(sum(assists_total) AS BIGINT) AS assists_total,
  CAST(sum(shots_total) AS BIGINT) AS shots_total, CAST(sum(shots_on_target) AS BIGINT) AS shots_on_target,
  CAST(sum(duels_total) AS BIGINT) AS duels_total, CAST(sum(duels_won) AS BIGINT) AS duels_won,
  CASE WHEN sum(shots_total) <> 0 THEN CAST(sum(shots_on_target) AS DOUBLE) / sum(shots_total) * 100 END AS shot_accuracy_percent,
  CASE WHEN sum(duels_total) <> 0 THEN CAST(sum(duels_won) AS DOUBLE) / sum(duels_total) * 100 END AS duel_win_rate,
  sum(minutes_played) >= 900 AS qualified
FROM silver_all GROUP BY player_id, league_id, season"""

TRANSFER_MOVES_SQL = _W + """
SELECT player_id, season, count(DISTINCT team_id) AS clubs, list_sort(list(DISTINCT team_id)) AS team_ids,
  CAST(sum(minutes_played) AS BIGINT) AS minutes_played
FROM silver_all GROUP BY player_id, season HAVING count(DISTINCT team_id) >= 2"""

CLUB_NATIONALITY_MIX_SQL = _W + """,
people AS (SELECT DISTINCT team_id, season, player_id, nationality FROM silver_all),
tot AS (SELECT team_id, season, count(DISTINCT player_id) AS players FROM people GROUP BY ALL),
nat AS (SELECT team_id, season, nationality, count(DISTINCT player_id) AS n FROM people
        WHERE nationality IS NOT NULL GROUP BY ALL),
top AS (SELECT team_id, season, count(*) AS nationalities,
        arg_min(nationality, (-n, nationality)) AS top_nationality, max(n) AS top_n FROM nat GROUP BY ALL)
SELECT tot.team_id, tot.season, tot.players, CAST(coalesce(top.nationalities, 0) AS BIGINT) AS nationalities,
  top.top_nationality, CAST(top.top_n AS DOUBLE) / tot.players * 100 AS top_share
FROM tot LEFT JOIN top ON tot.team_id IS NOT DISTINCT FROM top.team_id AND tot.season IS NOT DISTINCT FROM top.season"""

AGE_PROFILE_BY_LEAGUE_SQL = _W + """,
banded AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 20 THEN 'u21' WHEN age <= 24 THEN '21-24'
  WHEN age <= 29 THEN '25-29' ELSE '30+' END AS age_band FROM silver_all),
g AS (SELECT league_id, season, age_band, count(*) AS rows, count(DISTINCT player_id) AS players,
  CAST(sum(minutes_played) AS BIGINT) AS minutes FROM banded GROUP BY ALL)
SELECT *, CASE WHEN sum(minutes) OVER (PARTITION BY league_id, season) <> 0
  THEN CAST(minutes AS DOUBLE) / sum(minutes) OVER (PARTITION BY league_id, season) * 100 END AS minutes_share FROM g"""

NATIONALITY_LEAGUE_PRESENCE_SQL = _W + """,
g AS (SELECT league_id, season, nationality, count(DISTINCT player_id) AS players,
  CAST(sum(minutes_played) AS BIGINT) AS minutes, CAST(sum(goals_total) AS BIGINT) AS goals FROM silver_all GROUP BY ALL)
SELECT *, CASE WHEN sum(minutes) OVER (PARTITION BY league_id, season) <> 0
  THEN CAST(minutes AS DOUBLE) / sum(minutes) OVER (PARTITION BY league_id, season) * 100 END AS minutes_share FROM g"""

CLUB_SQUAD_PROFILE_SQL = _W + """,
names AS (SELECT team_id, league_id, season, arg_min(team_name, (-n, team_name)) AS team_name FROM (
  SELECT team_id, league_id, season, team_name, count(*) AS n FROM silver_all WHERE team_name IS NOT NULL GROUP BY ALL)
  GROUP BY ALL),
g AS (SELECT team_id, league_id, season, count(DISTINCT player_id) AS players, avg(age) AS avg_age,
  avg(height_cm) AS avg_height_cm, count(DISTINCT nationality) AS nationalities,
  CAST(sum(minutes_played) AS BIGINT) AS total_minutes, CAST(sum(goals_total) AS BIGINT) AS total_goals
  FROM silver_all GROUP BY ALL)
SELECT g.team_id, g.league_id, g.season, names.team_name, players, avg_age, avg_height_cm, nationalities,
  total_minutes, total_goals
FROM g LEFT JOIN names USING (team_id, league_id, season)"""

TOP_SCORERS_SQL = _W + """
SELECT * FROM (
  SELECT league_id, season, CAST(rank() OVER (PARTITION BY league_id, season ORDER BY goals_total DESC) AS INTEGER) AS scorer_rank,
    player_id, team_id, player_name, goals_total, assists_total
  FROM silver_all WHERE goals_total > 0) WHERE scorer_rank <= 10"""

PER90_LEADERS_SQL = _W + """
SELECT * FROM (
  SELECT league_id, season,
    CAST(rank() OVER (PARTITION BY league_id, season ORDER BY (goals_total + assists_total) * 90.0 / minutes_played DESC) AS INTEGER) AS per90_rank,
    player_id, team_id, minutes_played, CAST(goals_total + assists_total AS DOUBLE) * 90.0 / minutes_played AS contributions_per90
  FROM silver_all WHERE minutes_played >= 900) WHERE per90_rank <= 20"""

GOALKEEPER_REPORT_SQL = "WITH " + CANDIDATES_SQL + """,
gk AS (SELECT *, CASE WHEN saves + goals_conceded <> 0 THEN CAST(saves AS DOUBLE) / (saves + goals_conceded) * 100 END AS save_percent,
  CAST(goals_conceded AS DOUBLE) * 90.0 / minutes_played AS conceded_per90
  FROM silver WHERE position = 'goalkeeper' AND minutes_played >= 900)
SELECT season, CAST(rank() OVER (PARTITION BY season ORDER BY save_percent DESC NULLS LAST) AS INTEGER) AS gk_rank,
  player_id, team_id, player_name, minutes_played, saves, goals_conceded, penalties_saved, save_percent, conceded_per90
FROM gk"""

LEAGUE_POSITION_RANKINGS_SQL = (
    _W
    + ","
    + ranking_ctes("silver_all", ("league_id", "season"))
    + f""",
reranked AS (SELECT *, CAST(rank() OVER (PARTITION BY league_id, season, position ORDER BY composite_score DESC NULLS LAST,
  rating DESC NULLS LAST, minutes_played DESC NULLS LAST) AS INTEGER) AS position_rank FROM scored)
SELECT league_id, season, position, player_id, team_id, position_rank, {_round('composite_score', 2)} AS composite_score
FROM reranked"""
)
