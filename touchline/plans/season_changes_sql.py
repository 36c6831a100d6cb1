"""Independent SQL (DuckDB dialect) for the season-to-season reports, used by the tests."""

from touchline.plans.silver_sql import ALL_LEAGUES_SQL

CLUB_SQUAD_TURNOVER_SQL = "WITH " + ALL_LEAGUES_SQL + """,
squad AS (SELECT team_id, season, player_id, sum(minutes_played) AS m FROM silver_all
          WHERE minutes_played > 0 AND team_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL),
sizes AS (SELECT team_id, season, count(*) AS n, sum(m) AS m FROM squad GROUP BY ALL),
stayed AS (SELECT a.team_id, a.season, count(*) AS n, sum(b.m) AS m
           FROM squad a JOIN squad b ON a.team_id = b.team_id AND a.player_id = b.player_id AND b.season = a.season - 1 GROUP BY ALL)
SELECT a.team_id, a.season, a.n AS players, coalesce(s.n, 0) AS kept, a.n - coalesce(s.n, 0) AS arrived,
  b.n - coalesce(s.n, 0) AS left_club, 100.0 * CAST(coalesce(s.m, 0) AS DOUBLE) / b.m AS minutes_kept_percent
FROM sizes a JOIN sizes b ON a.team_id = b.team_id AND b.season = a.season - 1
LEFT JOIN stayed s ON s.team_id = a.team_id AND s.season = a.season"""

PLAYER_SEASON_PROGRESS_SQL = "WITH " + ALL_LEAGUES_SQL + """,
totals AS (
  SELECT player_id, season, CAST(sum(minutes_played) AS BIGINT) AS m,
    CAST(sum(goals_total + assists_total) AS DOUBLE) * 90 / sum(minutes_played) AS c,
    sum(CAST(rating AS DOUBLE) * minutes_played) / sum(minutes_played) FILTER (WHERE rating IS NOT NULL) AS r
  FROM silver_all WHERE minutes_played > 0 AND season IS NOT NULL GROUP BY player_id, season HAVING sum(minutes_played) >= 900)
SELECT a.player_id, a.season, a.m AS minutes_played, b.m AS previous_minutes, a.c AS contributions_per90,
  b.c AS previous_per90, a.c - b.c AS per90_change, a.r AS rating, b.r AS previous_rating, a.r - b.r AS rating_change
FROM totals a JOIN totals b ON a.player_id = b.player_id AND b.season = a.season - 1"""
