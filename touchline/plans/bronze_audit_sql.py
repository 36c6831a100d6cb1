"""Independent SQL (DuckDB dialect) for the exact Bronze audits, used by the tests."""

from touchline.plans.silver_sql import CANDIDATES_SQL

NATIONALITY_SPELLINGS_SQL = """
SELECT player.nationality AS raw_value, trim(lower(player.nationality), ' ') AS clean_value, count(*) AS rows,
  count(DISTINCT player.id) AS players
FROM bronze_players GROUP BY player.nationality"""

BODY_MEASUREMENT_FORMATS_SQL = """
WITH t AS (
  SELECT 'height' AS field, player.height AS text FROM bronze_players WHERE player IS NOT NULL
  UNION ALL SELECT 'weight', player.weight FROM bronze_players WHERE player IS NOT NULL)
SELECT field, regexp_replace(text, '[0-9]+', 'N', 'g') AS pattern, count(*) AS rows,
  count(*) FILTER (WHERE TRY_CAST(regexp_extract(text, '([0-9]+)', 1) AS INTEGER) IS NOT NULL) AS parsed
FROM t GROUP BY ALL"""

_SNAPSHOTS = """
e AS (SELECT player.id AS player_id, s.team.id AS team_id, s.league.id AS league_id,
        TRY_CAST(s.league.season AS INTEGER) AS season, _run_ts AS run_ts,
        coalesce(s.games.minutes, 0) AS minutes, coalesce(s.goals.total, 0) AS goals,
        coalesce(s.games.appearences, 0) AS appearances
      FROM (SELECT player, unnest(statistics) AS s, _run_ts FROM bronze_players) WHERE s IS NOT NULL),
snap AS (SELECT player_id, team_id, league_id, season, run_ts, CAST(max(minutes) AS BIGINT) AS minutes,
  CAST(max(goals) AS BIGINT) AS goals, CAST(max(appearances) AS BIGINT) AS appearances
  FROM e WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND league_id IS NOT NULL AND season IS NOT NULL
  GROUP BY ALL),
d AS (SELECT *,
  minutes - lag(minutes) OVER w AS minutes_delta, goals - lag(goals) OVER w AS goals_delta,
  appearances - lag(appearances) OVER w AS appearances_delta, lag(run_ts) OVER w AS prev_run_ts,
  lead(run_ts) OVER w AS next_run_ts
  FROM snap WINDOW w AS (PARTITION BY player_id, team_id, league_id, season ORDER BY run_ts))"""

SNAPSHOT_DELTAS_SQL = "WITH " + _SNAPSHOTS + """
SELECT player_id, team_id, league_id, season, run_ts, minutes, goals, appearances, minutes_delta, goals_delta,
  appearances_delta FROM d"""

STALE_SNAPSHOTS_SQL = "WITH " + _SNAPSHOTS + """
SELECT player_id, team_id, league_id, season, run_ts, prev_run_ts, minutes_delta, goals_delta, appearances_delta,
  next_run_ts IS NULL AS is_latest
FROM d WHERE minutes_delta < 0 OR goals_delta < 0 OR appearances_delta < 0"""

BRONZE_EXACT_DUPLICATES_SQL = """
SELECT player.id AS player_id, _source_file, _run_ts, count(*) AS copies FROM bronze_players
GROUP BY player, statistics, _rescued_data, _source_file, _run_ts, _ingested_at HAVING count(*) >= 2"""

LEAGUE_SEASON_COVERAGE_SQL = """
WITH e AS (SELECT s.league.id AS league_id, TRY_CAST(s.league.season AS INTEGER) AS season, s.team.id AS team_id,
             player.id AS player_id, _run_ts
           FROM (SELECT player, unnest(statistics) AS s, _run_ts FROM bronze_players) WHERE s IS NOT NULL),
g AS (SELECT league_id, season, count(DISTINCT team_id) AS clubs, count(DISTINCT player_id) AS players,
        count(DISTINCT _run_ts) AS polls, min(_run_ts) AS first_poll, max(_run_ts) AS last_poll, count(*) AS elements
      FROM e WHERE league_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL)
SELECT g.league_id, g.season, l.league_name, clubs, players, polls, first_poll, last_poll, elements
FROM g LEFT JOIN leagues l ON g.league_id = l.league_id"""

CLUB_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT s.team.id AS team_id, trim(lower(s.team.name), ' ') AS name
           FROM (SELECT unnest(statistics) AS s FROM bronze_players) WHERE s IS NOT NULL),
f AS (SELECT p.*, c.club_id IS NOT NULL AS known FROM p LEFT JOIN (SELECT DISTINCT club_id FROM clubs) c
      ON p.team_id = c.club_id WHERE p.team_id IS NOT NULL AND p.name IS NOT NULL)
SELECT 'name_shared' AS kind, name AS value, count(*) AS count,
  list_transform(list_sort(list(team_id)), lambda x: CAST(x AS VARCHAR)) AS members, bool_and(known) AS in_register
FROM f GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'id_renamed', CAST(team_id AS VARCHAR), count(*), list_sort(list(name)), bool_and(known)
FROM f GROUP BY team_id HAVING count(*) >= 2"""

PLAYER_ATTRIBUTE_HISTORY_SQL = """
WITH polls AS (
  SELECT player.id AS player_id, _run_ts, min(trim(player.name, ' ')) AS player_name,
    min(trim(lower(player.nationality), ' ')) AS nationality,
    min(TRY_CAST(regexp_extract(player.height, '([0-9]+)', 1) AS INTEGER)) AS height_cm,
    min(TRY_CAST(regexp_extract(player.weight, '([0-9]+)', 1) AS INTEGER)) AS weight_kg
  FROM bronze_players WHERE player.id IS NOT NULL GROUP BY ALL),
m AS (SELECT *, lag({'a': player_name, 'b': nationality, 'c': height_cm, 'd': weight_kg}) OVER
        (PARTITION BY player_id ORDER BY _run_ts) AS prev FROM polls),
s AS (SELECT * FROM m WHERE prev IS NULL OR prev IS DISTINCT FROM {'a': player_name, 'b': nationality, 'c': height_cm, 'd': weight_kg})
SELECT player_id, _run_ts AS valid_from, lead(_run_ts) OVER (PARTITION BY player_id ORDER BY _run_ts) AS valid_to,
  player_name, nationality, height_cm, weight_kg,
  lead(_run_ts) OVER (PARTITION BY player_id ORDER BY _run_ts) IS NULL AS is_current
FROM s"""

# Exact counts behind the approximate queries.
EXACT_DISTINCT_PLAYERS_BY_NATIONALITY_SQL = """
SELECT trim(lower(player.nationality), ' ') AS nationality, count(DISTINCT player.id) AS players, count(*) AS rows
FROM bronze_players WHERE player.id IS NOT NULL GROUP BY 1"""

SILVER_KEYS_SQL = "WITH " + CANDIDATES_SQL + "\nSELECT count(*) AS n FROM silver"
