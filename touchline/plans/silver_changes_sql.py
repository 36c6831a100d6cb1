"""Independent SQL (DuckDB dialect) for the checks on changes in Silver, used by the tests."""

from touchline.plans.silver import SILVER_COLUMNS, SILVER_KEY
from touchline.plans.silver_sql import CANDIDATES_SQL

RESCUED_VALUE_IMPACT_SQL = """
WITH rows AS (
  SELECT player.id AS player_id, s.team.id AS team_id, s.league.id AS league_id, CAST(s.league.season AS INTEGER) AS season,
    _source_file, _run_ts, _rescued_data, CAST(coalesce(s.games.minutes, 0) AS INTEGER) AS m,
    row_number() OVER (PARTITION BY player.id, s.team.id, s.league.id, s.league.season, _rescued_data IS NULL
                       ORDER BY _run_ts DESC, _ingested_at DESC, _source_file DESC, s.games.minutes DESC NULLS LAST) AS good_rn,
    row_number() OVER (PARTITION BY player.id, s.team.id, s.league.id, s.league.season
                       ORDER BY _run_ts DESC, _ingested_at DESC, _source_file DESC, s.games.minutes DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM (SELECT *, unnest(statistics) AS s FROM bronze_players)
  WHERE s IS NOT NULL AND s.league.id IS NOT NULL AND player.id IS NOT NULL)
SELECT a.player_id, a.team_id, a.league_id, a.season, a._source_file AS source_file, a._run_ts AS run_ts,
  a._rescued_data AS rescued_data, a.m AS minutes_played, a.m <= 0 AS vanishes, b.m AS last_good_minutes
FROM rows a LEFT JOIN rows b ON b._rescued_data IS NULL AND b.good_rn = 1 AND a.player_id = b.player_id AND a.league_id = b.league_id
  AND a.team_id IS NOT DISTINCT FROM b.team_id AND a.season IS NOT DISTINCT FROM b.season
WHERE a.rn = 1 AND a._rescued_data IS NOT NULL"""

_VALUES = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
_CHANGED = "list_filter([" + ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _VALUES) + "], lambda x: x IS NOT NULL)"

REFRESH_DIFF_SQL = (
    "WITH b AS (WITH bronze_players AS (SELECT * FROM bronze_players WHERE _run_ts < TIMESTAMP '2024-11-01'), "
    + CANDIDATES_SQL + " SELECT *, true AS there FROM silver),\na AS (WITH " + CANDIDATES_SQL + " SELECT *, true AS there FROM silver),\n"
    + "pairs AS (SELECT coalesce(a.player_id, b.player_id) AS player_id, coalesce(a.team_id, b.team_id) AS team_id,\n"
    + "  coalesce(a.season, b.season) AS season, a.there AS now, b.there AS old, " + _CHANGED + " AS cols\n"
    + "  FROM a FULL JOIN b ON a.player_id = b.player_id AND coalesce(a.team_id, -1) = coalesce(b.team_id, -1)"
    + " AND coalesce(a.season, -1) = coalesce(b.season, -1))\n"
    + """SELECT player_id, team_id, season, CASE WHEN old IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN old AND now THEN cols ELSE [] END AS changed_columns
FROM pairs WHERE old IS NULL OR now IS NULL OR len(cols) > 0"""
)
