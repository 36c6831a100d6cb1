"""Independent SQL (DuckDB dialect) for the landing-zone reports that need no JSON checks."""

LATE_LANDING_FILES_SQL = """
WITH f AS (SELECT file_name, first(team_id) AS team_id, first(run_ts) AS run_ts, min(landed_at) AS landed_at,
  count(*) AS lines FROM landing_lines GROUP BY file_name)
SELECT file_name, team_id, run_ts, landed_at, epoch_us(landed_at - run_ts) / 3600000000.0 AS delay_hours, lines
FROM f WHERE landed_at - run_ts > INTERVAL 6 HOUR"""

RELANDED_FILES_SQL = """
WITH f AS (SELECT file_name, first(team_id) AS team_id, first(page) AS page, first(run_ts) AS run_ts,
  count(*) AS lines, string_agg(line, chr(1) ORDER BY line_no) AS body FROM landing_lines GROUP BY file_name),
firsts AS (SELECT team_id, page, body, arg_min(file_name, (run_ts, file_name)) AS first_file, min(run_ts) AS first_run
  FROM f GROUP BY ALL)
SELECT f.file_name, firsts.first_file AS copy_of, f.team_id, f.page, f.run_ts, firsts.first_run AS original_run_ts, f.lines
FROM f JOIN firsts USING (team_id, page, body) WHERE firsts.first_run < f.run_ts"""

APPROX_TOP_POLLED_CLUBS_SQL = """
WITH c AS (SELECT team_id, count(*) AS n FROM landing_lines GROUP BY team_id)
SELECT team_id, n AS lines_estimate, n / (SELECT sum(n) FROM c) AS share_estimate FROM c
WHERE n / (SELECT sum(n) FROM c) >= 0.01"""
