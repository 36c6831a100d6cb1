import math

import pytest
from pyspark.sql import functions as F

from touchline.plans import bronze_audit, bronze_audit_sql, silver
from touchline.plans.silver_sql import SILVER_ALL_LEAGUES_SQL

from .oracle import assert_matches, duck

EXACT = [
    (bronze_audit.nationality_spellings, bronze_audit_sql.NATIONALITY_SPELLINGS_SQL),
    (bronze_audit.body_measurement_formats, bronze_audit_sql.BODY_MEASUREMENT_FORMATS_SQL),
    (bronze_audit.snapshot_deltas, bronze_audit_sql.SNAPSHOT_DELTAS_SQL),
    (bronze_audit.stale_snapshots, bronze_audit_sql.STALE_SNAPSHOTS_SQL),
    (bronze_audit.bronze_exact_duplicates, bronze_audit_sql.BRONZE_EXACT_DUPLICATES_SQL),
    (bronze_audit.league_season_coverage, bronze_audit_sql.LEAGUE_SEASON_COVERAGE_SQL),
    (bronze_audit.club_name_conflicts, bronze_audit_sql.CLUB_NAME_CONFLICTS_SQL),
    (bronze_audit.player_attribute_history, bronze_audit_sql.PLAYER_ATTRIBUTE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_audit_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches(job(spark, d), d, sql)


def test_approx_distinct_within_bound(spark, sf01):
    got = {r["nationality"]: r for r in bronze_audit.approx_distinct_players_by_nationality(spark, sf01).collect()}
    want = duck(sf01, bronze_audit_sql.EXACT_DISTINCT_PLAYERS_BY_NATIONALITY_SQL)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        key = None if rec.nationality is None or (isinstance(rec.nationality, float)) else rec.nationality
        g = got[key]
        assert g["rows"] == rec.rows
        exact = rec.players
        assert abs(g["players_estimate"] - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_quantiles_within_bound(spark, sf01):
    got = bronze_audit.approx_minutes_quantiles(spark, sf01).collect()
    rows = duck(sf01, "WITH " + SILVER_ALL_LEAGUES_SQL.split("WITH ", 1)[1].rsplit("SELECT * FROM silver_all", 1)[0]
                + " SELECT league_id, season, position, minutes_played FROM silver_all")
    groups = {}
    for rec in rows.itertuples(index=False):
        pos = rec.position if isinstance(rec.position, str) else None
        groups.setdefault((rec.league_id, rec.season, pos), []).append(rec.minutes_played)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["league_id"], r["season"], r["position"])])
        assert r["rows"] == len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            assert abs(share - q) <= 0.01 or v == values[max(0, math.ceil(q * len(values)) - 1)]


def test_audit_sample_is_reproducible_and_sized(spark, sf01):
    a = bronze_audit.audit_sample(spark, sf01)
    b = bronze_audit.audit_sample(spark, sf01)
    assert sorted(a.collect()) == sorted(b.collect())
    n = silver.bronze_to_silver(spark, sf01).count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.columns == silver.SILVER_COLUMNS
    # Sampled rows are unchanged Silver rows.
    assert a.subtract(silver.bronze_to_silver(spark, sf01)).count() == 0
