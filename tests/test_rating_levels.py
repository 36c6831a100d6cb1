"""Competition levels against a direct least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans.rating_levels import rated_rows, rating_levels
from touchline.sources.tables import read_table


def _expected(rows):
    """Levels from the full system with one unknown per player and competition, group by group."""
    group = {league: league for _, league, _, _ in rows}
    played = {}
    for p, league, _, _ in rows:
        played.setdefault(p, set()).add(league)
    for leagues in played.values():
        together = {group[x] for x in leagues}
        group = {k: min(together) if g in together else g for k, g in group.items()}
    players, leagues = sorted(played), sorted(group)
    a, w, y = np.zeros((len(rows), len(players) + len(leagues))), np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    for i, (p, league, _, _) in enumerate(rows):
        a[i, players.index(p)] = a[i, len(players) + leagues.index(league)] = 1
    levels = np.linalg.lstsq(a * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0][len(players):]
    of = np.array([leagues.index(r[1]) for r in rows])
    out = {}
    for i, league in enumerate(leagues):
        mine, near = of == i, np.array([group[r[1]] == group[league] for r in rows])
        shift = np.average((y - levels[of])[near], weights=w[near])
        out[league] = (group[league], len({r[0] for r in rows if r[1] == league}), np.average(y[mine], weights=w[mine]), levels[i] + shift)
    return out


def _check(bronze):
    want = _expected([tuple(r) for r in rated_rows(bronze).collect()])
    got = {r.league_id: tuple(r)[1:] for r in rating_levels(bronze).collect()}
    assert got.keys() == want.keys()
    for league, row in want.items():
        assert got[league] == pytest.approx(row, rel=1e-6), league


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_levels_match_the_full_system(spark, request, folder):
    _check(read_table(spark, request.getfixturevalue(folder), "bronze_players"))


def _bronze(spark, like, rows):
    """Made-up records: player, then (league, minutes, rating) of each statistics element."""
    schema = like.select("player", "statistics").schema
    made = [(f'{{"player":{{"id":{p}}},"statistics":[' + ",".join(
        f'{{"team":{{"id":1}},"league":{{"id":{g},"season":2024}},"games":{{"minutes":{m},"rating":"{r}"}}}}' for g, m, r in parts) + "]}",) for p, parts in rows]
    typed = spark.createDataFrame(made, "j string").select(F.from_json("j", schema).alias("r")).select("r.*")
    return typed.selectExpr("*", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS _run_ts", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS _ingested_at", "'f' AS _source_file")


def test_strict_competition_is_raised_and_a_lone_one_kept(spark, sf001):
    like = read_table(spark, sf001, "bronze_players")
    rows = [(1, [(10, 900, 7.5), (20, 900, 6.5)]), (2, [(10, 100, 7.0)]), (3, [(20, 50, 8.0), (20, 400, 6.0), (20, 400, 6.4)])]
    rows += [(4, [(30, 90, 6.6), (40, 0, 9.0)])]
    bronze = _bronze(spark, like, rows)
    _check(bronze)
    got = {r.league_id: r for r in rating_levels(bronze).collect()}
    assert sorted(got) == [10, 20, 30] and got[30].adjusted_rating == pytest.approx(6.6)
    assert got[10].adjusted_rating - got[20].adjusted_rating == pytest.approx(1.0)
    assert got[20].players == 2 and got[20].avg_rating == pytest.approx((900 * 6.5 + 400 * 6.4) / 1300)


def test_no_rows_give_no_levels(spark, sf001):
    assert rating_levels(read_table(spark, sf001, "bronze_players").limit(0)).count() == 0
