"""Graph and learning jobs checked against brute-force numpy / plain-Python versions."""

import math
from collections import defaultdict

import numpy as np
import pytest

from touchline.plans import network
from touchline.plans.silver_sql import SILVER_ALL_LEAGUES_SQL, BRONZE_TO_SILVER_SQL

from .oracle import duck


def _silver_all(d):
    return duck(d, SILVER_ALL_LEAGUES_SQL)


def _groups(df):
    g = defaultdict(set)
    for r in df[["team_id", "player_id", "season"]].itertuples(index=False):
        g[(r.player_id, r.season)].add(int(r.team_id))
    return g


def test_components_match_union_find(spark, sf01):
    s = _silver_all(sf01)
    parent = {int(t): int(t) for t in s.team_id.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for clubs in _groups(s).values():
        clubs = sorted(clubs)
        for c in clubs[1:]:
            a, b = find(clubs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {t: find(t) for t in parent}
    members = defaultdict(list)
    for t, c in comp.items():
        members[c].append(t)
    want = {t: (min(members[c]), len(members[c])) for t, c in comp.items()}
    got = {r["team_id"]: (r["component_id"], r["component_size"]) for r in network.club_transfer_components(spark, sf01).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark, sf01):
    s = _silver_all(sf01)
    w = defaultdict(float)
    for clubs in _groups(s).values():
        for a in clubs:
            for b in clubs:
                if a != b:
                    w[(a, b)] += 1
    nodes = sorted({a for a, _ in w})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), v in w.items():
        m[idx[a], idx[b]] = v
    out = m / m.sum(axis=1, keepdims=True)
    pr = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        pr = 0.15 / len(nodes) + 0.85 * pr @ out
    got = {r["team_id"]: (r["pagerank"], r["degree"]) for r in network.club_transfer_pagerank(spark, sf01).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n][0] - pr[idx[n]]) <= 1e-3 * pr[idx[n]]
        assert got[n][1] == int((m[idx[n]] > 0).sum())
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, rel_tol=1e-6)
