"""Hard negatives against scoring every pair, with odd rows and bounds that must leave most rows out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives as mining


def brute_force(rows, is_anchor, k=5):
    one = {}
    for i, label, v in sorted((r for r in rows if None not in r), reverse=True):
        one[i] = (label, v)
    score = lambda a, b: sum(x * y for x, y in zip(one[a][1], one[b][1]))
    out = []
    for a in filter(is_anchor, one):
        ranked = sorted((-score(a, i), i) for i in one if i != a)
        for s, p in [x for x in ranked if one[x[1]][0] == one[a][0]][:k]:
            fits = [x for x in ranked if one[x[1]][0] != one[a][0] and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 60, (4, 20))
    many = [(i, int(rng.integers(0, 4))) for i in range(400)]
    found = [(i, c, (centres[c] * 0.5 + centres[0] + rng.normal(0, 30, 20)).astype(int).tolist()) for i, c in many]
    # Made up: ties, repeated ids and rows, nulls, a short and an empty vector, zeros, an anchor alone with its label.
    found += [(500 + i, i % 2, [7] * 20) for i in range(12)] + [found[0], (3, 9, [1] * 20), (None, 1, [1]), (600, None, [1]), (610, 1, None)]
    return found + [(700, 1, [50, 60]), (710, 1, []), (720, 2, [0] * 20), (730, 77, [5] * 20), (740, 1, [-9] * 20)]


@pytest.mark.parametrize("block", [8192, 50])
def test_matches_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(mining, "ROW_BLOCK", block)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", max(2, block // 25))
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, vector array<long>, rank string")
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert want and sorted(tuple(r) for r in got) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mining.hard_negatives(mining.whole_components(empty, 256), F.col("vec_id") >= 0).count() == 0


def test_components_are_rounded_down(spark):
    odd = [(1, [0.5, -0.3]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("-inf")]), (6, [])]
    table = spark.createDataFrame([(i, 0, e) for i, e in odd], "vec_id long, label int, embedding array<double>")
    assert {r.vec_id: r.vector for r in mining.whole_components(table, 10).collect()} == {1: [5, -3], 6: []}


def test_bounds_hold_and_leave_rows_out():
    rng = np.random.default_rng(1)
    smooth = np.repeat(rng.normal(0, 100, (500, 8)), 4, axis=1) + rng.normal(0, 3, (500, 32))
    s = mining.Summaries(smooth.astype(np.int64))
    every = np.arange(500)
    exact = s.vectors @ s.vectors[0]
    left = []
    for level in range(len(mining.SEGMENTS)):
        low, high = mining.bounds(s, 0, s, every, level)
        assert (low <= exact).all() and (exact <= high).all()
        left.append(int((high >= np.partition(low, -5)[-5]).sum()))
    assert left[0] >= left[1] >= left[2] >= 5 and left[1] < 50
