"""Runs against a search through all periods, on texts that repeat at random."""

import hashlib
import random

from touchline.llm import repetitions


def brute_runs(words):
    """Longest stretches in which words ``q`` apart agree; a shorter period on the same stretch wins."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and j > i:
                inside = any(s <= i and i + (j - i + q) <= s + m and q % p == 0 for s, m, p in found)
                if not inside:
                    found[i, j - i + q, q] = True
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = []
    while len(words) < rng.randint(0, 120):
        unit = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
        words += (unit * rng.randint(1, 7))[: rng.randint(1, 40)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(3000):
        words = random_words(rng)
        assert repetitions.runs(words) == brute_runs(words), words


def test_long_texts():
    rng = random.Random(6)
    unit = [str(rng.randint(0, 500)) for _ in range(3000)]
    prose = [f"w{i}" for i in range(5000)]
    assert repetitions.runs(prose + unit * 5 + prose) == [(5000, 15_000, 3000)]
    assert repetitions.runs(["a"] * 50_000) == [(0, 50_000, 1)]


def test_documents(spark):
    # Made up: null, empty and short texts, repeated rows, a run between odd white space.
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a a a a a"), (5, "x a\xa0b\n\n" + "a\xa0b " * 5 + "y"), (5, "a b " * 4), (5, "a b " * 4), (None, "b")]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in rows], "doc_id long, text string, start int, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repetitions.repeated_runs(docs).collect()]
    want = [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a a a a a"), (5, [(1, 6, 1)], "x a\xa0b y")]
    want += [(5, [(0, 8, 2)], "a b")] * 2 + [(None, [], "b")]
    assert sorted(got, key=str) == sorted(want, key=str)
    digests = {r.doc_id: r for r in repetitions.run_digests(docs.filter("start = 0 AND doc_id <> 5 OR text LIKE 'x%'")).collect()}
    r, none = digests[5], digests[2]
    assert tuple(r)[1:6] == (1, 1, 6, 1, 6000)
    assert r.runs_sha256 == hashlib.sha256(b"1,6,1\n").hexdigest()
    assert r.collapsed_sha256 == hashlib.sha256("x a\xa0b y".encode()).hexdigest()
    assert tuple(none)[1:6] == (0, None, None, None, None) and none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert repetitions.repeated_runs(docs.limit(0)).count() == 0
