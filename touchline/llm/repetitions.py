"""Stretches of a text that repeat themselves, word for word, and texts without the repeats.

A run is a stretch of words that repeats with some smallest period and cannot be longer. Words are
appended one by one to a suffix automaton. The suffixes of the text so far lie on the path from its
state to the root of the automaton's link tree; a link-cut tree keeps every such path as segments of
states that last occurred at the same place. Appending a word gives its whole path the new place, and
each segment passed tells how long a suffix ended there before. If it is longer than the distance
between the two places, the text repeats itself up to here with that distance as its period, and
where the longest such suffix begins, the run begins.

Behind its first period, every word of a run has occurred at most one period before. Only stretches
that keep to this, which prose hardly ever does, are given to the automaton. No run is lost by that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tokens import text_batches

WORD = re.compile(r"[^ \t-\r]+")
LEAST_PERIODS, LEAST_WORDS = 4, 6
Run = tuple[int, int, int]  # start, length, period


def suffix_automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """``(length, link, state of every prefix)``: each state's longest word count and suffix link."""
    length, link, moves, ends = [0], [-1], [{}], []
    last = 0
    for code in codes:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        moves.append({})
        at, last = last, state
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 < length[target]:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                moves.append(moves[target].copy())
                link[target] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                target = copy
            link[state] = target
        ends.append(state)
    return length, link, ends


class LastPlaces:
    """A link-cut tree over the states of an automaton. A path segment is a splay tree, ordered from
    the root down, whose top node holds the place at which its states last occurred. State 0, the
    empty suffix, stands for no node."""

    def __init__(self, link: list[int]):
        self.up = [max(p, 0) for p in link]  # within a segment the splay parent, above it the tree's
        self.left, self.right, self.place = [0] * len(link), [0] * len(link), [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if z and left[z] == y:
            left[z] = x
        elif z and right[z] == y:
            right[z] = x
        else:
            self.place[x] = self.place[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[x], up[y] = z, x

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (y := up[x]) and (left[y] == x or right[y] == x):
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)

    def access(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """Give all states from ``state`` to the root the new ``place``; yield the lowest state and the
        former place of every segment passed."""
        below, x = 0, state
        while x:
            self._splay(x)
            former = self.place[x]
            if former >= 0:
                yield x, former
            deeper = self.right[x]
            if deeper:
                self.place[deeper] = former
            self.right[x] = below
            below, x = x, self.up[x]
        self.place[below] = place


def _runs_within(codes: list[int]) -> list[Run]:
    length, link, ends = suffix_automaton(codes)
    places, last = LastPlaces(link), {}
    for end, state in enumerate(ends):
        for lowest, former in places.access(state, end):
            period, repeated = end - former, length[lowest]
            if repeated >= (LEAST_PERIODS - 1) * period:
                last[end - period - repeated + 1, period] = end
    found = [(start, end - start + 1, period) for (start, period), end in last.items()]
    return [r for r in found if r[1] >= LEAST_WORDS]


def _repeating_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint ``(start, end)`` that hold all runs, found one octave of periods after the other."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    distance = np.full(n, n)
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    near, found, period = np.zeros(n + 2, bool), [], 1
    while LEAST_PERIODS * period <= n:
        near[1:-1] = distance < 2 * period
        edges = np.flatnonzero(near[1:] != near[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= (LEAST_PERIODS - 1) * period
        found += zip(np.maximum(starts[long] - 2 * period + 1, 0).tolist(), ends[long].tolist())
        period *= 2
    merged = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def runs(words: list[str]) -> list[Run]:
    """All runs of at least four periods and six words: ``(start, length, period)``, in order."""
    if len(words) < LEAST_WORDS:
        return []
    number = dict(zip(dict.fromkeys(words), count()))
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = []
    for a, b in _repeating_stretches(codes):
        found += [(a + start, length, period) for start, length, period in _runs_within(codes[a:b].tolist())]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], found: list[Run]) -> str:
    """The words that no run repeats: of every run its first period stays."""
    if not found:
        return " ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in found:
        keep[start + period : start + length] = False
    return " ".join(compress(words, keep.tolist()))


def _with_runs(docs: DataFrame, schema: str, columns: Callable[[list[list[Run]], list[str]], list]) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_batches(batch.column("text")):
                words = [WORD.findall(t) for t in texts]
                found = [runs(w) for w in words]
                made = columns(found, [collapsed(w, r) for w, r in zip(words, found)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *made], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``): its runs as an array of
    ``start, length, period`` and the text without their repeats, words joined by one space.

    A null text is an empty one and has no run. Repeated rows give repeated rows, an empty table gives
    none, and other columns are not read."""

    def columns(found, texts):
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        return [pa.array([[dict(zip(("start", "length", "period"), r)) for r in f] for f in found], kind), pa.array(texts, pa.string())]

    one = "struct<start:long,length:long,period:long>"
    return _with_runs(docs, f"doc_id long, runs array<{one}>, collapsed string", columns)


def run_digests(docs: DataFrame) -> DataFrame:
    """What :func:`repeated_runs` finds, per row: the number of runs, the longest one (ties: the first,
    then the one with the smaller period) with a thousand times its number of periods, and SHA-256
    digests of all runs (``start,length,period`` lines) and of the collapsed text."""

    def columns(found, texts):
        best = [min(f, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None)) for f in found]
        lines = ["".join([f"{s},{n},{p}\n" for s, n, p in f]) for f in found]
        numbers = [[len(f) for f in found], *zip(*best), [n and 1000 * n // p for _, n, p in best]]
        return [pa.array(c, pa.int64()) for c in numbers] + [
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in c], pa.string()) for c in (lines, texts)
        ]

    names = ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")
    return _with_runs(docs, ", ".join(f"{n} long" for n in names) + ", runs_sha256 string, collapsed_sha256 string", columns)
