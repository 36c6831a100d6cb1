"""Bucketed stream state: what a batch rewrites, and replays."""

from pathlib import Path

from touchline.streaming.buckets import merge_into_buckets, read_buckets
from touchline.streaming.jobs import newest_rows

MERGE = newest_rows(["k"], ["t"])


def _merge(spark, state, rows, batch):
    merge_into_buckets(spark, state, spark.createDataFrame(rows, "k long, t int, v string"), batch, ["k"], MERGE, buckets=8)


def _state(spark, state):
    return {r.k: (r.t, r.v) for r in read_buckets(spark, state).collect()}


def test_a_small_batch_leaves_most_buckets_alone(spark, tmp_path):
    state = str(tmp_path)
    assert read_buckets(spark, state) is None
    _merge(spark, state, [], 0)
    assert _state(spark, state) == {}
    _merge(spark, state, [(k, 1, "first") for k in range(100)], 1)
    files = {p: p.stat().st_mtime_ns for p in Path(state, "data").rglob("*.parquet")}
    _merge(spark, state, [(5, 2, "newer"), (5, 0, "late"), (200, 1, "new")], 2)
    want = {**{k: (1, "first") for k in range(100)}, 5: (2, "newer"), 200: (1, "new")}
    assert _state(spark, state) == want
    assert {p: p.stat().st_mtime_ns for p in files} == files
    assert len(list(Path(state, "data", "batch=2").glob("_bucket=*"))) <= 2
    # A replay, also one with other rows in the batch, starts from the state before it.
    _merge(spark, state, [(6, 2, "replayed")], 2)
    assert _state(spark, state) == {**{k: (1, "first") for k in range(100)}, 6: (2, "replayed")}
