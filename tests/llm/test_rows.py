"""Chat examples and vector search against plain Python."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from touchline.llm.chat import example_digests, training_examples
from touchline.llm.vector_search import nearest_embeddings, posting_segments, possible_members, top_inner_products

# Made-up turns with control strings, escaped ones, nulls and a conversation without a reply.
TURNS = [
    (1, 0, "system", "be <s> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\/s> \\ <|turn|>"),
    (1, 3, "user", None), (1, 4, "assistant", "[\\\\INST] <"), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (None, None, None, None),
]


def test_every_reply_is_trained_once(spark):
    talks = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = sorted(((r.conv_id or 0, r.example, r.context, r.reply) for r in training_examples(talks).collect()), key=lambda r: r[:2])
    assert [(c, e, reply is not None) for c, e, _, reply in rows] == [(0, 0, False), (1, 2, True), (1, 4, True), (1, 5, False), (2, 0, False)]
    assert rows[2][2].startswith(rows[1][2] + rows[1][3])
    digests = {r.conv_id: r for r in example_digests(training_examples(talks)).collect()}
    assert digests[1].n_turns == 6 and digests[1].loss_chars == len("<\\/s> \\ <|turn|>[\\\\INST] <")
    said = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in TURNS if c == 1)
    assert digests[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert training_examples(talks.limit(0)).count() == 0


def test_top_scores_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-40, 40) for _ in range(8)]) for i in range(300)] + [(900, [0] * 8), (901, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_inner_products(table, F.col("vec_id") % 50 == 0, 7).collect()
    want = set()
    for q, a in rows:
        if q % 50 == 0:
            scores = sorted((-int(np.dot(a, b or [0] * 8)), v) for v, b in rows if v != q)[:7]
            want |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(scores)}
    assert set(map(tuple, got)) == want
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_segments_of_little_impact_are_skipped():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (2000, 32))
    vectors[np.arange(2000), rng.integers(0, 32, 2000)] = rng.integers(500, 1000, 2000)
    segments = posting_segments(vectors)
    held = np.zeros_like(vectors)
    for postings, *_ in segments:
        for component, rows, values in postings:
            held[rows, component] += values.astype(int)
    assert (held == vectors).all()
    possible, read = possible_members(vectors[:20], np.arange(20), np.arange(2000), segments, 5)
    assert 0 < read < len(segments)
    scores = vectors @ vectors[:20].T
    for i in range(20):
        best = sorted((-scores[j, i], j) for j in range(2000) if j != i)[:5]
        assert possible[[j for _, j in best], i].all() and not possible[i, i]


def test_only_finite_vectors_take_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.01]), (1, [0.999, 0.0]), (1, [0.999, 0.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (20, [-0.5, 0.25]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, query_id string, rank int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, nearest_embeddings(spark, str(tmp_path)).collect()))
    # In 64ths: (32, -1), twice (63, 0), and (-32, 16).
    assert got == [(0, 1, 1, 2016), (0, 2, 1, 2016), (0, 3, 20, -1040), (20, 1, 0, -1040), (20, 2, 1, -2016), (20, 3, 1, -2016)]


def test_long_conversation(spark):
    """A made-up talk of 5,000 turns."""
    talk = spark.range(5000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.col("id").cast("string").alias("text"), F.lit("x").alias("context"), F.lit("y").alias("example"))
    (got,) = example_digests(training_examples(talk)).collect()
    said = "".join(f"{'assistant' if i % 2 else 'user'}\n{i}\n" for i in range(5000))
    replies = "".join(str(i) for i in range(1, 5000, 2))
    assert (got.n_turns, got.turns_sha256) == (5000, hashlib.sha256(said.encode()).hexdigest())
    assert (got.loss_chars, got.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
