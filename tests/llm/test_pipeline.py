"""The corpus pipeline's stages on small made-up documents."""

import corpus_pipeline


def _words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def _kept(spark, stage, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)


def test_copy_with_a_block_appended_is_a_near_duplicate(spark):
    text = _words("word", 1000)
    # Every 40th word differs: 86 % of the runs of three words are shared, but only 78 % of the runs of five.
    edited = " ".join(f"new{i}" if i % 40 == 20 else w for i, w in enumerate(text.split()))
    rows = [(1, text, "en"), (2, text + " " + _words("more", 200), "en"), (3, edited, "en")]
    assert [d for d, _ in _kept(spark, corpus_pipeline.without_near_duplicates, rows)] == [1, 3]


def test_unlabelled_documents_with_letters_stay(spark):
    for lang in (None, "und"):
        rows = [(1, "Some text", lang), (2, "日本", lang), (3, "12 + 3", lang), (4, None, lang), (5, "", lang)]
        assert [d for d, _ in _kept(spark, corpus_pipeline.with_language, rows)] == [1, 2]


def test_documents_without_or_with_repeated_ids(spark):
    a, b, c, d = (_words(x, 100) for x in "abcd")
    rows = [(None, a), (1, a + " x"), (2, "y " + a), (None, b), (None, b + " x"), (None, b), (3, c), (3, c + " x"), (None, d)]
    kept = _kept(spark, corpus_pipeline.without_near_duplicates, [(*r, "en") for r in rows])
    assert [(i, t.strip("xy ")) for i, t in kept] == [(1, a), (3, c), (None, b), (None, d)]


def test_junk_texts_pass_the_benchmark_stage(spark, tmp_path):
    # Made-up junk: one capitalised word, repeated.
    spark.createDataFrame([(1, "What is the name of the largest lake in the north?")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Foo " * 20_000), (2, "12,000," * 20_000)], "doc_id long, text string")
    assert corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).count() == 2


def test_every_sequence_has_one_language(spark):
    # Made-up texts; the third carries a wrong label, and its words decide.
    en, de = "the house and the garden with water ", "das schöne Haus und der große Garten für über "
    rows = [(1, en * 60, "en"), (2, de * 60, "de"), (3, de * 50, "en"), (4, en * 50, "en"), (5, de * 40, "de"), (6, en * 40, "en"), (7, de * 30, "de")]
    docs = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    placed = corpus_pipeline.packed(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in placed} == {(i, "en" if t.startswith("the") else "de") for i, t, _ in rows}
    languages = {}
    for r in placed:
        assert languages.setdefault(r.sequence_id, r.lang) == r.lang
    assert sorted(languages) == list(range(len(languages)))
