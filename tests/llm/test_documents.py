"""Document operators against brute force, exact round trips and held-out accuracy, with odd rows."""

import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from touchline.llm import decontamination, language, license_rules, licenses, near_duplicates, packing, sharding, token_files
from touchline.llm.tokens import WordEncoder, tokenizer_text

BASE = " ".join(f"word{i}" for i in range(60))
# Made up: copies, near copies, an edited copy of a near copy, texts without words, very long and repeated rows.
TEXTS = [
    (1, BASE), (2, BASE), (2, BASE), (3, BASE.replace("word59", "other")), (4, BASE.upper()), (5, BASE.replace("word5 ", "x y z ")),
    (6, None), (7, ""), (8, " \n\t"), (9, "one"), (10, "ONE"), (11, "one two"), (12, "Ünï ß 中文 \x1c ,. a.b, 3.5 </s>"), (None, "lost"),
    (13, "long tail, " * 40_000), (14, "x" * 70_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length string, score int")


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(near_duplicates.LOWER.decode("latin-1")))
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, parent = [shingles(t) for _, t in TEXTS], list(range(len(TEXTS)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                parent[root(i)] = root(j)
    least = defaultdict(lambda: 1 << 60)
    for i, (doc, _) in enumerate(TEXTS):
        least[root(i)] = min(least[root(i)], doc or 1 << 60)
    want = [(d, len(sets[i]), least[root(i)] if d else None) for i, (d, _) in enumerate(TEXTS)]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    plain = Tokenizer.from_str(tokenizer_text(name))
    plain.encode_special_tokens = True
    texts = [t or "" for _, t in TEXTS] + ["a  b\n\n c d", "don't. 'tis.,", "_x. y_. (z). <|endoftext|>", "é. ́a"]
    want = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert WordEncoder(tokenizer_text(name)).encode(texts) == want


def test_token_files_read_back_in_order(spark, docs, tmp_path):
    path, model = str(tmp_path / "tokens"), tokenizer_text("word_bpe_49k.json")
    token_files.write_token_files(docs, path, model, 2)
    got = token_files.token_digests(token_files.read_token_files(spark, path)).orderBy("start").collect()
    ids = WordEncoder(model).encode([t or "" for _, t in TEXTS])
    want = sorted((d or -1, len(x) // 4 + 1, zlib.crc32(x + struct.pack("<I", 2))) for (d, _), x in zip(TEXTS, ids))
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:])) and got[0].start == 0


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), capacity=256, with_ids=True).collect()
    sequences, parts = defaultdict(list), defaultdict(set)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].add((r.start, r.length, r.doc_tokens))
        assert len(r.ids) == r.length and zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) == r.ids_crc32
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    for own in parts.values():
        assert sum(n for _, n, _ in own) == next(iter(own))[2]
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(r.length for r in rows) / 256 / len(sequences) > 0.98
    assert packing.pack_documents(docs.limit(0), tokenizer_text("byte_bpe_50k.json")).count() == 0


def test_shards_follow_weights_and_move_little(spark):
    rows = sharding.shard_records(spark.range(20_000).toDF("k"), ["k"], [1, 1, 2], [1, 1, 2, 1]).collect()
    share = [sum(r["shard"] == s for r in rows) / len(rows) for s in range(3)]
    assert share == pytest.approx([0.25, 0.25, 0.5], abs=0.02)
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {3} and len(moved) / len(rows) == pytest.approx(0.2, abs=0.02)


def test_leaks_with_other_numbers_and_names(spark, docs):
    # Made-up question, and the same one with other values: once consistently, once not.
    item = "Tom has 12 apples and Anna gives him 12 more apples before they walk 3 km to the big market near the old station"
    changed = item.replace("12", "40").replace("Tom", "Max").replace("3 km", "7 km")
    rows = [(1, "Before. " + changed + ". After."), (2, changed.replace("40", "41", 1)), (3, item.lower()), (4, None), (None, item)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, True), (3, 1, False), (None, 1, False)}
    assert decontamination.without_leaks(docs, benchmark).count() == len(TEXTS)


def test_leaks_with_values_of_other_lengths(spark):
    # Made-up question with values of more words than the original's; the last one is inconsistent.
    item = "Tom has 12 apples and Anna gives him 12 more apples before they walk 3 km to the big market near the old station"
    longer = item.replace("12", "1,200").replace("3 km", "2.5 km").replace("Anna", "Mary Jones")
    rows = [(1, item.replace("12", "1,200")), (2, item.replace("3 km", "2.5 km")), (3, item.replace("Anna", "Mary Jones"))]
    rows += [(4, "It cost 1,500 then. " + longer), (5, longer.replace("1,200", "1,300", 1))]
    docs, benchmark = (spark.createDataFrame(r, f"{i} long, text string") for r, i in ((rows, "doc_id"), ([(1, item)], "item_id")))
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.first_word) for r in found} == {(1, 0), (2, 0), (3, 0), (4, 5)}


def test_leaks_of_short_items(spark):
    # Made-up questions that are too short for a window of their own.
    items = [(1, "What is 17 times 23?"), (2, "Who wrote Hamlet?"), (3, "Calculate 17 + 23."), (4, "Tom Jones"), (5, "?")]
    rows = [(1, "Exercise: What is 19 times 1,031? Think."), (2, "They asked who wrote hamlet."), (3, "Calculate 5 + 6"), (4, "Tom Jones sang.")]
    rows += [(5, "The man who met Anna on March 12 2020 is 30 years old."), (6, ""), (7, None)]
    docs, benchmark = (spark.createDataFrame(r, f"{i} long, text string") for r, i in ((rows, "doc_id"), (items, "item_id")))
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, True), (2, 2, False), (3, 3, True), (4, 4, False)}


def test_leaks_of_items_full_of_values(spark):
    # Made-up question: most of its windows hold little but values, so its last words alone must not count.
    item = "Ann, Bob and Carl paid 3, 4 and 5 euros. How much in total?"
    rows = [(1, "Add shipping and 9 dollars. How much in total do we owe?"), (2, "Max, Tom and Eva paid 7, 8 and 9 euros. How much in total?")]
    docs, benchmark = (spark.createDataFrame(r, f"{i} long, text string") for r, i in ((rows, "doc_id"), ([(1, item)], "item_id")))
    assert [(r.doc_id, r.changed) for r in decontamination.leaks(docs, benchmark).collect()] == [(2, True)]


def test_windows_are_hashed_in_compiled_code(spark):
    # Made-up texts. A function over arrays would be interpreted for every window.
    rows = [(1, "Tom has 12 apples and pears"), (2, "too short"), (3, None)]
    texts = decontamination.with_readings(spark.createDataFrame(rows, "doc_id long, text string"))
    windows = decontamination._windows(texts, ["doc_id"])
    assert "lambda" not in windows._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.reading, r["at"]) for r in windows.collect()) == [(1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1)]


def test_leaks_in_long_lists_of_values(spark):
    # Made-up texts: one name or number after the other, too many for a pattern that takes stack for each.
    item = "What is the name of the largest lake in the north of the country?"
    rows = [(1, "Foo " * 50_000 + ". " + item), (2, "1," * 50_000 + "1. " + item), (3, "1" + " 000" * 50_000)]
    docs, benchmark = (spark.createDataFrame(r, f"{i} long, text string") for r, i in ((rows, "doc_id"), ([(1, item)], "item_id")))
    assert sorted((r.doc_id, r.changed) for r in decontamination.leaks(docs, benchmark).collect()) == [(1, False), (2, False)]


def test_licences(docs, spark):
    text = "Apache\nLicense, see CC BY-SA 4.0. Licensed under the MIT License."
    r = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_words, r.n_base, r.first_word, r.last_word) == (13, 3, 0, 11)
    assert r.base_labels == "apache,cc-by,mit" and r.labels == "apache,cc-by,cc-by-sa,mit"
    assert licenses.detections("gnu lesser general public license")[0][2] == "lgpl"
    assert {x.n_base for x in licenses.scan_licenses(docs).collect()} == {0}


@pytest.mark.parametrize("text, label", [
    ("licensed under the gnu lesser\ngeneral public license", "lgpl"), ("released into the public\n domain", "public-domain"),
    ("all\trights\nreserved", "proprietary"), ("creative commons attribution non-commercial 4.0", "cc-by-nc"),
    ("permission is hereby granted, free\nof charge, to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary\nforms, with or without modification", "bsd"),
])
def test_licences_across_line_ends_and_by_their_texts(text, label):
    assert [d[2] for d in licenses.detections(text)] == [label]


def test_keywords_are_single_words_that_their_names_need():
    for label, keyword, pattern in license_rules.NAMES + license_rules.TEXTS:
        assert keyword.split() == [keyword]
        # Without the optional parts of the pattern, the keyword must still be in each alternative.
        plain = re.sub(r"\(\?:[^()]*\)\?", "", pattern.replace("licen[sc]e", "license").replace("-?", ""))
        assert all(keyword in option for option in (plain.split("|") if "(" not in plain else [plain])), (label, keyword)


def test_language_of_held_out_documents(spark, sf01, docs):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    known = {r.doc_id: r.lang for r in table.collect()}
    held = [r for r in language.identify_languages(table).collect() if r.held_out]
    assert sum(known[r.doc_id] == r.lang_pred for r in held) / len(held) > 0.95
    odd = language.predict(docs, language.LanguageModel([], None)).collect()
    assert len(odd) == len(TEXTS) and {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_texts_read_in_pieces_have_the_same_shingles(monkeypatch):
    texts = [b" ".join(b"w%d" % (i % 97) for i in range(900)), b"x" * 950, b"a " * 300 + b"y" * 500]
    whole = [near_duplicates.shingle_set(t) for t in texts]
    monkeypatch.setattr(near_duplicates, "PIECE_BYTES", 100)
    for text, shingles in zip(texts, whole):
        assert b"".join(near_duplicates._pieces(text)) == text
        assert near_duplicates.shingle_set(text).tolist() == shingles.tolist()
