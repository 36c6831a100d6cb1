"""Ids and decoded texts against the tokenizers library, on odd characters and random strings."""

import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer

from touchline.llm import bpe_codec
from touchline.llm.tokens import tokenizer_text

# Made up: white space of all kinds, special tokens' strings, marks that combine, letters that change length in lower case.
ODD = [
    "", " \t\n", "a\x1cb \x1f", "x\x85y\xa0z", "<|endoftext|>", "x<|startoftext|>Y z", "Éé ́ á", "ΑΣ ΟΣ",
    "it's I'LL 'S 12345 ½² 日本語", "İstanbul ﬁ", "\x00\x01 a\x00b", "</w> a</w>b", "\U0001f469‍\U0001f467", "a" * 5000,
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_text("word_bpe_49k.json")


def library(model, texts):
    plain = Tokenizer.from_str(model)
    ids = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    return [(struct.pack(f"<{len(i)}I", *i), plain.decode(i, skip_special_tokens=False)) for i in ids]


def test_same_as_the_library(model):
    rng = random.Random(2)
    signs = [chr(c) for a, b in ((0, 0x250), (0x300, 0x600), (0x2000, 0x2070), (0x1F600, 0x1F640)) for c in range(a, b)]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randint(1, 50))) for _ in range(3000)]
    codec = bpe_codec.Codec(model, remembered=500)
    assert codec.encode(texts) == library(model, texts)
    assert [codec.encode([t])[0] for t in texts[:500]] == library(model, texts[:500])
    assert len(codec.words) <= 500


def test_no_token_crosses_a_cut(model):
    codec = bpe_codec.Codec(model)
    for token in list(Tokenizer.from_str(model).get_vocab(with_added_tokens=False))[::50]:
        assert not len(codec.cuts(token.removesuffix("</w>")))
    assert codec.cuts("qqzjÃÃ").size  # such neighbours are in no token


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="white space"):
        bpe_codec.Codec(tokenizer_text("byte_bpe_50k.json"))


def test_documents(spark, model):
    texts = [None, *ODD, ODD[5]]
    docs = spark.createDataFrame([(i // 2 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    want = [(i // 2 or None, *w) for i, w in enumerate(library(model, [t or "" for t in texts]))]
    got = [(r.doc_id, struct.pack(f"<{len(r.ids)}I", *r.ids), r.decoded) for r in bpe_codec.encode_documents(docs, model).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    digest = lambda x: hashlib.sha256(x).hexdigest()
    digests = [tuple(r) for r in bpe_codec.encoding_digests(docs, model).collect()]
    assert sorted(digests, key=str) == sorted([(i, len(x) // 4, digest(x), digest(d.encode())) for i, x, d in want], key=str)
    assert bpe_codec.encode_documents(docs.limit(0), model).count() == 0
