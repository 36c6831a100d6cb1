"""Token ids of whole texts, and back, for tokenizers that drop white space.

Byte-pair encoding only ever builds tokens of its vocabulary. Where two neighbouring bytes stand
next to each other in no token, no merge can cross them: the text may be cut there. The fragments
between such cuts are encoded one by one, each only once for as long as it is remembered, and their
ids follow one another. White space is in no token either, so it is the first place to cut.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from touchline.llm.tokens import ODD_SPACES, text_batches, tokenizer_text

REMEMBERED = 600_000  # about 200 MB in each Python process
REMEMBERED_LENGTH = 64
# What Unicode takes for white space.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
BYTE_SYMBOLS = 512  # a byte-level vocabulary writes every byte as one character below this


class Codec:
    """Encodes texts to little-endian unsigned 32-bit ids and gives the text that these decode to."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("a plain BPE tokenizer is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode(" \n", add_special_tokens=False).ids:
            raise ValueError("the tokenizer must drop white space")
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.has_decoder = spec["decoder"] is not None
        self.texts = {i: " " + t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        suffix = model.get("end_of_word_suffix")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Only the last fragment of a word ends it, so the others are encoded without the suffix.
        endings = ({}, {"end_of_word_suffix": suffix} if suffix else {})
        self.encoders = [Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, **e)) for e in endings]
        self.touching = np.zeros((BYTE_SYMBOLS, BYTE_SYMBOLS), bool)
        for token in model["vocab"]:
            for pair in pairwise(map(ord, token.removesuffix(suffix or ""))):
                self.touching[pair] = True
        self.remembered, self.words, self.fragments = remembered, {}, ({}, {})

    def cuts(self, symbols: str) -> np.ndarray:
        """The places in ``symbols`` whose two neighbours touch in no token."""
        codes = np.frombuffer(symbols.encode("utf-32-le"), "<u4")
        return np.flatnonzero(~self.touching[codes[:-1], codes[1:]]) + 1

    def _coded(self, ids: list[int]) -> tuple[bytes, str]:
        return struct.pack(f"<{len(ids)}I", *ids), "".join([self.texts[i] for i in ids])

    def _encode_fragments(self, fragments: list[str], ends_word: list[bool]) -> list[tuple[bytes, str]]:
        for last, (known, encoder) in enumerate(zip(self.fragments, self.encoders)):
            new = list({f for f, e in zip(fragments, ends_word) if e == last and f not in known})
            known.update(zip(new, [self._coded(e.ids) for e in encoder.encode_batch_fast(new, add_special_tokens=False)]))
        return [self.fragments[e][f] for f, e in zip(fragments, ends_word)]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, which hold no white space, all at once."""
        text = " ".join(words)
        if any(a in text for a in self.added):  # an added token's string is one token, whatever surrounds it
            for word in words:
                if any(a in word for a in self.added):
                    self.words[word] = self._coded(self.tokenizer.encode(word, add_special_tokens=False).ids)
            words = [w for w in words if w not in self.words]
            text = " ".join(words)
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        starts = np.cumsum([0] + [len(w) + 1 for w in text.split(" ")])
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        symbols = "".join([p for p, _ in pieces])
        if not symbols:
            self.words.update(dict.fromkeys(words, (b"", "")))
            return
        ends = np.cumsum([len(p) for p, _ in pieces])
        places = np.union1d(self.cuts(symbols), ends)
        ends_word = np.isin(places, ends)
        fragments = [symbols[a:b] for a, b in pairwise([0, *places.tolist()])]
        coded = self._encode_fragments(fragments, ends_word.tolist())
        # Fragments before each word: those of the pieces that begin before it.
        of_pieces = np.concatenate([[0], np.searchsorted(places, ends, "right")])
        first = of_pieces[np.searchsorted([a for _, (a, _) in pieces], starts)].tolist()
        for word, (a, b) in zip(words, pairwise(first)):
            self.words[word] = coded[a] if b - a == 1 else (b"".join([i for i, _ in coded[a:b]]), "".join([t for _, t in coded[a:b]]))

    def _forget(self, words: list[str]) -> None:
        for word in words:
            if len(word) > REMEMBERED_LENGTH:
                del self.words[word]
        if len(self.words) > self.remembered:  # the words seen first are the common ones
            self.words = dict(islice(self.words.items(), self.remembered // 2))
        for known in self.fragments:
            if len(known) > self.remembered // 2:
                known.clear()

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """The ids of every text and the text that they decode to."""
        split = [[w for w in SPACES.split(t) if w] if ODD_SPACES.search(t) else t.split() for t in texts]
        new = list(set().union(*split).difference(self.words))
        self._learn(new)
        out = []
        for words in split:
            coded = [self.words[w] for w in words]
            ids = b"".join([i for i, _ in coded])
            if self.has_decoder:
                decoded = self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
            else:
                decoded = "".join([t for _, t in coded])[1:]
            out.append((ids, decoded))
        self._forget(new)
        return out


@lru_cache(maxsize=1)
def codec(tokenizer_json: str) -> Codec:
    """The codec of this Python process, so that its next task knows the words of the last one."""
    return Codec(tokenizer_json)


def _coded(docs: DataFrame, tokenizer_json: str, schema: str, columns: Callable[[list, list], list]) -> DataFrame:
    """``doc_id`` and the ``columns`` made of the ids and decoded texts of a run of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = [c.split()[0] for c in schema.split(", ")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(shared.value)
        for batch in batches:
            for at, texts in text_batches(batch.column("text")):
                ids, decoded = zip(*known.encode(texts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *columns(ids, decoded)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(code, schema)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``): the ids of the whole text
    and what they decode to. Strings of special tokens in a text are special tokens.

    A null text is an empty one and has no ids. Repeated rows give repeated rows, an empty table gives
    none, and other columns are not read."""

    def columns(ids, decoded):
        ends = np.cumsum([0] + [len(x) // 4 for x in ids])
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(decoded, pa.string())]

    return _coded(docs, tokenizer_json, "doc_id long, ids array<int>, decoded string", columns)


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of what :func:`encode_documents` gives, made
    where the documents are encoded."""

    def columns(ids, decoded):
        return [
            pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string()),
        ]

    return _coded(docs, tokenizer_json, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document in the ``documents`` table."""
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_text("word_bpe_49k.json"))
