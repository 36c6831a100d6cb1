"""Token ids of whole texts, with a cache of encoded words.

The tokenizers used here never merge across white space, so a text's ids are the ids of its
words, one after the other. Corpora repeat their words, and a remembered word costs a hundredth of
an encoded one. Every id still comes from the tokenizers library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from tokenizers import Tokenizer

# Where byte-level BPE splits a text around white space: one space belongs to the word behind it. A
# comma or full stop that ends a word is split off too, so the word is remembered without it.
WORDS = re.compile(r" ?[^\s,.]++(?:(?<=[^\W_])(?=[,.](?:\s|\Z))|\S*)|[,.](?=\s|\Z)| ?\S+|\s+(?!\S)|\s+")
# Separators that Python takes for white space and Unicode does not; texts with them go whole.
ODD_SPACES = re.compile("[\x1c-\x1f]")
CACHED_WORDS = 500_000  # about 120 MB in each Python process
CACHED_LENGTH = 64
BATCH_CHARS = 1 << 19


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer ``name`` in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class KnownWords(dict):
    """Ids of words; a word is encoded when it is looked up for the first time."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            self[word] = found
        return found

    def forget_newest(self, keep: int) -> None:
        """Keep the ``keep`` words seen first: they are the common ones."""
        first = dict(islice(self.items(), keep))
        self.clear()
        self.update(first)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; strings of special tokens are text."""

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only take memory
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        self.known = KnownWords(tokenizer)
        self.cached_words = cached_words

    def _encoded(self, text: str) -> bytes:
        words = [text] if ODD_SPACES.search(text) else WORDS.findall(text)
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > self.cached_words:
            self.known.forget_newest(keep=self.cached_words // 2)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._encoded(text) for text in texts]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """The encoder of this Python process, so that its next task knows the words of the last one."""
    return WordEncoder(tokenizer_json, cached_words)


def text_batches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in runs of about ``BATCH_CHARS`` characters, each with its first position; null is empty.
    Only one run at a time is held as Python strings."""
    at, size, run = 0, 0, []
    for k, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= BATCH_CHARS:
            yield at, run
            at, size, run = k + 1, 0, []
    if run:
        yield at, run
