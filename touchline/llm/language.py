"""Language of documents by a recurrent network over their bytes.

The network reads a text word by word: its state starts afresh at white space, so the labels of a
word's positions depend on that word alone and are computed once per distinct word, however often
a corpus repeats it. A document's probability of a language is the geometric mean over all its
positions, normalised over the languages. Words over ``UNIT_BYTES`` are read in several runs.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_network import ByteNetwork
from touchline.llm.tokens import text_batches

UNIT_BYTES = 32
CACHED_WORDS = 250_000
LETTER = regex.compile(r"\p{L}")
NO_LANGUAGE = "und"


def _units(word: str) -> list[bytes]:
    """The word's bytes between spaces, in runs of at most ``UNIT_BYTES``."""
    data = b" " + word.encode("utf-8", "replace") + b" "
    return [data[i : i + UNIT_BYTES] for i in range(0, len(data), UNIT_BYTES)]


class LanguageModel:
    """A trained network with the languages its classes stand for, in sorted order."""

    def __init__(self, languages: list[str], network: ByteNetwork | None):
        self.languages, self.network = languages, network
        self.rows: dict[str, int] = {}
        self.sums = np.zeros((0, len(languages) + 1), np.float32)

    def _learn_words(self, words: list[str]) -> None:
        units, owner = [], []
        for i, word in enumerate(words):
            for u in _units(word):
                units.append(u), owner.append(i)
        new = np.zeros((len(words), self.sums.shape[1]), np.float32)
        labels = self.network.label_sums(units)
        np.add.at(new, np.array(owner, np.int64), np.column_stack([labels, [len(u) for u in units]]))
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.sums = np.concatenate([self.sums, new])

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and probability of every text; ``und`` and 0 where it has no letters."""
        if self.network is None:
            return [(NO_LANGUAGE, 0.0)] * len(texts)
        split = [t.split() if LETTER.search(t) else [] for t in texts]
        distinct = set().union(*split)
        if len(self.rows) > CACHED_WORDS:  # the words seen first are the common ones
            half = CACHED_WORDS // 2
            self.rows, self.sums = dict(islice(self.rows.items(), half)), self.sums[:half].copy()
        if new := sorted(distinct - self.rows.keys()):
            self._learn_words(new)
        out = []
        for words in split:
            if not words:
                out.append((NO_LANGUAGE, 0.0))
                continue
            total = self.sums[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
            mean = np.exp((total[:-1] - total[:-1].max()) / total[-1])
            best = int(total[:-1].argmax())
            out.append((self.languages[best], float(mean[best] / mean.sum())))
        return out


def train(labelled: DataFrame, docs_per_language: int = 400, words_per_doc: int = 100, steps: int = 500) -> LanguageModel:
    """Fit the network on a bounded sample of ``labelled`` (``text, lang``, no null lang): about
    ``docs_per_language`` texts of each language, chosen by a hash, ``words_per_doc`` words of each."""
    counts = {r["lang"]: r["count"] for r in labelled.filter("text is not null").groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], None)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, docs_per_language / n)])
    chosen = F.pmod(F.xxhash64(F.monotonically_increasing_id(), "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    words = F.slice(F.split("text", r"\s+"), 1, words_per_doc).alias("words")
    sample = labelled.filter("text is not null").filter(chosen).select("lang", words).distinct().orderBy("lang", "words").collect()
    pairs = [(u, languages.index(r["lang"])) for r in sample for w in r["words"] if LETTER.search(w) for u in _units(w)]
    if not pairs:
        return LanguageModel([], None)
    network = ByteNetwork(len(languages))
    # Every language counts alike, however many units its sample has.
    by_class = [[u for u, c in pairs if c == k] for k in range(len(languages))]
    most = max(map(len, by_class))
    units = [us[i % len(us)] for us in by_class if us for i in range(most)]
    labels = np.repeat([k for k, us in enumerate(by_class) if us], most)
    network.fit(units, labels, steps)
    return LanguageModel(languages, network)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone. Columns of these
    names are replaced. A text that is null or has no letters is ``und`` with a score of 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.network))
    kept = docs.drop("lang_pred", "score")
    schema = kept.schema.add("lang_pred", "string").add("score", "double")

    def label(batches):
        own = LanguageModel(*shared.value)
        for batch in batches:
            found = [x for _, run in text_batches(batch.column("text_read")) for x in own.predict(run)]
            arrays = [c for c, name in zip(batch.columns, batch.schema.names) if name != "text_read"]
            arrays += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return kept.withColumn("text_read", F.col("text").cast("string")).mapInArrow(label, schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``); the
    network learns from rows with a language that are not held out. Without any, all are ``und``."""
    known = docs.filter(F.col("lang").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(False))).select("text", "lang")
    rows = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    return predict(rows, train(known)).select("doc_id", "held_out", "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of the ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
