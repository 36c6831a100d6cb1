"""From raw documents to training sequences: language, near duplicates, benchmark leaks, packing.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, language, near_duplicates, packing
from touchline.llm.storage import stored
from touchline.llm.tokens import tokenizer_text


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language that the text is written in, which decides what it is packed with, and
    drop documents without one: those whose text is null or has no letters. If no document is labelled,
    nothing can be learned about languages, and every text with a letter stays, as ``und``."""
    model = language.train(docs.filter(F.col("lang").isNotNull()).select("text", "lang"))
    if model.network is None:
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}")).withColumn("lang", F.lit(language.NO_LANGUAGE))
    # By score, as "und" may also be a label of the documents themselves.
    return language.predict(docs, model).filter("score > 0").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and of rows that repeat a doc_id and text.
    Near duplicates share at least 80 % of their runs of five words."""
    marked = near_duplicates.marked_rows(docs, percent=80, words=5)
    kept = stored(marked.filter("kept").select(F.col("row_id").alias("_row")).distinct(), "kept")
    rows = docs.withColumn("_row", near_duplicates.row_id())
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048, each of one language."""
    return packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), apart="lang")


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
