"""Token ids as Parquet files that can be read in part.

A file holds a contiguous range of documents in ascending doc_id order. The ids are a list column
with dictionary encoding (a vocabulary is small, so an id takes its index's few bits); the
ascending numbers are delta encoded. Row groups of bounded size and pages of bounded row counts,
with the page indexes that the writer adds, let a reader fetch some documents' ids, or only their
positions, without touching the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.storage import small_batches, work_dir
from touchline.llm.tokens import text_batches, tokenizer_text, word_encoder

CACHED_WORDS = 1_000_000  # about 240 MB in each Python process
FILE_COLUMNS = "doc_id long, part int, before long, n_tokens int, ids array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write ``doc_id, part, before, n_tokens, ids`` for every row of ``docs`` (``doc_id, text``): the ids of
    the whole text and ``end_id``; ``before`` counts the ids ahead of it in its file ``part``.

    A null text is an empty one. Rows with one doc_id lie next to each other, rows without a doc_id
    come first. An empty table gives files without rows."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    def encode(batches):
        encoder, part, before = word_encoder(shared.value, CACHED_WORDS), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in text_batches(batch.column("text")):
                ids = [x + end for x in encoder.encode(texts)]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(ids)), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(before + ends[:-1]), pa.array(np.diff(ends).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))],
                    names=["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The second key keeps many rows with one doc_id from ending up in one file.
    keys = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    encoded = ordered.mapInArrow(encode, FILE_COLUMNS)
    with small_batches(docs.sparkSession):
        encoded.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` from token files; ``start`` counts the ids of all documents before it.
    A query that leaves out ``ids`` does not read them."""
    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("n"))  # one row per file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return files.join(F.broadcast(starts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of rows with ``doc_id, start, ids``."""

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the whole ``documents`` table, read back from its token files."""
    path = work_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_text("word_bpe_49k.json"), end_id=2)
    return token_digests(read_token_files(spark, path))
