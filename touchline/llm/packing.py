"""Harmonic packing of tokenised documents into training sequences.

A sequence of capacity C that holds k pieces has room for C / k in each. Pieces are sorted into
these reciprocal classes, and every sequence of class k takes exactly k of them, so which pieces
share a sequence follows from their numbers alone and all workers fill sequences independently.

A piece much shorter than its class allows would leave padding. Documents are therefore cut: full
sequences first, then the largest C / k that fits, while that is over ``C / FINE``. What remains is
short, and there the classes lie so close that little is lost. The last sequence of every class
may stay incomplete; these few (at most one per class) are put together first-fit.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.numbering import numbered
from touchline.llm.storage import stored
from touchline.llm.tokens import text_batches, tokenizer_text, word_encoder

FINE = 16


def cut_lengths(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(length, class)`` of the pieces of ``n`` ids, in order."""
    out = [(capacity, 1)] * (n // capacity)
    n %= capacity
    while n * FINE > capacity:
        k = -(-capacity // n)
        out.append((capacity // k, k))
        n -= capacity // k
    if n:
        out.append((n, capacity // n))
    return out


def pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, with_ids: bool = False, apart: str | None = None) -> DataFrame:
    """The pieces of every document (``doc_id, text``) with their class ``per_sequence`` and, if
    asked for, their ``ids`` and the document's column ``apart``. A null text is an empty one and has only ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "per_sequence"]

    def cut(batches):
        encoder = word_encoder(shared.value)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            values = batch.column(apart).to_pylist() if apart else []
            for at, texts in text_batches(batch.column("text")):
                rows, of = [], []
                for i, (doc_id, ids) in enumerate(zip(doc_ids[at:], encoder.encode(texts)), at):
                    ids, start = ids + end, 0
                    for length, k in cut_lengths(len(ids) // 4, capacity):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, zlib.crc32(own), len(ids) // 4, k, own))
                        of.append(i)
                        start += length
                *columns, own = zip(*rows)
                arrays = [pa.array(c, pa.int64()) for c in columns]
                if with_ids:
                    arrays.append(pa.array([memoryview(x).cast("i").tolist() for x in own], pa.list_(pa.int32())))
                if apart:
                    arrays.append(pa.array([values[i] for i in of], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=names + ["ids"] * with_ids + [apart] * bool(apart))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(c).cast("string") for c in [apart] if c])
    return rows.mapInArrow(cut, ", ".join(f"{c} long" for c in names) + ", ids array<int>" * with_ids + f", {apart} string" * bool(apart))


def _first_fit(fills: list[tuple[int | str, int]], capacity: int) -> list[tuple[int | str, int, int]]:
    """``(class, sequence, offset)`` for incomplete sequences given as ``(class, fill)``."""
    used, out = [], []
    for k, fill in sorted(fills, key=lambda x: (-x[1], x[0])):
        at = next((i for i, u in enumerate(used) if u + fill <= capacity), len(used))
        if at == len(used):
            used.append(0)
        out.append((k, at, used[at]))
        used[at] += fill
    return out


def pack(cut: DataFrame, capacity: int, apart: str | None = None) -> DataFrame:
    """Add ``sequence_id`` (gapless from 0) and ``offset`` (gapless within a sequence) to stored
    pieces with ``length`` and ``per_sequence``. Repeated rows are packed like any others. Pieces that
    differ in the column ``apart`` never share a sequence."""
    spark, group, k = cut.sparkSession, "per_sequence", F.col("per_sequence")
    rows = cut
    if apart:
        group, rows = "_group", cut.withColumn("_group", F.concat_ws(" ", "per_sequence", apart))
    placed = stored(numbered(rows, group, ["doc_id", "start", "ids_crc32"], "_number"), "packing")
    value = F.max(apart) if apart else F.lit(None)
    classes = placed.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.max(k).alias("_k"), value.alias("_apart"))
    classes = classes.withColumn("_whole", F.floor(F.col("_n") / F.col("_k")))
    rest = placed.join(F.broadcast(classes), group).filter(F.col("_number") >= F.col("_whole") * k)
    fills = defaultdict(list)  # at most one row per class and value of ``apart``
    for row in rest.groupBy("_apart", group).agg(F.sum("length").alias("f")).collect():
        fills[row["_apart"]].append((row[group], row["f"]))
    whole = {row[group]: row["_whole"] for row in classes.collect()}
    shared, last = {}, sum(whole.values())
    for value in sorted(fills, key=lambda v: (v is not None, v)):
        found = _first_fit(fills[value], capacity)
        shared |= {c: (last + s, o) for c, s, o in found}
        last += 1 + max(s for _, s, _ in found)
    first, table = 0, []
    for c in sorted(whole):
        table.append((c, whole[c], first, *shared.get(c, (0, 0))))
        first += whole[c]
    # As an Arrow table: rows given as tuples would start Python workers on the executors.
    types = [pa.string() if apart else pa.int64()] + [pa.int64()] * 4
    columns = zip(*table) if table else [()] * 5
    plan = spark.createDataFrame(pa.table({n: pa.array(c, t) for n, c, t in zip([group, "_whole", "_first", "_last", "_shift"], columns, types)}))
    own = F.floor(F.col("_number") / k)
    ahead = Window.partitionBy(group, "_own").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    filled = placed.withColumn("_own", own).withColumn("_ahead", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    complete = F.col("_own") < F.col("_whole")
    return filled.join(F.broadcast(plan), group).select(
        *cut.columns,
        F.when(complete, F.col("_first") + F.col("_own")).otherwise(F.col("_last")).alias("sequence_id"),
        (F.col("_ahead") + F.when(complete, 0).otherwise(F.col("_shift"))).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 2048, with_ids: bool = False, apart: str | None = None
) -> DataFrame:
    """Every id of every document in exactly one piece, with the place of each piece: ``doc_id,
    start, length, ids_crc32, doc_tokens, per_sequence[, ids][, apart], sequence_id, offset``. Documents
    that differ in the column ``apart``, if one is named, never share a sequence. Other columns
    are not read; rows that repeat a doc_id are separate documents; an empty table gives no rows."""
    return pack(stored(pieces(docs, tokenizer_json, end_id, capacity, with_ids, apart), "pieces"), capacity, apart)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_text("byte_bpe_50k.json"))
