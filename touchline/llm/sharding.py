"""Rendezvous hashing of stable record keys over weighted shards.

Every shard draws a number from the record's key and its own, and the largest one wins. A new shard
changes a record's place only by winning it, so the others exchange nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.numbering import numbered
from touchline.llm.storage import stored


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a record; a shard's share of the keys follows its weight. Null keys
    are a key like any other."""
    sizes = F.array(*[F.lit(float(w)) for w in weights])
    known = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]

    def bid(weight: Column, shard: Column) -> Column:
        draw = (F.pmod(F.xxhash64(*known, shard), F.lit(1 << 53)) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.ln(draw)).alias("bid"), shard.alias("shard"))

    return F.array_max(F.transform(sizes, bid))["shard"]


def shard_records(records: DataFrame, keys: Sequence[str], weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """``records`` with ``shard`` and, if the weights of a larger set are given, ``grown_shard``.
    Columns of these names are replaced; rows with equal keys share a shard."""
    out = records.withColumn("shard", rendezvous_shard(keys, weights))
    return out.withColumn("grown_shard", rendezvous_shard(keys, grown)) if grown else out


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The whole ``documents`` table over equal shards by doc_id, each row with its place in its shard.
    A null text has no bytes; rows without a doc_id share a shard."""
    text = F.col("text").cast("string").cast("binary")
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = stored(shard_records(rows, ["doc_id"], [1.0] * shards, [1.0] * (shards + 1)), "shards")
    rows = numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
