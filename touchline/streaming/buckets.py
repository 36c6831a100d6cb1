"""Keyed state of a stream, stored in hash buckets.

A micro-batch rewrites only the buckets that its keys fall into, so its cost follows its own size and
not that of the state. Every batch ends with a small list of the folders that now hold each bucket;
the state changes at the moment this list is complete. A replayed batch starts from the list of the
batch before it and writes the same folders again.

    incoming/batch=<id>/_bucket=<n>   rows of a batch
    data/batch=<id>/_bucket=<n>       buckets that it changed
    current/batch=<id>                where each bucket lies after it
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.streaming.state import _fs, committed_versions, drain

BUCKETS = 32
SCHEMA = -1  # stands in the list of places for the rows' schema
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def _bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    fs, pattern, _ = _fs(spark, f"{root}/_bucket=*")
    names = [st.getPath().getName() for st in fs.globStatus(pattern) or []]
    return {int(n.split("=")[1]): f"{root}/{n}" for n in names}


def _current(spark: SparkSession, state_dir: str, before: int | None = None) -> tuple[dict[int, str], T.StructType | None]:
    """The folder of every bucket, and the schema of their rows."""
    versions = [v for v in committed_versions(spark, f"{state_dir}/current") if before is None or v < before]
    if not versions:
        return {}, None
    places = {r["bucket"]: r["place"] for r in spark.read.parquet(f"{state_dir}/current/batch={versions[-1]}").collect()}
    schema = T.StructType.fromJson(json.loads(places.pop(SCHEMA)))
    return places, schema


def read_buckets(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The whole state after the last finished batch, or None before the first."""
    folders, schema = _current(spark, state_dir)
    if schema is None:
        return None
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def merge_into_buckets(
    spark: SparkSession, state_dir: str, rows: DataFrame, batch_id: int, keys: Sequence[str], merge: Merge, buckets: int = BUCKETS
) -> None:
    """Merge a batch's ``rows`` into the state. ``merge(stored, new)`` gets the stored rows of the touched
    buckets (None if there are none) and may change or add keys, but not remove them. The number of
    ``buckets`` must stay the same for the life of a state."""
    incoming, data = f"{state_dir}/incoming/batch={batch_id}", f"{state_dir}/data/batch={batch_id}"
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    rows.withColumn("_bucket", bucket).write.mode("overwrite").partitionBy("_bucket").parquet(incoming)
    touched = _bucket_folders(spark, incoming)
    current, schema = _current(spark, state_dir, before=batch_id)
    schema = schema or rows.schema
    if touched:
        stored = [current[b] for b in touched if b in current]
        read = spark.read.schema(schema).parquet
        merged = merge(read(*stored) if stored else None, read(*touched.values()))
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(data)
        current |= _bucket_folders(spark, data)
    places = spark.createDataFrame([(SCHEMA, schema.json()), *current.items()], "bucket int, place string")
    places.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/current/batch={batch_id}")


def run_bucket_stream(
    spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint_dir: str,
    prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str], merge: Merge, buckets: int = BUCKETS,
) -> None:
    """Drain everything available now: each micro-batch is reduced by ``prepare`` and merged in."""
    drain(stream, checkpoint_dir, lambda df, bid: merge_into_buckets(spark, state_dir, prepare(df), bid, keys, merge, buckets))
