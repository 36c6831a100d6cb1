"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import fresh_work_dir

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below ``spark.checkpoint.dir``. A local session that
    names no such folder gets one of its own; a cluster must name a shared one."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return fresh_work_dir(spark, job)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in batches of about ``BATCH_BYTES`` unless the session has its own limit.
    Spark's limit is a number of rows, which says little about the memory that texts take."""
    if spark.conf.get(BATCH_SETTING, None):
        yield
        return
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back: later plans start from the files, so nothing above is
    computed again, also after an executor is lost."""
    path = work_dir(df.sparkSession, job)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
