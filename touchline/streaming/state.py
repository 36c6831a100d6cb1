"""Replay-safe state for ``foreachBatch`` folds.

Each micro-batch ``k`` folds its rows into the state of the newest committed batch before ``k``
and writes the result as version ``batch=k``. Spark commits a version with ``_SUCCESS`` only after
every task finished, and a replayed batch (after a crash or restart) reads the same earlier
version and rewrites the same folder, so the fold is applied exactly once per batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of ``root`` named ``<prefix>...`` whose write finished (``_SUCCESS``), in order."""
    fs, pattern, _ = _fs(spark, f"{root.rstrip('/')}/{prefix}*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(f"{root.rstrip('/')}/{st.getPath().getParent().getName()}" for st in found)


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids whose state version finished writing."""
    return sorted(int(p.rsplit("=", 1)[1]) for p in committed_folders(spark, state_dir, "batch="))


def read_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, state_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{state_dir}/batch={versions[-1]}")


def fold_batch(
    spark: SparkSession,
    state_dir: str,
    batch: DataFrame,
    batch_id: int,
    fold: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Fold one micro-batch into the state and commit it as version ``batch_id``."""
    previous = read_state(spark, state_dir, before=batch_id)
    fold(previous, batch).write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")


def run_fold_stream(
    spark: SparkSession,
    stream: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    fold: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Drain everything available now, folding each micro-batch into the state, then stop."""
    drain(stream, checkpoint_dir, lambda df, bid: fold_batch(spark, state_dir, df, bid, fold))


def drain(stream: DataFrame, checkpoint_dir: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand everything available now to ``write_batch(rows, batch_id)``, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
