"""Streaming jobs over Bronze (or landing lines) arriving as Parquet files in a folder.

Each job folds micro-batches into stored state (``streaming.buckets``, ``streaming.state``), so batch boundaries,
stops and restarts never change the final result, and the stream checkpoint records progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import PipelineConfig
from touchline.operators.quality import expectation_metrics
from touchline.operators.records import latest_per_key
from touchline.operators.sequence import max_before
from touchline.plans.silver import (
    ALL_LEAGUES_KEY,
    ORDER_COLUMNS,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_RULES,
    all_league_candidates,
    silver_candidates,
)
from touchline.streaming.buckets import read_buckets, run_bucket_stream
from touchline.streaming.state import read_state, run_fold_stream


def _stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def newest_rows(keys: list[str], order: Sequence[str] = ORDER_COLUMNS):
    """Merge that keeps the newest row of every key."""

    def merge(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if stored is None else stored.unionByName(rows)
        return latest_per_key(both, keys, order, [c for c in both.columns if c not in [*keys, *order]])

    return merge


# Silver kept current by upserts -------------------------------------------------------------


def silver_upsert_stream(
    spark: SparkSession, bronze_dir: str, work_dir: str, schema: T.StructType,
    config: PipelineConfig = PipelineConfig(), files_per_batch: int | None = None,
) -> DataFrame:
    """Run (or resume) the stream and return stored Silver: newest rows passing the drop rule.

    The state also keeps keys whose newest row fails that rule, so a late-arriving older poll can never
    bring them back. A row of the target league without a player id stops the stream."""
    state_dir, ckpt = f"{work_dir}/state", f"{work_dir}/checkpoint"
    run_bucket_stream(
        spark, _stream(spark, bronze_dir, schema, files_per_batch), state_dir, ckpt,
        lambda batch: silver_candidates(batch, config, with_order=True, guarded=True), SILVER_KEY, newest_rows(SILVER_KEY),
    )
    return read_buckets(spark, state_dir).filter(F.col("minutes_played") > 0).select(*SILVER_COLUMNS)


def rule_counts_stream(
    spark: SparkSession, bronze_dir: str, work_dir: str, schema: T.StructType,
    config: PipelineConfig = PipelineConfig(), files_per_batch: int | None = None,
) -> DataFrame:
    """Quality-rule counts over the current candidate rows (newest row per key)."""
    state_dir, ckpt = f"{work_dir}/state", f"{work_dir}/checkpoint"
    run_bucket_stream(
        spark, _stream(spark, bronze_dir, schema, files_per_batch), state_dir, ckpt,
        lambda batch: silver_candidates(batch, config, with_order=True), SILVER_KEY, newest_rows(SILVER_KEY),
    )
    return expectation_metrics(read_buckets(spark, state_dir), SILVER_RULES)


def team_totals_stream(
    spark: SparkSession, bronze_dir: str, work_dir: str, schema: T.StructType, files_per_batch: int | None = None,
) -> DataFrame:
    """Club totals per competition and season from each player's newest figures."""
    state_dir, ckpt = f"{work_dir}/state", f"{work_dir}/checkpoint"
    columns = [*ALL_LEAGUES_KEY, "goals_total", "minutes_played", *ORDER_COLUMNS]
    run_bucket_stream(
        spark, _stream(spark, bronze_dir, schema, files_per_batch), state_dir, ckpt,
        lambda batch: all_league_candidates(batch, with_order=True).select(*columns), ALL_LEAGUES_KEY, newest_rows(ALL_LEAGUES_KEY),
    )
    state = read_buckets(spark, state_dir).filter(F.col("player_id").isNotNull())
    return state.groupBy("team_id", "league_id", "season").agg(
        F.countDistinct("player_id").alias("players"),
        F.sum("goals_total").cast("bigint").alias("goals"),
        F.sum("minutes_played").cast("bigint").alias("minutes"),
    )


def first_seen_stream(
    spark: SparkSession, bronze_dir: str, work_dir: str, schema: T.StructType, files_per_batch: int | None = None,
) -> DataFrame:
    """Each player's first poll, its smallest source file, and the number of distinct polls."""
    state_dir, ckpt = f"{work_dir}/state", f"{work_dir}/checkpoint"
    keys = ["player_id", "_run_ts"]

    def polls(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("player.id").isNotNull()).select(F.col("player.id").alias("player_id"), "_run_ts", "_source_file")

    def merge(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if stored is None else stored.unionByName(rows)
        return both.groupBy(*keys).agg(F.min("_source_file").alias("_source_file"))

    run_bucket_stream(spark, _stream(spark, bronze_dir, schema, files_per_batch), state_dir, ckpt, polls, keys, merge)
    return read_buckets(spark, state_dir).groupBy("player_id").agg(
        F.min("_run_ts").alias("first_run_ts"),
        F.min_by("_source_file", F.struct("_run_ts", "_source_file")).alias("first_source_file"),
        F.count(F.lit(1)).alias("polls"),
    )


# Landing lines counted per run day with a watermark ------------------------------------------

WATERMARK_DELAY_DAYS = 2


def _daily_fold(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Lines of one arrival-ordered batch: W = newest run_ts seen strictly before each line (from
    earlier batches and earlier lines of this batch); a line is late when its day closed, i.e.
    window_start + 1 day <= W - 2 days."""
    order = [F.col("landed_at").asc(), F.col("line_id").asc()]
    b = max_before(batch.select("line_id", "landed_at", "run_ts", "file_name"), order, "run_ts", "_w")
    w = F.col("_w")
    if state is not None:  # one row, joined as a column: timestamps never pass through the driver's time zone
        b = b.crossJoin(F.broadcast(state.agg(F.max("max_run_ts").alias("_w_before"))))
        w = F.greatest("_w", "_w_before")
    day = F.date_trunc("DAY", F.col("run_ts")).cast("timestamp_ntz")
    late = (day + F.expr("INTERVAL 1 DAY")) <= (w - F.expr(f"INTERVAL {WATERMARK_DELAY_DAYS} DAYS"))
    flagged = b.withColumns({"window_start": day, "_late": F.coalesce(late, F.lit(False))})
    rows = flagged.groupBy("window_start", "file_name").agg(
        F.count_if(~F.col("_late")).alias("counted_lines"),
        F.count_if("_late").alias("late_lines"),
        F.max("run_ts").alias("max_run_ts"),
    )
    if state is None:
        return rows
    return state.unionByName(rows).groupBy("window_start", "file_name").agg(
        F.sum("counted_lines").alias("counted_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.max("max_run_ts").alias("max_run_ts"),
    )


def daily_landing_counts_stream(
    spark: SparkSession, landing_dir: str, work_dir: str, schema: T.StructType, files_per_batch: int | None = None,
) -> DataFrame:
    """Per run day: counted lines, late lines and files among counted lines."""
    state_dir, ckpt = f"{work_dir}/state", f"{work_dir}/checkpoint"
    run_fold_stream(spark, _stream(spark, landing_dir, schema, files_per_batch), state_dir, ckpt, _daily_fold)
    state = read_state(spark, state_dir)
    return state.groupBy("window_start").agg(
        F.sum("counted_lines").cast("bigint").alias("lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
        F.count_if(F.col("counted_lines") > 0).alias("files"),
    )


def daily_landing_counts(landing: DataFrame) -> DataFrame:
    """The same counts computed in one batch over the whole table (the stream's final state)."""
    state = _daily_fold(None, landing)
    return state.groupBy("window_start").agg(
        F.sum("counted_lines").cast("bigint").alias("lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
        F.count_if(F.col("counted_lines") > 0).alias("files"),
    )
