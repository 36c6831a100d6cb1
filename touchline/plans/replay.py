"""Replay of all extraction runs: what each would have landed and published, starting from nothing.

Silver after a run holds each key's newest row up to it. So a row counts from its own run until the
next run that brings its key, and adding up what comes and goes gives the size of Silver after every
run in one pass, without building it once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import PipelineConfig
from touchline.functions import clean_key_value
from touchline.operators.records import latest_per_key
from touchline.plans.silver import ORDER_COLUMNS, SILVER_KEY, flat_elements
from touchline.session import fresh_work_dir
from touchline.sources.landing import landing_to_bronze_rows
from touchline.sources.responses import landing_lines_from_responses, run_outcomes
from touchline.sources.tables import read_table


def size_changes(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Per ``run_ts`` by how many rows it changes Silver (``silver``) and the cohort ranking
    (``ranked``), and how many keys without a player id it brings (``nameless``)."""
    flat = flat_elements(bronze).filter(F.col("league_id") == config.target_league_id)
    polls = latest_per_key(flat, [*SILVER_KEY, "_run_ts"], ORDER_COLUMNS[1:], ["minutes_played", "nationality"])
    minutes, cohort = F.col("minutes_played"), F.col("nationality") == clean_key_value(config.target_nationality)
    key = Window.partitionBy(*SILVER_KEY).orderBy("_run_ts")

    def change(holds):
        now = F.when(holds, 1).otherwise(0)
        return now - F.coalesce(F.lag(now).over(key), F.lit(0))

    changes = polls.select(
        F.col("_run_ts").alias("run_ts"),
        change(minutes > 0).alias("silver"),
        change((minutes > 0) & (minutes >= config.min_minutes) & cohort).alias("ranked"),
        F.col("player_id").isNull().cast("int").alias("nameless"),
    )
    return changes.groupBy("run_ts").agg(*[F.sum(c).alias(c) for c in ("silver", "ranked", "nameless")])


def run_log(outcomes: DataFrame, landed: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per run of ``outcomes`` (``run_ts, league_id, outcome``) with what it landed and the sizes
    of the stored tables after it. A run without a league or teams has failed. One that meets a row
    without a player id, its own or an earlier one, is aborted before Silver is stored; one that
    leaves nobody to rank, before the ranking is. A table that isn't stored stays as it was. The
    windows below see one row per run."""
    runs = outcomes.join(landed, "run_ts", "left").join(changes, "run_ts", "left").fillna(0, ["files", "records", "silver", "ranked", "nameless"])
    so_far = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    sizes = runs.withColumns({c: F.sum(c).over(so_far) for c in ("silver", "ranked", "nameless")})
    stores = (F.col("outcome") == "ok") & (F.col("nameless") == 0)
    ranks = stores & (F.col("ranked") > 0)
    kept = lambda c, when: F.coalesce(F.last(F.when(when, F.col(c)), ignorenulls=True).over(so_far), F.lit(0)).cast("long")
    return sizes.select(
        "run_ts",
        F.when(F.col("outcome") != "ok", "failed").when(ranks, "published").otherwise("aborted").alias("status"),
        "league_id", "files", "records",
        kept("silver", stores).alias("silver_rows"),
        kept("ranked", ranks).alias("ranked_rows"),
    )


def replayed(responses: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """The log of all runs in ``responses``, each judged on what it and the runs before it landed."""
    spark, path = responses.sparkSession, fresh_work_dir(responses.sparkSession, "replay")
    landing_lines_from_responses(responses).write.parquet(path)
    lines = spark.read.parquet(path)
    landed = lines.groupBy("run_ts").agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("records"))
    bronze = landing_to_bronze_rows(lines.withColumn("landed_at", F.col("run_ts")))
    outcomes = run_outcomes(responses).select("run_ts", "league_id", "outcome")
    return run_log(outcomes, landed, size_changes(bronze, config))


def replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every captured extraction run landed and published."""
    return replayed(read_table(spark, tables_dir, "api_responses"))
