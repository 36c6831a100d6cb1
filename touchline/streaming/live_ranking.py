"""The cohort ranking, kept current while landing lines stream in.

Every micro-batch goes the whole way: malformed lines into quarantine, the others into Bronze, their
newest figures into the stored Silver rows, and a new ranking from these. Each step writes folders of
its own batch, so a batch that is replayed after a stop writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import PipelineConfig
from touchline.plans.gold import ranking_report
from touchline.plans.silver import SILVER_COLUMNS, SILVER_KEY, silver_candidates
from touchline.sources.landing import landing_to_bronze_rows, malformed_lines
from touchline.streaming.buckets import merge_into_buckets, read_buckets
from touchline.streaming.jobs import newest_rows
from touchline.streaming.state import drain, read_state

# Which of two lines is newer. Times of arrival play no part, so a late file changes nothing newer.
LINE_ORDER = ["_run_ts", "_source_file", "_line_no"]


def live_ranking(
    spark: SparkSession, lines: DataFrame, work_dir: str, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Rank everything that the stream ``lines`` (``line_id, file_name, line_no, run_ts, landed_at, line``)
    offers now, or what is new since the last call with this ``work_dir``, and return the newest ranking.

    ``work_dir`` holds ``quarantine``, ``bronze`` and ``ranking`` with a folder ``batch=<id>`` for every
    batch, and the Silver rows in ``silver``. The ranking is empty while nobody has played enough; a row
    of the target league without a player id stops the stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id}"
        malformed_lines(batch).write.mode("overwrite").parquet(f"{work_dir}/quarantine/{folder}")
        landing_to_bronze_rows(batch, F.col("line_no").alias("_line_no")).write.mode("overwrite").parquet(f"{work_dir}/bronze/{folder}")
        bronze = spark.read.parquet(f"{work_dir}/bronze/{folder}")
        rows = silver_candidates(bronze, config, with_order=True, guarded=True, order=LINE_ORDER)
        merge_into_buckets(spark, f"{work_dir}/silver", rows, batch_id, SILVER_KEY, newest_rows(SILVER_KEY, LINE_ORDER))
        silver = read_buckets(spark, f"{work_dir}/silver").filter("minutes_played > 0").select(*SILVER_COLUMNS)
        ranking_report(silver, config, guard=False).write.mode("overwrite").parquet(f"{work_dir}/ranking/{folder}")

    drain(lines, f"{work_dir}/checkpoint", write_batch)
    ranking = read_state(spark, f"{work_dir}/ranking")
    if ranking is None:
        raise ValueError("the stream has not offered any file yet")
    return ranking.orderBy("performance_rank")
