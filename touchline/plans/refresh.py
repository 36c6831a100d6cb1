"""Operational jobs: the daily chain, incremental Silver merges and the month-end ranking replay."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import PipelineConfig
from touchline.functions import round_half_up
from touchline.functions.json import is_blank
from touchline.operators.quality import ExpectationFailed, check_fail_rules, expectation_metrics, write_checked
from touchline.operators.records import latest_per_key
from touchline.plans.gold import cohort_rows, publish_gold, published_counts, qualified, ranked_rows
from touchline.plans.silver import (
    FLAT_COLUMNS,
    ORDER_COLUMNS,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_RULES,
    finish_rows,
    flat_elements,
    silver_candidates,
    store_silver,
)
from touchline.session import path_exists
from touchline.sources.bronze import bronze_schema, is_object, lines_to_records, record_schema
from touchline.sources.schemas import load_schema, widen_schema
from touchline.sources.tables import layer_namespaces, point_table, replace_partition, version_path
from touchline.streaming.state import committed_folders, drain

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LANDING_NAME = r"team_(\d+)_page_(\d+)_(\d{8}_\d{6})\.json$"

# A Bronze folder holds a bulk-loaded part, the part appended by the ingestion stream, of which only
# finished batches are read, and the schema of their records.
BASE, INGESTED, SCHEMA = "base", "ingested", "schema"


def read_bronze(spark: SparkSession, bronze_dir: str, before: int | None = None) -> DataFrame:
    """All Bronze rows: the bulk-loaded part plus every committed ingestion batch (``before`` a batch id,
    if given), in one scan with the stored schema. Rows written before a field was known read it as NULL."""
    paths = [f"{bronze_dir}/{BASE}"] if path_exists(spark, f"{bronze_dir}/{BASE}") else []
    batches = committed_folders(spark, f"{bronze_dir}/{INGESTED}", "batch_")
    paths += [p for p in batches if before is None or int(p.rsplit("_", 1)[1]) < before]
    record = load_schema(spark, f"{bronze_dir}/{SCHEMA}") or record_schema()
    fields = bronze_schema().fields[len(record_schema().fields) :]
    schema = T.StructType([*record.fields, *fields])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def landed_lines(lines: DataFrame) -> DataFrame:
    """``line, _source_file`` of landing lines (``value, _path``). The landing file name
    (``team_<id>_page_<n>_<yyyyMMdd_HHmmss>.json``) is taken from the file's path, so both flat
    files and one folder per landing file are accepted."""
    name = F.regexp_extract(F.col("_path"), r"(team_\d+_page_\d+_\d{8}_\d{6}\.json)", 1)
    return lines.select(F.col("value").alias("line"), name.alias("_source_file"))


def lines_of_new_files(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """The ``lines`` whose file no row of ``bronze`` names as its ``_source_file``. Only that column of
    Bronze is read, and only the names that the lines carry too are kept of it."""
    names = lines.select("_source_file").distinct()
    known = bronze.select("_source_file").join(names, "_source_file", "left_semi").distinct()
    return lines.join(known, "_source_file", "left_anti")


def landing_batch_to_bronze(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Bronze rows from landing lines (``line, _source_file``)."""
    stamp = F.regexp_extract("_source_file", LANDING_NAME, 3)
    src = lines.withColumn("_run_ts", F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd_HHmmss")))
    recs = lines_to_records(src, "line", schema)
    fields = (schema or record_schema()).fieldNames()
    return recs.select(
        *[F.col(f"_rec.{f}").alias(f) for f in fields],
        "_rescued_data",
        "_source_file",
        "_run_ts",
        F.localtimestamp().alias("_ingested_at"),
    )


def quarantine_dir(bronze_dir: str) -> str:
    """The folder beside an ingested Bronze folder that keeps the lines it could not take."""
    return f"{bronze_dir.rstrip('/')}_quarantine"


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``line, _source_file, _ingested_at`` of the landing lines that are neither blank nor one JSON
    object. With the Bronze rows and the blank lines they add up to all landed lines."""
    line = F.coalesce(F.col("line"), F.lit(""))
    return lines.filter(~is_object(line) & ~is_blank(line)).select(
        "line", "_source_file", F.localtimestamp().alias("_ingested_at")
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up a batch's files with a few tasks per core; by default Spark starts one for every file."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ingest_landing(
    spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str, files_per_batch: int = 10_000
) -> None:
    """Append every landing file that Bronze does not hold yet, exactly once, then stop.

    A file is new if no Bronze row names it, however that row came there; the same content under a new
    name is ingested again. Each micro-batch infers the schema of its own new lines only, adds their
    new fields to the stored schema (never changing a stored type), parses the lines with it and writes
    its rows to its own Bronze folder; a replayed batch rewrites that folder, so nothing is lost or
    doubled. Lines that are no JSON object are kept in a quarantine folder beside Bronze."""
    lines = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select("value", F.col("_metadata.file_path").alias("_path"))
    )
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept while the batch runs: opening thousands of small files costs more than all work on their lines.
        # Their scan has a task for every few files; one for each core is enough for what follows.
        landed = landed_lines(batch).persist()
        new = lines_of_new_files(landed, read_bronze(spark, bronze_dir, before=batch_id))
        new = new.coalesce(spark.sparkContext.defaultParallelism).persist()
        try:
            schema = widen_schema(spark, new, f"{bronze_dir}/{SCHEMA}", seed=record_schema(), col="line")
            rejected_lines(new).write.mode("overwrite").parquet(f"{quarantine_dir(bronze_dir)}/batch_{batch_id:09d}")
            landing_batch_to_bronze(new, schema).write.mode("overwrite").parquet(
                f"{bronze_dir}/{INGESTED}/batch_{batch_id:09d}"
            )
        finally:
            new.unpersist()
            landed.unpersist()

    with few_listing_tasks(spark):
        drain(lines, checkpoint_dir, write_batch)


def ingested_bronze(spark: SparkSession, landing_dir: str, bronze_dir: str, root: str) -> DataFrame:
    """Bronze after all new landing files are in. The stream's progress is kept below ``root``."""
    ingest_landing(spark, landing_dir, bronze_dir, f"{root}/checkpoints/bronze")
    return read_bronze(spark, bronze_dir)


SILVER_COMMENT = "Silver: newest poll of each player, club and season in the target league, after all rules."


def daily_refresh(
    spark: SparkSession, landing_dir: str, bronze_dir: str, root: str, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Namespaces, then ingest new landing files, then rebuild Silver, then refresh the reports;
    each step runs only when the previous one succeeded. One row per published table."""
    layer_namespaces(spark, config.env, root)
    bronze = ingested_bronze(spark, landing_dir, bronze_dir, root)
    silver_path = store_silver(bronze, root, config)
    point_table(spark, f"silver_{config.env}.players_cleaned", silver_path, SILVER_COMMENT)
    paths = publish_gold(spark, spark.read.parquet(silver_path), root, config)
    counts = published_counts(spark, {"players_cleaned": silver_path, **paths})
    bronze_count = spark.createDataFrame([("bronze", bronze.count())], "table_name string, row_count bigint")
    return bronze_count.unionByName(counts)


def season_backfill(
    spark: SparkSession, table: str, landing_dir: str, bronze_dir: str, root: str, season: int, config: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Ingest new landing files, then rebuild one ``season`` of the stored Silver ``table``, which is
    partitioned by season, and return the table. The season's rows are written aside and their rules
    counted; only if these hold is its partition replaced. Files of other seasons stay as they are,
    also where new files hold newer figures for them."""
    bronze = ingested_bronze(spark, landing_dir, bronze_dir, root)
    rows = silver_candidates(bronze, config).filter(F.col("season") == season)
    path = version_path(f"{root}/silver/season_{season}")
    write_checked(rows, SILVER_RULES, path, f"{root}/metrics/silver")
    replace_partition(spark, table, spark.read.schema(rows.schema).parquet(path), "season", season)
    return spark.table(table).select(*SILVER_COLUMNS)


# Incremental Silver merge -------------------------------------------------------------------


def silver_state(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Per-key merge state: the newest candidate row of every key with its poll-order columns,
    including keys whose newest row fails the drop rule (they are not in Silver)."""
    return silver_candidates(bronze, config, with_order=True)


def merge_silver_state(state: DataFrame, updates: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Upsert newer Bronze rows into a stored state: only the update rows and the state are read.
    A newer row replaces the stored row of its key; untouched keys stay as they are."""
    new_rows = silver_candidates(updates, config, with_order=True)
    merged = state.select(*new_rows.columns).unionByName(new_rows)
    return latest_per_key(merged, SILVER_KEY, ORDER_COLUMNS, [c for c in SILVER_COLUMNS if c not in SILVER_KEY])


def silver_from_state(state: DataFrame) -> DataFrame:
    """Silver rows of a merge state after the rule checks: fails on a NULL player id, drops rows
    failing the minutes rule (so a key whose newest row is dropped disappears)."""
    metrics = expectation_metrics(state, SILVER_RULES).collect()
    check_fail_rules(metrics, SILVER_RULES)
    return state.filter(F.col("minutes_played") > 0).select(*SILVER_COLUMNS)


# Ranking replay at every month end ----------------------------------------------------------


def ranking_history_rows(bronze: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """The cohort ranking as it stood at each month end, from Bronze rows polled by then.

    Instead of one Silver per month, each key's newest row per month is computed once and carried
    forward until a newer row arrives, which gives every key's Silver row at every month end with
    one pass; ranks are then computed per month end over range-partitioned slices."""
    flat = flat_elements(bronze).filter(F.col("league_id") == F.lit(config.target_league_id))
    nulls = flat.filter(F.col("player_id").isNull()).limit(1).count()
    if nulls:
        raise ExpectationFailed("expectation valid_player_id failed")
    flat = flat.withColumn("month", F.trunc(F.col("_run_ts").cast("date"), "month"))
    monthly = latest_per_key(flat, [*SILVER_KEY, "month"], ORDER_COLUMNS, [c for c in FLAT_COLUMNS if c not in SILVER_KEY])
    last_month = flat.agg(F.max("month").alias("last_month"))
    w = Window.partitionBy(*SILVER_KEY).orderBy("month")
    spans = monthly.withColumn("_next", F.lead("month").over(w)).crossJoin(F.broadcast(last_month))
    until = F.coalesce(F.add_months(F.col("_next"), -1), F.col("last_month"))
    per_month = spans.withColumn("month", F.explode(F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))))
    silver = finish_rows(per_month.drop("_next", "last_month"), ("month",)).filter(F.col("minutes_played") > 0)
    rows = qualified(cohort_rows(silver, config.target_nationality), config.min_minutes)
    ranked = ranked_rows(rows, config, group_by=["month"])
    return ranked.select(
        F.last_day("month").alias("month_end"),
        "performance_rank", "player_name", "team_name", "position", "minutes_played",
        round_half_up("composite_score", 2).alias("composite_score"),
    )


def ranking_history(spark: SparkSession, tables_dir: str, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Month-end replay of the cohort ranking over the Bronze table."""
    from touchline.sources.tables import read_table

    return ranking_history_rows(read_table(spark, tables_dir, "bronze_players"), config)
