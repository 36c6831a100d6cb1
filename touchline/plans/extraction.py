"""Jobs over the captured API responses of the extraction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import fresh_work_dir
from touchline.sources import responses as r
from touchline.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response with its status and result count."""
    return r.classify(_responses(spark, tables_dir)).select("response_id", "run_ts", "endpoint", "status", "results")


def resolve_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League id of every league lookup, taking the first result."""
    return r.resolved_leagues(_responses(spark, tables_dir)).select("run_ts", "name", "country", "league_id", "found")


def resolve_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of each run's resolved league and season."""
    return r.resolved_teams(_responses(spark, tables_dir)).select("run_ts", "league_id", "season", "team_id")


def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per run and team with their final outcome."""
    return r.page_plan(_responses(spark, tables_dir))


def unpack_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player records of every deciding successful page."""
    return r.unpack(_responses(spark, tables_dir))


def responses_to_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines built from the captured responses of every run, also written as one file per
    landed page to a new folder of landing files."""
    lines = r.landing_lines_from_responses(_responses(spark, tables_dir))
    r.write_landing_files(lines, fresh_work_dir(spark, "landing"))
    return lines


def extraction_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: league and teams found, page outcomes and whether the run failed."""
    return r.run_outcomes(_responses(spark, tables_dir))


def response_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses, distinct requests and retries per run, endpoint and status."""
    c = r.classify(_responses(spark, tables_dir))
    return c.groupBy("run_ts", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("request").alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
