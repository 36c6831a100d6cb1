"""Captured API responses: classification, league and team resolution, page plans, unpacking of
player pages into landing lines, and writing the landing files.

The extraction loop of a client (request, check, retry, next page) is replayed as Spark jobs over
the table of captured responses: the deciding attempt of each request is a per-key maximum, page
plans are generated with ``sequence``, and outcomes are joins, so every run is processed at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.records import latest_per_key
from touchline.session import path_exists
from touchline.sources.bronze import let, parsed

PAGE_CAP_TEXT = "Page parameter"


def _errors_present(errors: Column) -> Column:
    text = F.to_json(errors)
    return errors.isNotNull() & ~F.is_variant_null(errors) & ~text.isin("[]", "{}")


def classify(responses: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed body), ``status`` (ok, empty, page_cap, transient, invalid) and
    ``results`` (elements of the response array; NULL for invalid bodies). The body is parsed
    once and every check reads the bound value."""

    def checks(v: Column) -> Column:
        errors = F.variant_get(v, "$.errors", "variant")
        n = F.coalesce(F.size(F.try_variant_get(v, "$.response", "array<variant>")), F.lit(0))
        status = (
            F.when(v.isNull(), "invalid")
            .when(_errors_present(errors) & F.to_json(errors).contains(PAGE_CAP_TEXT), "page_cap")
            .when(_errors_present(errors), "transient")
            .when(n >= 1, "ok")
            .otherwise("empty")
        )
        return F.struct(v.alias("v"), F.when(v.isNotNull(), n).cast("int").alias("results"), status.alias("status"))

    c = responses.withColumn("_c", let(parsed(F.col("body")), checks))
    return c.withColumns(
        {"_v": F.col("_c.v"), "results": F.col("_c.results"), "status": F.col("_c.status")}
    ).drop("_c")


def deciding(responses: DataFrame, keys: list[str]) -> DataFrame:
    """The deciding response per request key: largest attempt, then largest response_id."""
    flat = responses.select("*", *[F.col(f"request.{k}").alias(f"req_{k}") for k in ("name", "country", "league", "season", "team", "page")])
    key_cols = [f"req_{k}" if k != "run_ts" else k for k in keys]
    payload = [c for c in flat.columns if c not in key_cols and c not in ("attempt", "response_id")]
    return latest_per_key(flat, key_cols, ["attempt", "response_id"], payload)


def resolved_leagues(responses: DataFrame) -> DataFrame:
    """One row per league lookup (run, name, country) with the first result's league id."""
    lookups = deciding(responses.filter(F.col("endpoint") == "leagues"), ["run_ts", "name", "country"])
    v = parsed(F.col("body"))
    league_id = F.try_variant_get(v, "$.response[0].league.id", "bigint")
    return lookups.select(
        "run_ts", F.col("req_name").alias("name"), F.col("req_country").alias("country"),
        league_id.alias("league_id"), "response_id",
    ).withColumn("found", F.col("league_id").isNotNull())


def run_leagues(leagues: DataFrame) -> DataFrame:
    """Each run's league: the found lookup with the smallest response id."""
    return leagues.filter("found").groupBy("run_ts").agg(F.min_by("league_id", "response_id").alias("league_id"))


def resolved_teams(responses: DataFrame) -> DataFrame:
    """Distinct team ids of each run's league and season from the deciding team responses."""
    league = run_leagues(resolved_leagues(responses))
    teams = deciding(responses.filter(F.col("endpoint") == "teams"), ["run_ts", "league", "season"])
    matched = teams.join(league, (teams["run_ts"] == league["run_ts"]) & (teams["req_league"] == league["league_id"]))
    elems = matched.select(
        teams["run_ts"], league["league_id"], F.col("req_season").alias("season"),
        F.explode(F.try_variant_get(parsed(F.col("body")), "$.response", "array<variant>")).alias("e"),
    )
    return elems.select(
        "run_ts", "league_id", "season", F.try_variant_get("e", "$.team.id", "bigint").alias("team_id")
    ).filter(F.col("team_id").isNotNull()).distinct()


def player_pages(responses: DataFrame) -> DataFrame:
    """Deciding 'players' responses per (run, team, page) with their status."""
    d = deciding(responses.filter(F.col("endpoint") == "players"), ["run_ts", "team", "page"])
    return classify(d)


def page_plan(responses: DataFrame) -> DataFrame:
    """Pages 1..total per run and team with their outcome: landed, empty, capped, pending, missing."""
    pages = player_pages(responses)
    first = pages.filter(F.col("req_page") == 1).select(
        "run_ts", "req_team",
        F.when(
            F.col("status").isin("ok", "empty"),
            F.try_variant_get("_v", "$.paging.total", "bigint"),
        ).alias("_total"),
        F.col("req_season").alias("_season1"),
    )
    teams = responses.filter(F.col("endpoint") == "players").groupBy(
        "run_ts", F.col("request.team").alias("req_team")
    ).agg(F.max("request.season").alias("_season_any"))
    plan = teams.join(first, ["run_ts", "req_team"], "left").withColumn(
        "total", F.when(F.col("_total") >= 1, F.col("_total")).otherwise(F.lit(1)).cast("int")
    )
    plan = plan.select(
        "run_ts", "req_team", F.coalesce("_season1", "_season_any").alias("season"),
        F.explode(F.sequence(F.lit(1), F.col("total"))).alias("page"),
    )
    outcome = pages.select("run_ts", "req_team", F.col("req_page").alias("page"), "status", "response_id")
    joined = plan.join(outcome, ["run_ts", "req_team", "page"], "left")
    caps = joined.filter(F.col("status") == "page_cap").groupBy("run_ts", "req_team").agg(
        F.min("page").alias("first_cap")
    )
    j = joined.join(caps, ["run_ts", "req_team"], "left")
    capped = F.col("first_cap").isNotNull() & (F.col("page") >= F.col("first_cap"))
    status = (
        F.when(capped, "capped")
        .when(F.col("status") == "ok", "landed")
        .when(F.col("status") == "empty", "empty")
        .when(F.col("status").isin("transient", "invalid"), "pending")
        .otherwise("missing")
    )
    rid = F.when(capped & (F.col("page") > F.col("first_cap")), F.lit(None)).otherwise(F.col("response_id"))
    return j.select(
        "run_ts", F.col("req_team").alias("team_id"), "season", "page", status.alias("status"),
        rid.cast("bigint").alias("response_id"),
    )


def unpack(responses: DataFrame, with_season: bool = False) -> DataFrame:
    """One row per record of every deciding, successful player page, as JSON text."""
    ok = player_pages(responses).filter(F.col("status") == "ok")
    rows = ok.select(
        "run_ts", F.col("req_team").alias("team_id"), F.col("req_page").alias("page"), F.col("req_season").alias("season"),
        F.posexplode(F.try_variant_get("_v", "$.response", "array<variant>")).alias("pos", "e"),
    )
    out = rows.select(
        "run_ts", "team_id", "page", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.to_json("e").alias("record"), "season",
    )
    return out if with_season else out.drop("season")


def file_stamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd_HHmmss")


def landing_lines_from_responses(responses: DataFrame) -> DataFrame:
    """Landing lines of every run: validated league and teams, landed pages only, records of the
    run's league teams and season, one file per (team, page, run)."""
    teams = resolved_teams(responses)
    landed = page_plan(responses).filter(F.col("status") == "landed").select("run_ts", "team_id", "page")
    recs = unpack(responses, with_season=True)
    keep = recs.join(landed, ["run_ts", "team_id", "page"]).join(
        teams.select("run_ts", "team_id", F.col("season").alias("_team_season")), ["run_ts", "team_id"]
    ).filter(F.col("season") == F.col("_team_season"))
    name = F.concat(
        F.lit("team_"), F.col("team_id").cast("string"), F.lit("_page_"), F.col("page").cast("string"),
        F.lit("_"), file_stamp(F.col("run_ts")), F.lit(".json"),
    )
    return keep.select(name.alias("file_name"), "run_ts", "team_id", "page", "line_no", F.col("record").alias("line"))


def run_outcomes(responses: DataFrame) -> DataFrame:
    """Per run: league found, teams found, and pages landed, capped, pending, missing; a run
    without a league or teams is 'failed' and lands nothing."""
    runs = responses.select("run_ts").distinct()
    league = run_leagues(resolved_leagues(responses))
    teams = resolved_teams(responses).groupBy("run_ts").agg(F.count(F.lit(1)).alias("teams"))
    plan = page_plan(responses).groupBy("run_ts").pivot("status", ["landed", "empty", "capped", "pending", "missing"]).count()
    out = runs.join(league, "run_ts", "left").join(teams, "run_ts", "left").join(plan, "run_ts", "left")
    ok = F.col("league_id").isNotNull() & (F.coalesce("teams", F.lit(0)) > 0)
    return out.select(
        "run_ts", "league_id", F.coalesce("teams", F.lit(0)).alias("teams"),
        *[F.coalesce(c, F.lit(0)).alias(f"{c}_pages") for c in ("landed", "empty", "capped", "pending", "missing")],
        F.when(ok, "ok").otherwise("failed").alias("outcome"),
    )


def write_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Write one JSON-lines file per landed page, in a folder that carries its ``file_name``, as
    ingestion expects. Landed files never change: pages that are already there are left alone, so
    writing a run again gives ingestion nothing new."""
    spark = lines.sparkSession
    if path_exists(spark, landing_dir):
        landed = spark.read.text(landing_dir)
        if "file_name" in landed.columns:
            lines = lines.join(landed.select("file_name").distinct(), "file_name", "left_anti")
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("append")
        .partitionBy("file_name")
        .text(landing_dir)
    )
