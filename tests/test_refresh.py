"""Ingestion against what Bronze holds already, reading many batches, and rebuilding one season."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from touchline.operators.quality import ExpectationFailed
from touchline.plans import refresh, silver
from touchline.sources.tables import create_partitioned


def _land(folder, player, season, minutes, stamp="20250101_030000", league=135, team=10):
    """One made-up landing file with one record."""
    folder.mkdir(exist_ok=True)
    stats = {"team": {"id": team, "name": "A"}, "league": {"id": league, "name": "L", "season": season}, "games": {"minutes": minutes}}
    name = f"team_{team}_page_{player or 0}_{stamp}.json"
    (folder / name).write_text(json.dumps({"player": {"id": player, "name": "P"}, "statistics": [stats]}) + "\n")
    return name


def test_files_that_bronze_names_are_not_ingested_again(spark, tmp_path):
    landing, bronze = tmp_path / "landing", str(tmp_path / "bronze")
    names = [_land(landing, p, 2024, 90) for p in (1, 2, 3)]
    refresh.ingest_landing(spark, str(landing), bronze, str(tmp_path / "first"))
    shutil.move(f"{bronze}/{refresh.INGESTED}/batch_000000000", f"{bronze}/{refresh.BASE}")  # loaded by other means
    names.append(_land(landing, 4, 2024, 90))
    for checkpoint in ("second", "second", "third"):  # also without memory of earlier runs
        refresh.ingest_landing(spark, str(landing), bronze, str(tmp_path / checkpoint), files_per_batch=2)
        assert sorted(r._source_file for r in refresh.read_bronze(spark, bronze).collect()) == sorted(names)


def test_many_batches_are_one_scan(spark, tmp_path):
    landing, bronze = tmp_path / "landing", tmp_path / "bronze"
    _land(landing, 1, 2024, 90)
    refresh.ingest_landing(spark, str(landing), str(bronze), str(tmp_path / "ckpt"))
    first = bronze / refresh.INGESTED / "batch_000000000"
    for i in range(1, 500):
        shutil.copytree(first, first.with_name(f"batch_{i:09d}"))
    (first.with_name("batch_000000499") / "_SUCCESS").unlink()  # not finished
    rows = refresh.read_bronze(spark, str(bronze))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan
    assert rows.count() == 499


def _files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_backfill_touches_one_season(spark, tmp_path):
    landing, bronze, root = tmp_path / "landing", str(tmp_path / "bronze"), str(tmp_path / "root")
    for player, season in ((1, 2023), (1, 2024), (2, 2024), (3, None)):
        _land(landing, player, season, 500, stamp=f"202401{player:02d}_03000{(season or 0) % 10}")
    refresh.ingest_landing(spark, str(landing), bronze, str(tmp_path / "first"))
    create_partitioned(spark, silver.checked_silver(refresh.read_bronze(spark, bronze)), "backfilled", "season", f"{root}/table")
    others = {p: t for p, t in _files(f"{root}/table").items() if "season=2024" not in str(p)}
    _land(landing, 1, 2023, 999)  # newer figures of the other season
    _land(landing, 2, 2024, 0, team=10, stamp="20250102_030000")  # no minutes left
    _land(landing, 4, 2024, 700)
    want = [(1, 2023, 500), (1, 2024, 500), (3, None, 500), (4, 2024, 700)]
    for _ in range(2):
        table = refresh.season_backfill(spark, "backfilled", str(landing), bronze, root, 2024)
        assert table.columns == silver.SILVER_COLUMNS
        assert sorted(((r.player_id, r.season, r.minutes_played) for r in table.collect()), key=str) == sorted(want, key=str)
        assert others.items() <= _files(f"{root}/table").items()
    one = spark.table("backfilled").filter("season = 2024")
    assert one.count() == 2 and len(one.inputFiles()) < len(spark.table("backfilled").inputFiles())
    _land(landing, None, 2023, 10)  # does not concern this season
    refresh.season_backfill(spark, "backfilled", str(landing), bronze, root, 2024)
    _land(landing, None, 2024, 10, stamp="20250103_030000")
    with pytest.raises(ExpectationFailed, match="valid_player_id"):
        refresh.season_backfill(spark, "backfilled", str(landing), bronze, root, 2024)
    assert spark.table("backfilled").count() == 4
    counts = spark.read.parquet(f"{root}/metrics/silver").filter(F.col("rule") == "valid_player_id")
    assert sorted(r.failed for r in counts.collect()) == [0, 0, 0, 1]
    spark.sql("DROP TABLE backfilled")
