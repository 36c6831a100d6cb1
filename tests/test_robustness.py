"""Lines that are almost JSON, long chains of clubs, one scan per guard, and publishing all or none."""

import pytest
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components, weighted_pagerank
from touchline.operators.quality import Rule, with_fail_guard
from touchline.plans import refresh
from touchline.sources import tables
from touchline.sources.bronze import lines_to_records, parsed

GOOD = '{"player": {"id": 1}, "statistics": []}'
# Made-up lines: good ones with white space around them, then broken ones.
ACCEPTED = [GOOD, GOOD + "\t", GOOD + "\r", GOOD + "\n", " " + GOOD]
REJECTED = [GOOD + " " + GOOD, GOOD + GOOD, GOOD + "," + GOOD, GOOD + " junk}", GOOD + "] junk", GOOD[:-3], "[1]", "7", "<html>"]


def test_a_line_is_one_json_object(spark):
    rows = spark.createDataFrame([(x,) for x in ACCEPTED + REJECTED], "line string")
    got = {r["line"] for r in rows.filter(parsed(F.col("line")).isNotNull()).collect()}
    assert got == set(ACCEPTED)


def test_records_are_read_once_and_nested_texts_rescued(spark):
    # Made-up names: the first two are plain text that looks like JSON, the others have the wrong kind.
    names = ['"{a}"', '"[a"', '{"a": 1}', '["a"]']
    lines = ['{"player": {"id": 1, "name": %s}, "statistics": []}' % n for n in names]
    records = lines_to_records(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert {r["_rescued_data"] for r in records.collect()} == {None, *lines[2:]}
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_every_landed_line_is_accounted_for(spark, tmp_path):
    landing, bronze = tmp_path / "landing", str(tmp_path / "bronze")
    landing.mkdir()
    lines = [GOOD, GOOD + "\t", "", "  ", *REJECTED]
    (landing / "team_1_page_1_20240101_030000.json").write_text("\n".join(lines))
    refresh.ingest_landing(spark, str(landing), bronze, str(tmp_path / "ckpt"))
    kept = refresh.read_bronze(spark, bronze).count()
    rejected = {r["line"] for r in spark.read.parquet(f"{refresh.quarantine_dir(bronze)}/batch_*").collect()}
    assert kept == 2 and rejected == set(REJECTED)


def test_a_long_chain_is_one_component(spark):
    n = 1000
    order = [(i * 617) % n for i in range(n)]
    rows = [(order[i], i) for i in range(n)] + [(order[i + 1], i) for i in range(n - 1)] + [(5000, 9000)]
    members = spark.createDataFrame(rows, "node long, group long")
    got = {r["node"]: r["component"] for r in connected_components(members.select("node"), members).collect()}
    assert got == {**{i: 0 for i in range(n)}, 5000: 5000}


def test_pagerank_of_unlinked_nodes_is_empty(spark):
    assert weighted_pagerank(spark.createDataFrame([(1, 1), (2, 2)], "node long, group long")).count() == 0


def test_guard_reads_its_input_once(spark, tmp_path):
    spark.createDataFrame([(1,), (None,)], "id long").write.parquet(str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    guarded = with_fail_guard(rows, [Rule("valid_id", "id IS NOT NULL", "fail")])
    assert guarded._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    with pytest.raises(Exception, match="valid_id"):
        guarded.collect()


def test_publishing_is_all_or_none(spark, tmp_path, monkeypatch):
    one, two = (spark.range(n) for n in (1, 2))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS publishing LOCATION '{tmp_path}/db'")
    names = ("publishing.a", "publishing.b")
    tables.publish_together(spark, {n: (one, "first") for n in names}, str(tmp_path / "out"))
    point = tables.point_table

    def failing(session, name, path, comment):
        if name == names[1]:
            raise RuntimeError("stopped halfway")
        point(session, name, path, comment)

    monkeypatch.setattr(tables, "point_table", failing)
    with pytest.raises(RuntimeError):
        tables.publish_together(spark, {n: (two, "second") for n in names}, str(tmp_path / "out"))
    assert [spark.table(n).count() for n in names] == [1, 1]
    assert tables.table_comment(spark, names[1]) == "first"
    spark.sql("DROP DATABASE publishing CASCADE")
