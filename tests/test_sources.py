import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans import extraction, refresh
from touchline.sources import responses
from touchline.sources.schemas import json_scan, merge_schemas, stored_schema
from touchline.sources.tables import read_table


def test_merge_schemas_adds_fields_and_keeps_types(spark):
    old = T.StructType.fromDDL("player STRUCT<id: BIGINT, name: STRING>, statistics ARRAY<STRUCT<games: STRUCT<minutes: BIGINT>>>")
    new = T.StructType.fromDDL(
        "player STRUCT<id: STRING, injured: BOOLEAN>, statistics ARRAY<STRUCT<games: STRUCT<minutes: STRING, rating: STRING>>>, extra BIGINT"
    )
    merged = merge_schemas(old, new)
    assert merged["player"].dataType["id"].dataType == T.LongType()
    assert merged["player"].dataType["injured"].dataType == T.BooleanType()
    games = merged["statistics"].dataType.elementType["games"].dataType
    assert games["minutes"].dataType == T.LongType() and games["rating"].dataType == T.StringType()
    assert merged.fieldNames() == ["player", "statistics", "extra"]


def test_stored_schema_grows_with_new_files(spark, tmp_path):
    # Made-up landing records for the test.
    first = tmp_path / "landing" / "a"
    first.mkdir(parents=True)
    (first / "team_1_page_1_20240101_030000.json").write_text(json.dumps({"player": {"id": 1, "name": "A"}}) + "\n")
    loc = str(tmp_path / "schema")
    s1 = stored_schema(spark, str(tmp_path / "landing"), loc)
    assert "injured" not in s1["player"].dataType.fieldNames()
    second = tmp_path / "landing" / "b"
    second.mkdir()
    (second / "team_1_page_1_20241101_030000.json").write_text(
        json.dumps({"player": {"id": "x", "name": "B", "injured": True}}) + "\n"
    )
    s2 = stored_schema(spark, str(tmp_path / "landing"), loc)
    assert s2["player"].dataType["injured"].dataType == T.BooleanType()
    assert s2["player"].dataType["id"].dataType == T.LongType()
    rows = json_scan(spark, str(tmp_path / "landing"), s2).collect()
    assert len(rows) == 2


def test_landing_files_are_written_once_per_page(spark, sf01, tmp_path):
    lines = extraction.responses_to_landing(spark, sf01)
    out = str(tmp_path / "landing")
    responses.write_landing_files(lines, out)
    responses.write_landing_files(lines, out)  # pages that have landed stay as they are
    back = spark.read.text(out)
    assert back.count() == lines.count()
    pages = lines.select("run_ts", "team_id", "page").distinct().count()
    files = back.select(F.input_file_name()).distinct().count()
    assert files == pages


def test_responses_reach_bronze_once(spark, sf001, tmp_path):
    lines = responses.landing_lines_from_responses(read_table(spark, sf001, "api_responses"))
    landing, bronze, ckpt = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    for _ in range(2):
        responses.write_landing_files(lines, landing)
        refresh.ingest_landing(spark, landing, bronze, ckpt)
    rows = refresh.read_bronze(spark, bronze).select("_source_file", "_run_ts", "player.id", "player.name").collect()
    want = []
    for r in lines.collect():
        player = json.loads(r["line"])["player"]
        want.append((r["file_name"], r["run_ts"].replace(microsecond=0, tzinfo=None), player["id"], player["name"]))
    assert want and sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_ingestion_adds_new_fields_and_never_repeats(spark, tmp_path):
    # Made-up landing records for the test: the second file carries a field the first lacks.
    landing = tmp_path / "landing"
    landing.mkdir()
    rec1 = {"player": {"id": 1, "name": "A", "nationality": "X"}, "statistics": []}
    (landing / "team_1_page_1_20240101_030000.json").write_text(json.dumps(rec1) + "\n\n")
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    refresh.ingest_landing(spark, str(landing), bronze, ckpt)
    assert refresh.read_bronze(spark, bronze).count() == 1
    rec2 = {"player": {"id": 2, "name": "B", "nationality": "Y", "shirt": {"number": 9}}, "statistics": []}
    (landing / "team_1_page_1_20241101_030000.json").write_text(json.dumps(rec2) + "\n")
    refresh.ingest_landing(spark, str(landing), bronze, ckpt)
    refresh.ingest_landing(spark, str(landing), bronze, ckpt)
    rows = {r["player"]["id"]: r for r in refresh.read_bronze(spark, bronze).collect()}
    assert set(rows) == {1, 2}
    assert rows[2]["player"]["shirt"]["number"] == 9 and rows[1]["player"]["shirt"] is None
    assert rows[2]["_source_file"] == "team_1_page_1_20241101_030000.json"
    assert str(rows[2]["_run_ts"]) == "2024-11-01 03:00:00"
