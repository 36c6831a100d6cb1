import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from touchline.operators.sequence import max_before
from touchline.plans import refresh, silver
from touchline.sources.tables import read_table
from touchline.streaming import jobs

from .oracle import duck


def _brute_daily_counts(d):
    rows = duck(d, "SELECT line_id, landed_at, run_ts, file_name FROM landing_lines ORDER BY landed_at, line_id")
    w = None
    lines, late, files = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows.itertuples(index=False):
        run = r.run_ts.to_pydatetime()
        day = dt.datetime(run.year, run.month, run.day)
        if w is not None and day + dt.timedelta(days=1) <= w - dt.timedelta(days=2):
            late[day] += 1
            lines[day] += 0
        else:
            lines[day] += 1
            files[day].add(r.file_name)
        w = run if w is None else max(w, run)
    return {day: (lines[day], late[day], len(files[day])) for day in lines}


def test_daily_landing_counts_match_brute_force(spark, sf01):
    got = {r["window_start"]: (r["lines"], r["late_lines"], r["files"])
           for r in jobs.daily_landing_counts(read_table(spark, sf01, "landing_lines")).collect()}
    assert got == _brute_daily_counts(sf01)


def test_max_before_gathers_no_whole_slices(spark):
    values = [None, 3, 1, None, 7, 2, 7, 9, 4, None, 12, 5] * 5
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v int")
    found = max_before(rows, [F.col("k").asc()], "v", "before", num_slices=4)
    want = [max((v for v in values[:k] if v is not None), default=None) for k in range(len(values))]
    assert [r.before for r in found.orderBy("k").collect()] == want
    # One window runs over the rows, one over the slices' maxima; none needs a slice as a whole.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2 and "unboundedfollowing" not in plan


def test_stream_upsert_equals_rebuild(spark, sf01, tmp_path):
    bronze = read_table(spark, sf01, "bronze_players")
    src = str(tmp_path / "src")
    # Arrival in three ranges of ingestion time, with a restart of the stream after each.
    ranged = bronze.repartitionByRange(3, "_ingested_at").withColumn("_c", F.spark_partition_id())
    ranged.write.partitionBy("_c").parquet(str(tmp_path / "staged"))
    result = None
    for i in range(3):
        part = tmp_path / "staged" / f"_c={i}"
        if part.exists():
            spark.read.parquet(str(part)).write.mode("append").parquet(src)
        result = jobs.silver_upsert_stream(spark, src, str(tmp_path / "job"), bronze.schema)
    rebuilt = silver.bronze_to_silver(spark, sf01)
    assert result.subtract(rebuilt).count() == 0 and rebuilt.subtract(result).count() == 0
    counts = jobs.rule_counts_stream(spark, src, str(tmp_path / "rules"), bronze.schema)
    assert sorted(counts.collect()) == sorted(silver.expectation_metrics_report(spark, sf01).collect())


def test_incremental_merge_equals_rebuild(spark, sf01):
    bronze = read_table(spark, sf01, "bronze_players")
    cutoff = F.lit("2024-11-01 00:00:00").cast("timestamp_ntz")
    state = refresh.silver_state(bronze.filter(F.col("_run_ts") < cutoff))
    merged = refresh.merge_silver_state(state, bronze.filter(F.col("_run_ts") >= cutoff))
    out = refresh.silver_from_state(merged)
    rebuilt = silver.bronze_to_silver(spark, sf01)
    assert out.subtract(rebuilt).count() == 0 and rebuilt.subtract(out).count() == 0
