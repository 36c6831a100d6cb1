"""The live ranking over made-up landing lines that arrive late, broken and in several runs."""

import datetime as dt
import json

import pytest

from touchline.streaming.live_ranking import live_ranking

COLUMNS = "line_id long, file_name string, line_no int, run_ts timestamp_ntz, landed_at timestamp_ntz, line string"


def _line(n, player, day, minutes, goals=5, league=135):
    stats = {"team": {"id": 1, "name": "A"}, "league": {"id": league, "name": "L", "season": 2024}, "goals": {"total": goals},
             "games": {"minutes": minutes, "position": "Attacker", "rating": "7.0"}}
    text = json.dumps({"player": {"id": player, "name": f"P{player}", "nationality": "Colombia"}, "statistics": [stats]})
    run = dt.datetime(2024, 9, day, 3)
    return (n, f"team_1_page_1_{run:%Y%m%d_%H%M%S}.json", n, run, run, text)


def test_ranking_follows_every_batch(spark, tmp_path):
    source, work = str(tmp_path / "lines"), str(tmp_path / "job")

    def land(*rows):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(COLUMNS).parquet(source)  # a new stream each time, as after a restart
        return [(r.performance_rank, r.player_name, r.goals_total) for r in live_ranking(spark, stream, work).collect()]

    broken = (9, "team_1_page_1_20240901_030000.json", 9, dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 1), '{"player": ')
    assert land(_line(1, 1, 5, 800), broken) == []
    assert land(_line(2, 1, 10, 1000), _line(3, 2, 10, 950, goals=9)) == [(1, "P2", 9), (2, "P1", 5)]
    assert land(_line(4, 1, 3, 2000, goals=50)) == [(1, "P2", 9), (2, "P1", 5)]  # late: an older run
    assert land(_line(5, 2, 11, 0), _line(6, None, 12, 90, league=137)) == [(1, "P1", 5)]
    assert [r.raw_line for r in spark.read.parquet(f"{work}/quarantine/batch=*").collect()] == ['{"player": ']
    assert spark.read.parquet(f"{work}/bronze/batch=*").count() == 6
    with pytest.raises(Exception, match="valid_player_id"):
        land(_line(7, None, 13, 90))
