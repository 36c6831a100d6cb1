"""Reports on what changed: between seasons, between two states of Silver, and through mistyped values."""

import pytest

from touchline.plans import season_changes, season_changes_sql, silver, silver_changes, silver_changes_sql
from touchline.sources.tables import read_table

from .oracle import assert_matches

CASES = {
    "turnover": (season_changes.club_squad_turnover, season_changes_sql.CLUB_SQUAD_TURNOVER_SQL),
    "progress": (season_changes.player_season_progress, season_changes_sql.PLAYER_SEASON_PROGRESS_SQL),
    "rescued": (silver_changes.rescued_value_impact, silver_changes_sql.RESCUED_VALUE_IMPACT_SQL),
    "refresh": (silver_changes.refresh_diff, silver_changes_sql.REFRESH_DIFF_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_matches_sql(spark, request, case, folder):
    d = request.getfixturevalue(folder)
    job, sql = CASES[case]
    assert_matches(job(spark, d), d, sql)


def _season_rows(spark, rows):
    """Made-up rows: player, club, season, minutes, goals, rating."""
    return spark.createDataFrame(
        [(p, t, s, m, g, 0, r) for p, t, s, m, g, r in rows],
        "player_id long, team_id long, season int, minutes_played int, goals_total int, assists_total int, rating float",
    )


def test_squads_hold_players_who_moved_during_a_season(spark):
    rows = [(1, 10, 2023, 900, 0, None), (1, 10, 2024, 100, 0, None), (1, 20, 2024, 800, 0, None), (2, 10, 2023, 300, 0, None)]
    rows += [(3, 20, 2023, 90, 0, None), (4, 10, 2024, 0, 0, None), (5, None, 2024, 90, 0, None)]
    got = {(r.team_id, r.season): tuple(r)[2:] for r in season_changes.squad_turnover(_season_rows(spark, rows)).collect()}
    assert got == {(10, 2024): (1, 1, 0, 1, 75.0), (20, 2024): (1, 0, 1, 1, 0.0)}


def test_progress_adds_up_clubs_and_skips_missing_ratings(spark):
    rows = [(1, 10, 2023, 900, 10, 6.0), (1, 10, 2024, 600, 5, 7.0), (1, 20, 2024, 300, 5, None), (2, 10, 2022, 900, 1, 7.0)]
    rows += [(2, 10, 2024, 900, 1, 7.0), (3, 10, 2023, 899, 1, 7.0), (3, 10, 2024, 900, 1, 7.0)]
    got = season_changes.season_progress(_season_rows(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(1, 2024, 900, 900, 1.0, 1.0, 0.0, 7.0, 6.0, 1.0)]


def test_difference_accounts_for_every_row(spark, sf01):
    bronze = read_table(spark, sf01, "bronze_players")
    changes = [r.change for r in silver_changes.refresh_diff(spark, sf01).collect()]
    before = silver.checked_silver(bronze.filter("_run_ts < TIMESTAMP_NTZ '2024-11-01 00:00:00'")).count()
    assert before + changes.count("added") - changes.count("removed") == silver.checked_silver(bronze).count()
