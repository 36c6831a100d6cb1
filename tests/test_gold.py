import pytest

from touchline.plans import cohorts, league_reports, league_reports_sql

REPORT_CASES = [
    (league_reports.discipline_report, league_reports_sql.DISCIPLINE_REPORT_SQL),
    (league_reports.player_season_totals, league_reports_sql.PLAYER_SEASON_TOTALS_SQL),
    (league_reports.transfer_moves, league_reports_sql.TRANSFER_MOVES_SQL),
    (league_reports.club_nationality_mix, league_reports_sql.CLUB_NATIONALITY_MIX_SQL),
    (league_reports.age_profile_by_league, league_reports_sql.AGE_PROFILE_BY_LEAGUE_SQL),
    (league_reports.nationality_league_presence, league_reports_sql.NATIONALITY_LEAGUE_PRESENCE_SQL),
    (league_reports.club_squad_profile, league_reports_sql.CLUB_SQUAD_PROFILE_SQL),
    (league_reports.top_scorers, league_reports_sql.TOP_SCORERS_SQL),
    (league_reports.per90_leaders_report, league_reports_sql.PER90_LEADERS_SQL),
    (league_reports.goalkeeper_report, league_reports_sql.GOALKEEPER_REPORT_SQL),
    (cohorts.league_position_rankings, league_reports_sql.LEAGUE_POSITION_RANKINGS_SQL),
]


def _fake_bronze(spark, rows):
    """Made-up Bronze rows for the failure paths (ids, names and figures are invented)."""
    from touchline.sources.bronze import bronze_schema

    return spark.createDataFrame(rows, bronze_schema())


def _record(pid, nationality, minutes, league=135):
    import datetime as dt

    stat = {
        "team": {"id": 10, "name": "Alpha"}, "league": {"id": league, "name": "L", "season": 2024, "country": None},
        "games": {"appearences": 10, "lineups": 10, "minutes": minutes, "position": "Attacker", "rating": "7.0"},
    }
    player = {"id": pid, "name": f"Player {pid}", "nationality": nationality}
    ts = dt.datetime(2024, 10, 1, 3, 0, 0)
    return (player, [stat], None, f"team_10_page_1_{pid}.json", ts, ts)


def test_null_player_id_fails_silver_and_reports(spark):
    import pytest
    from touchline.plans import silver as silver_plan

    bronze = _fake_bronze(spark, [_record(1, "Colombia", 1000), _record(None, "Colombia", 1000)])
    with pytest.raises(Exception, match="valid_player_id"):
        silver_plan.checked_silver(bronze).collect()
    with pytest.raises(Exception, match="valid_player_id"):
        silver_plan.build_silver(bronze)
    # A NULL id outside the target league does not stop the run.
    ok = _fake_bronze(spark, [_record(1, "Colombia", 1000), _record(None, "Colombia", 1000, league=137)])
    assert silver_plan.checked_silver(ok).count() == 1
