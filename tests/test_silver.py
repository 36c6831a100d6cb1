import pytest

from touchline.plans import silver
from touchline.plans import silver_sql

from .oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_bronze_to_silver_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(silver.bronze_to_silver(spark, d), d, silver_sql.BRONZE_TO_SILVER_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_silver_all_leagues_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(silver.silver_all_leagues(spark, d), d, silver_sql.SILVER_ALL_LEAGUES_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_metrics_and_violations_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(silver.expectation_metrics_report(spark, d), d, silver_sql.EXPECTATION_METRICS_SQL)
    assert_matches(silver.rule_violations(spark, d), d, silver_sql.RULE_VIOLATIONS_SQL)


def test_silver_schema(spark, sf001):
    df = silver.bronze_to_silver(spark, sf001)
    assert df.columns == silver.SILVER_COLUMNS
    types = dict(df.dtypes)
    assert types["player_id"] == "bigint" and types["rating"] == "float" and types["season"] == "int"
    assert types["minutes_per_goal"] == "float"
