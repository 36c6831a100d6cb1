"""How far Silver can be trusted, and what a refresh did to it: rows that rest on mistyped values, and
the difference between two states of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import to_int
from touchline.operators.records import explode_records
from touchline.plans.silver import ALL_LEAGUES_KEY, ORDER_COLUMNS, SILVER_COLUMNS, SILVER_KEY, checked_silver
from touchline.sources.tables import read_table

REFRESH_CUTOFF = "2024-11-01 00:00:00"


def rows_on_rescued_values(bronze: DataFrame) -> DataFrame:
    """Per player, club, competition and season whose newest record held mistyped values: that record,
    whether the minutes rule would drop the row, and the minutes of the newest record without any.

    Both records are found in one aggregation, so a key with many polls is reduced before the shuffle."""
    s = explode_records(bronze, "statistics", "s")
    minutes = F.coalesce(to_int("s.games.minutes"), F.lit(0))
    rows = s.select(
        F.col("player.id").alias("player_id"), F.col("s.team.id").alias("team_id"), F.col("s.league.id").alias("league_id"),
        to_int("s.league.season").alias("season"), *ORDER_COLUMNS, minutes.alias("minutes_played"), "_rescued_data",
    ).filter("player_id IS NOT NULL AND league_id IS NOT NULL")
    newest = F.max(F.struct(*ORDER_COLUMNS, "minutes_played", "_rescued_data")).alias("newest")
    good = F.max(F.when(F.col("_rescued_data").isNull(), F.struct(*ORDER_COLUMNS, "minutes_played"))).alias("good")
    found = rows.groupBy(*ALL_LEAGUES_KEY).agg(newest, good).filter("newest._rescued_data IS NOT NULL")
    return found.select(
        *ALL_LEAGUES_KEY,
        F.col("newest._source_file").alias("source_file"),
        F.col("newest._run_ts").alias("run_ts"),
        F.col("newest._rescued_data").alias("rescued_data"),
        "newest.minutes_played",
        (F.col("newest.minutes_played") <= 0).alias("vanishes"),
        F.col("good.minutes_played").alias("last_good_minutes"),
    )


def silver_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose rows differ between two states of Silver: ``added``, ``removed`` or ``changed``, with the
    names of the changed columns. NULLs are equal to each other, in keys as in values."""
    values = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
    row = F.struct(*values).alias("row")
    both = before.select(*SILVER_KEY, row, F.lit(False).alias("new")).unionByName(after.select(*SILVER_KEY, row, F.lit(True).alias("new")))
    pairs = both.groupBy(*SILVER_KEY).agg(
        F.max(F.when(~F.col("new"), F.col("row"))).alias("old"), F.max(F.when(F.col("new"), F.col("row"))).alias("now")
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in values])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    named = pairs.withColumn("change", change)
    none = F.array().cast("array<string>")
    named = named.withColumn("changed_columns", F.when(F.col("change") == "changed", changed).otherwise(none))
    return named.filter("change <> 'changed' OR size(changed_columns) > 0").select(*SILVER_KEY, "change", "changed_columns")


# Jobs over a folder of tables -------------------------------------------------------------


def rescued_value_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of Silver over all competitions that rest on a record with mistyped values."""
    return rows_on_rescued_values(read_table(spark, tables_dir, "bronze_players"))


def refresh_diff(spark: SparkSession, tables_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """What the polls since ``cutoff`` changed in Silver."""
    bronze = read_table(spark, tables_dir, "bronze_players")
    earlier = bronze.filter(F.col("_run_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    return silver_difference(checked_silver(earlier), checked_silver(bronze))
