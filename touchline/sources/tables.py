"""Stored tables: read a named table, publish a result as a commented table, create layer schemas.

Tables are Parquet under a folder the caller chooses, registered in the session catalog as
external tables. Publishing writes a new version folder first and only then points the catalog
entry at it, so readers never see a half-written table; a group of tables can be swapped together.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def layer_namespaces(spark: SparkSession, env: str, root: str) -> list[str]:
    """Create one database per layer (bronze, silver, gold) if missing; safe to call again."""
    names = []
    for layer in ("bronze", "silver", "gold"):
        db = f"{layer}_{env}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{db}.db'")
        names.append(db)
    return names


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def version_path(table_root: str) -> str:
    """A fresh version folder below ``table_root``."""
    return f"{table_root.rstrip('/')}/v_{uuid.uuid4().hex}"


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` to a fresh version folder below ``table_root`` and return its path."""
    path = version_path(table_root)
    df.write.mode("errorifexists").parquet(path)
    return path


def point_table(spark: SparkSession, name: str, path: str, comment: str) -> None:
    """Register (or re-point) catalog table ``name`` at ``path`` with a table comment."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"COMMENT ON TABLE {name} IS '{_sql_text(comment)}'")


def materialize_table(spark: SparkSession, df: DataFrame, name: str, comment: str, table_root: str) -> str:
    """Store one result as a named, commented table and return the folder it lives in."""
    path = write_version(df, table_root)
    point_table(spark, name, path, comment)
    return path


def create_partitioned(spark: SparkSession, df: DataFrame, name: str, column: str, path: str) -> None:
    """Store ``df`` at ``path`` as the new table ``name``, with one folder per value of ``column``."""
    df.write.partitionBy(column).option("path", path).saveAsTable(name)


def replace_partition(spark: SparkSession, name: str, rows: DataFrame, column: str, value: int) -> None:
    """Make ``rows``, which all have ``value`` in ``column``, the whole partition of table ``name``. It is
    emptied if there are none. Other partitions are neither read nor written."""
    others = [f"`{c}`" for c in spark.table(name).columns if c != column]
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {int(value)}) SELECT {', '.join(others)} FROM {{rows}}", rows=rows
    )


def publish_together(
    spark: SparkSession,
    results: Mapping[str, tuple[DataFrame, str]],
    root: str,
) -> dict[str, str]:
    """Write every ``name -> (df, comment)`` first, then re-point all catalog entries.
    If any write fails no table is changed, and if re-pointing fails all tables point where they did. The writes run as concurrent Spark jobs, so small
    tables share the cluster instead of queueing behind each other."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, (df, _) = item
        return name, write_version(df, f"{root.rstrip('/')}/{name.replace('.', '/')}")

    with ThreadPoolExecutor(max_workers=max(1, len(results))) as pool:
        paths = dict(pool.map(write, results.items()))
    before = {name: table_location(spark, name) for name in results}
    moved = []
    try:
        for name, (_, comment) in results.items():
            moved.append(name)
            point_table(spark, name, paths[name], comment)
    except Exception:
        for name in moved:
            if before[name]:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{before[name]}'")
                spark.sql(f"REFRESH TABLE {name}")
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")  # external: its files stay
        raise
    return paths


def _table_detail(spark: SparkSession, name: str, detail: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == detail).collect()
    return rows[0]["data_type"] if rows else None


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table points at, or None if there is no such table."""
    return _table_detail(spark, name, "Location") if spark.catalog.tableExists(name) else None


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment stored on a catalog table, or None."""
    return _table_detail(spark, name, "Comment")
