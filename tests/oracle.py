"""Compare a Spark result with independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["leagues", "clubs", "api_responses", "landing_lines", "bronze_players"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, tables_dir: str, sql: str, rel: float = 1e-6) -> None:
    """Same columns, same multiset of rows (floats compared with a relative tolerance)."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
