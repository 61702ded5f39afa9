"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["withdraw_messages", "handler_invocations", "user_profiles", "device_cache", "travel_flags",
          "account_activity", "watchlist", "sanctions_cache", "age_cache", "service_responses", "feature_store",
          "risk_rules"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.8g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> list[str]:
    """Differences between the two results; empty when they hold the same rows."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}")
        return problems
    a, b = rows(spark_df, list(spark_df.columns)), rows(duck_df, list(duck_df.columns))
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if not all(_same(p, q) for p, q in zip(x, y)):
            problems.append(f"first differing row: {x} vs {y}")
            break
    return problems


def _same(p, q) -> bool:
    if isinstance(p, float) and isinstance(q, (float, int)):
        return math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-9)
    return p == q
