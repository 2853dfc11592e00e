"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["flights", "airlines", "airports", "predictions", "calibrators"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
        return v.isoformat().removesuffix("T00:00:00")
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return v.isoformat().removesuffix("T00:00:00")
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, f"{float(v):+.9e}")
        return (2, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def assert_same(spark_df, tables_dir: str, sql: str, tol: float = 1e-9, columns: list[str] | None = None):
    """Multiset equality of rows, with doubles compared to a relative tolerance."""
    expected = duckdb_frame(tables_dir, sql)
    got = spark_df.toPandas()
    cols = columns or list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}; got {list(got.columns)}"
    exp_rows = sorted(_rows(expected, cols), key=_key)
    got_rows = sorted(_rows(got, cols), key=_key)
    assert len(exp_rows) == len(got_rows), f"row count {len(got_rows)} != expected {len(exp_rows)}"
    for e, g in zip(exp_rows, got_rows):
        for c, ev, gv in zip(cols, e, g):
            assert _close(ev, gv, tol), f"column {c}: got {gv!r}, expected {ev!r}; rows {g} vs {e}"
