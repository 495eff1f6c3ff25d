"""Compares a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["sheet_rows", "raw_employment", "population_rows", "state_codes", "landing_log", "load_runs"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _rows(df: pd.DataFrame, cols):
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same_rows(sdf, folder: str, sql: str, rel_tol: float = 1e-9) -> None:
    """Same column names in the same order and the same multiset of rows (doubles within
    ``rel_tol``)."""
    got = sdf.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns)
    a, b = _rows(got, list(got.columns)), _rows(want, list(got.columns))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
