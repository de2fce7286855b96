"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["rain_reports", "gauge_readings", "flood_events", "soil_responses", "scenes",
          "scene_pixels", "file_listing", "patch_rows", "scored_patches"]


def duckdb_frame(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, np.ndarray)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _same(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-7, abs_tol=1e-9):
    """Rows must match one to one by ``key``; numbers compare with a tolerance."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    got_rows = sorted(_rows(got, cols), key=lambda r: _key([r[cols.index(k)] for k in key]))
    exp_rows = sorted(_rows(expected, cols), key=lambda r: _key([r[cols.index(k)] for k in key]))
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_keys = [tuple(r[cols.index(k)] for k in key) for r in got_rows]
    assert len(set(got_keys)) == len(got_keys), "key is not unique in the result"
    for g, e in zip(got_rows, exp_rows):
        for c, a, b in zip(cols, g, e):
            assert _same(a, b, rel, abs_tol), (c, g, e)
