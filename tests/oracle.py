"""Compare a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from termsight.plans import reference_sql

TABLES = ["campaign_contacts", "prospect_contacts", "scoring_requests", "contact_csv_lines", "campaigns"]


def duckdb_result(data_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(reference_sql.load(name)).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6)
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def canonical_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches(spark_df, data_dir: str, name: str, tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, name)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = canonical_rows(got, list(got.columns))
    w = canonical_rows(want, list(got.columns))
    assert len(g) == len(w), f"{name}: {len(g)} rows, reference {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (name, a, b)
            else:
                assert x == y, (name, a, b)
