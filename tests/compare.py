"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["readings", "sites", "legacy_lines", "forecast_requests", "holidays",
          "weather_conditions", "hour_profile", "forecast_factors"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, rel=1e-9, abs_=1e-9):
    """Spark rows equal the SQL rows as multisets, doubles within tolerance."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
