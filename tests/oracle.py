"""Run a library SQL file in DuckDB over Parquet tables and compare with Spark output."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb

TABLES = ["ratings", "rating_lines", "point_lines", "libsvm_lines", "dense_points",
          "sparse_points", "user_factors", "item_factors", "linear_weights", "events",
          "embeddings", "lineitem"]


def sql_text(name: str) -> str:
    return resources.files("trainyard.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return _close(float(a), float(b), rel, abs_)
    return a == b


def assert_matches(spark_df, name: str, tables_dir: str, rel: float = 1e-6):
    """Spark result equals the DuckDB result of ``sql/<name>.sql`` as a multiset of rows."""
    cols, expected = run_sql(sql_text(name), tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    exp_s = sorted(expected, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    for g, e in zip(got_s, exp_s):
        assert all(_close(_x(a), _x(b), rel) for a, b in zip(g, e)), (g, e)


def _x(v):
    if hasattr(v, "item"):
        return v.item()
    return v
