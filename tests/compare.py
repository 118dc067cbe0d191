"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "site_registry",
    "aq_readings",
    "reading_json",
    "raster_grids",
    "raster_axes",
    "raster_cells",
    "raster_files",
    "city_bounds",
    "json_exports",
    "registry_sheets",
    "town_grids",
    "town_axes",
    "town_cells",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_only(tables_dir: str, tables) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with only the named tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet/*.parquet')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, digits: int = 12):
    cols = spark_df.columns
    got = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    dcols = rel.columns
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
