"""Helpers for tests: where the tables are, and how a job compares with SQL over them."""

import datetime
import math
import os

import duckdb

TABLES = ["parcels", "sku_sheets", "costed_packages", "quote_requests", "dispatch_scenarios", "sheet_cells",
          "production_orders"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return round(v, 4) + 0.0
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return v
    return repr(tuple(k(v) for v in row))


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def assert_same_rows(spark_df, sql: str, base_dir: str, columns=None):
    """The Spark job and the reference SQL give the same multiset of rows (floats to 6 decimals)."""
    columns = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in columns) for r in spark_df.collect()])
    con = duck(base_dir)
    rel = con.sql(sql)
    names = rel.columns
    want = rows_of([tuple(dict(zip(names, r))[c] for c in columns) for r in rel.fetchall()])
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
