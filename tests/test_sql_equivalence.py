"""Each batch query equals its plain-SQL definition run by DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from lampwatch.plans import duckdb_sql, queries

TABLES = ["lamp_readings", "lamp_payloads", "lamp_devices", "prediction_log", "training_runs"]
NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(duckdb_sql)
               if n.endswith("_SQL") and hasattr(queries, n[: -len("_SQL")].lower()))


@pytest.fixture(scope="module")
def con(small):
    c = duckdb.connect()
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t)}.parquet')")
    return c


def _cell(x):
    if isinstance(x, (dt.date, dt.datetime, pd.Timestamp)):
        return pd.Timestamp(x)
    if isinstance(x, dict):
        return tuple(sorted(x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(x)
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT:
        return None
    return x


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) if not (isinstance(v, float) and pd.isna(v)) else None for v in rec))
    return sorted(out, key=lambda row: repr([round(v, 6) + 0.0 if isinstance(v, float) else v for v in row]))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= 1e-9 * (1 + abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def test_names_found():
    assert len(NAMES) >= 50


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, small, con, name):
    got = getattr(queries, name)(spark, small).toPandas()
    want = con.sql(getattr(duckdb_sql, name.upper() + "_SQL")).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    a, b = _rows(got, cols), _rows(want, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def test_approximate_queries_within_tolerance(spark, small, con):
    got = {pd.Timestamp(r.date): (r.devices, r.readings)
           for r in queries.approx_daily_active_devices(spark, small).collect()}
    want = {pd.Timestamp(r[0]): (r[1], r[2]) for r in con.sql(duckdb_sql.DAILY_ACTIVE_DEVICES_EXACT_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, (devices, readings) in got.items():
        assert readings == want[k][1]
        assert abs(devices - want[k][0]) <= 0.05 * want[k][0]
    p = queries.approx_intensity_percentiles(spark, small).collect()
    clean = con.sql(f"WITH {duckdb_sql.CLEAN_CTE} SELECT hour(timestamp) h, light_intensity i FROM clean "
                    "WHERE light_intensity IS NOT NULL").df()
    for r in p:
        values = sorted(clean[clean.h == r.hour].i)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            positions = [j + 1 for j, x in enumerate(values) if x == v]
            assert positions and min(abs(pp - exact) for pp in positions) <= slack
