"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
from pathlib import Path

import duckdb

PLAN_MODULES = ("imbalance", "day_ahead", "distributions", "grid", "forecast", "reports", "commentary", "views")
TABLES = (
    "imbalance_prices", "dam_prices", "report_files", "dam_responses", "grid_files",
    "scenario_catalogs", "curve_definitions", "curve_files", "feed_columns", "position_volumes",
)
SQL_ROOT = Path(__file__).resolve().parent.parent / "powerlens"


def job(name: str):
    """The (spark, tables_dir) job for a query name."""
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"powerlens.plans.{m}")
        for candidate in (f"{name}_job", name):
            fn = getattr(mod, candidate, None)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                return fn
    raise KeyError(name)


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_ROOT.rglob("*.sql"))}


def run_duckdb(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, context: str = ""):
    """Compare two row lists as multisets, doubles within a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)), f"{context}: {ra} != {re_}"
