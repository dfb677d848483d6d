"""Curve ingestion against a plain-Python reading of the same chosen files."""

from __future__ import annotations

import math
import re

import pytest

from powerlens.plans import forecast as jobs
from powerlens.sources import tables

WORDS = re.compile("price|power|eur|wholesale|electricity|pwr")


def number(text):
    try:
        v = float(text.strip())
    except (ValueError, AttributeError):
        return None
    return None if math.isnan(v) else v


def whole(v):
    return None if v is None or math.isinf(v) else int(v)


def is_year(text):
    v = whole(number(text)) if text is not None else None
    return v is not None and 2020 <= v <= 2060


def read_curve(body):
    lines = re.split(r"\r?\n", body)
    h1 = lines[0].split(",")
    h2 = lines[1].split(",") if len(lines) > 1 else [""]
    labels = [a.strip() + "|" + (h2[i].strip() if i < len(h2) else "") for i, a in enumerate(h1)]
    data = [line.split(",") for line in lines[2:]]

    def cell(row, j):
        return row[j] if 0 <= j < len(row) else None

    year_col = next((i for i, lab in enumerate(labels) if "year" in lab.lower()), None)
    price_col = next((i for i, lab in enumerate(labels) if WORDS.search(lab.lower())), None)
    out = []
    if year_col is not None and price_col is not None:
        for pos, row in enumerate(data):
            y, p = number(cell(row, year_col) or ""), number(cell(row, price_col) or "")
            if y is not None and p is not None and whole(y) is not None:
                out.append((whole(y), p, pos))
        return out
    year_cols = [j for j, h in enumerate(h1) if is_year(h)]
    if year_cols:
        line = next((r for r in data if any(WORDS.search(c.lower()) for c in r)), None)
        if line is None:
            line = next((r for r in data if all(number(cell(r, j) or "") is not None for j in year_cols)), None)
        if line is None:
            return []
        for k, j in enumerate(year_cols):
            p = number(cell(line, j) or "")
            if p is not None:
                out.append((whole(number(h1[j])), p, k))
        return out
    if data and is_year(cell(data[0], 0)) and price_col is not None:
        for pos, row in enumerate(data):
            y, p = number(cell(row, 0) or ""), number(cell(row, price_col) or "")
            if y is not None and p is not None and whole(y) is not None:
                out.append((whole(y), p, pos))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingested_curves_match_plain_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    winners = jobs.select_curve_payloads(spark, d).collect()
    bodies = {r.doc_id: r.body for r in tables.read_table(spark, d, "curve_files").select("doc_id", "body").collect()}
    expected = sorted(
        (w.market, w.zone, w.scenario_id, y, p, pos) for w in winners for (y, p, pos) in read_curve(bodies[w.doc_id])
    )
    got = sorted(tuple(r) for r in jobs.curves(spark, d).collect())
    assert got == expected


DEFAULTS = [("system", "1y"), ("power_price", "1y"), ("PowerPrice", "1y"), ("price", "1y"), ("system", "yearly"), ("power_price", "yearly")]


def readable(body):
    return body is not None and body.strip() != "" and len(re.split(r"\r?\n", body.rstrip())) >= 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_choice_matches_plain_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    defs = tables.read_table(spark, d, "curve_definitions").collect()
    files = tables.read_table(spark, d, "curve_files").collect()
    expected = set()
    for key in sorted({(f.market, f.zone, f.scenario_id) for f in files}):
        market, zone, sid = key
        entries = [
            r for r in defs
            if (r.market, r.zone, r.scenario_id) == key and r.meta_url is not None and r.region_code is not None
            and r.region_code.strip().lower() in (zone.lower(), market.lower())
        ]
        pairs = []
        if entries:
            pos0 = min(r.region_position for r in entries)
            rows = sorted(
                (r for r in entries if r.region_position == pos0 and r.download_type is not None and r.granularity is not None),
                key=lambda r: (r.position if r.position is not None else 2**31 - 1, r.download_type, r.granularity),
            )
            for r in rows:
                if (r.download_type, r.granularity) not in pairs:
                    pairs.append((r.download_type, r.granularity))
        pairs += [p for p in DEFAULTS if p not in pairs]
        for rank, (t, g) in enumerate(pairs, start=1):
            ok = [
                f for f in files
                if (f.market, f.zone, f.scenario_id, f.download_type, f.granularity) == (market, zone, sid, t, g)
                and f.status == 200 and readable(f.body)
            ]
            if ok:
                best = sorted(ok, key=lambda f: (-f.fetched_at.timestamp(), f.doc_id))[0]
                expected.add((market, zone, sid, t, g, best.doc_id, rank))
                break
    got = {tuple(r) for r in jobs.select_curve_payloads(spark, d).collect()}
    assert got == expected


def round_half_even(x):
    """Half-to-even rounding of the decimal value as printed, to one decimal."""
    from decimal import ROUND_HALF_EVEN, Decimal

    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def test_forecast_family_matches_plain_computation(spark, data_root):
    import datetime as dt

    d = f"{data_root}/sf0.01"
    as_of = dt.date(2025, 12, 31)
    y = as_of.year
    winners = jobs.select_curve_payloads(spark, d).collect()
    bodies = {r.doc_id: r.body for r in tables.read_table(spark, d, "curve_files").select("doc_id", "body").collect()}
    curves = {}
    for w in winners:
        pts = read_curve(bodies[w.doc_id])
        if pts:
            curves[(w.market, w.zone, w.scenario_id)] = pts

    def mean(xs):
        return sum(xs) / len(xs) if xs else None

    bands = {k: tuple(mean([p for yr, p, _ in pts if y + a <= yr <= y + b]) for a, b in ((0, 2), (3, 6), (7, 15))) for k, pts in curves.items()}
    got = {(r.market, r.zone, r.scenario_id): (r.near_mean, r.medium_mean, r.long_mean) for r in jobs.curve_horizon_bands(spark, d).collect()}
    assert got.keys() == bands.keys()
    for k, v in bands.items():
        assert [a is None for a in got[k]] == [b is None for b in v]
        assert [a for a in got[k] if a is not None] == pytest.approx([b for b in v if b is not None])

    change = {}
    for k, pts in curves.items():
        fut = sorted(((yr, pos, p) for yr, p, pos in pts if yr >= y))
        change[k] = (fut[0][0] if fut else None, fut[1][0] if len(fut) > 1 else None, fut[1][2] - fut[0][2] if len(fut) > 1 else None)
    got = {(r.market, r.zone, r.scenario_id): (r.first_year, r.second_year, r.first_change) for r in jobs.curve_first_year_change(spark, d).collect()}
    assert got.keys() == change.keys()
    for k, v in change.items():
        assert got[k][:2] == v[:2] and (got[k][2] is None) == (v[2] is None)
        if v[2] is not None:
            assert got[k][2] == pytest.approx(v[2])

    ranked = jobs.rank_scenarios(spark, d).collect()
    by_series = {}
    for r in ranked:
        by_series.setdefault((r.market, r.zone), []).append(r)
    expected = set()
    for key, rows in by_series.items():
        if len(rows) < 2:
            continue
        for r in sorted(rows, key=lambda r: r.rank)[:6]:
            pts = curves.get((r.market, r.zone, r.scenario_id)) if r.scenario_id is not None else None
            if not pts:
                continue

            def at(year):
                hits = sorted((pos, p) for yr, p, pos in pts if yr == year)
                return round_half_even(hits[0][1]) if hits else None

            expected.add((r.market, r.zone, r.rank, r.scenario_id, r.name, r.published_at, at(y), at(y + 2), at(y + 5)))
    got = {tuple(r) for r in jobs.scenario_comparison(spark, d).collect()}
    assert got == expected

    report = {(r.market, r.zone): r for r in jobs.forecast_report(spark, d).collect()}
    defaults = {k: next(r for r in rows if r.is_default) for k, rows in by_series.items()}
    assert report.keys() == defaults.keys()
    for k, dflt in defaults.items():
        r = report[k]
        ck = (k[0], k[1], dflt.scenario_id)
        assert (r.scenario_id, r.name, r.n_scenarios) == (dflt.scenario_id, dflt.name, len(by_series[k]))
        if ck in bands:
            assert (r.near_mean is None) == (bands[ck][0] is None)
            assert (r.first_change is None) == (change[ck][2] is None)
        else:
            assert (r.near_mean, r.medium_mean, r.long_mean, r.first_change) == (None, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curve_issues_match_plain_reading(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files = tables.read_table(spark, d, "curve_files").collect()
    bodies = {f.doc_id: f.body for f in files}
    winners = {(w.market, w.zone, w.scenario_id): w.doc_id for w in jobs.select_curve_payloads(spark, d).collect()}
    expected = set()
    defined = tables.read_table(spark, d, "curve_definitions").collect()
    for key in {(f.market, f.zone, f.scenario_id) for f in [*files, *defined]}:
        if key not in winners:
            expected.add((*key, "no_file"))
        elif not read_curve(bodies[winners[key]]):
            expected.add((*key, "empty_curve"))
    got = {tuple(r) for r in jobs.curve_issues(spark, d).collect()}
    assert got == expected


def test_horizon_ytd_and_actuals_match_plain_computation(spark, data_root):
    import datetime as dt

    import duckdb

    d = f"{data_root}/sf0.01"
    y = 2025
    winners = jobs.select_curve_payloads(spark, d).collect()
    bodies = {r.doc_id: r.body for r in tables.read_table(spark, d, "curve_files").select("doc_id", "body").collect()}
    rows = [(w.market, w.zone, w.scenario_id, pos, yr, p) for w in winners for (yr, p, pos) in read_curve(bodies[w.doc_id])]

    horizon = {tuple(r) for r in jobs.split_curve_horizon(spark, d).collect()}
    assert horizon == {(*r, "past" if r[4] < y else "future", r[4] == y, y <= r[4] <= y + 10) for r in rows}

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    ytd = dict(((m, z), v) for m, z, v in con.execute(
        f"SELECT market, zone, avg(price) FROM (SELECT DISTINCT * FROM read_parquet('{d}/imbalance_prices.parquet')) "
        "WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL").fetchall())
    got = {tuple(r[:6]): r[6] for r in jobs.curve_vs_year_to_date(spark, d).collect()}
    assert set(got) == set(rows)
    for r in rows:
        want = ytd.get((r[0], r[1]))
        assert (got[r] is None) == (want is None) and (want is None or got[r] == pytest.approx(want))

    ranked = [r for r in jobs.rank_scenarios(spark, d).collect() if r.is_default and r.scenario_id is not None]
    defaults = {(r.market, r.zone, r.scenario_id) for r in ranked}
    forecast_rows = sorted((m, z, "forecast", s, pos, yr, p) for m, z, s, pos, yr, p in rows if (m, z, s) in defaults and yr >= y)
    got = sorted(tuple(r) for r in jobs.forecast_vs_actuals(spark, d).collect() if r.kind == "forecast")
    assert got == forecast_rows
