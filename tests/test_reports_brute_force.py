"""Report ingestion against Python's own XML parser over the same landed files."""

from __future__ import annotations

import datetime as dt
import math
import xml.etree.ElementTree as ET

import pytest

from powerlens.sources import reports, tables

PRIORITY = {"primary": 1, "archive": 2}


def number(text):
    if text is None:
        return None
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def expected_rows(files, kind, price_attr):
    best = {}
    for f in files:
        if f.kind != kind or f.status != 200 or f.body is None or len(f.body) <= 500:
            continue
        key = (f.market, f.zone, f.name)
        rank = (PRIORITY.get(f.location, 3), -f.fetched_at.timestamp(), f.doc_id)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, f)
    out = []
    for _, f in best.values():
        try:
            root = ET.fromstring(f.body.encode("utf-8"))
        except ET.ParseError:
            continue
        for row in root:
            if row.tag != "Row":
                continue
            a = row.attrib
            price = number(a[price_attr]) if price_attr in a else (number(a.get("Price")) if kind == "imbalance" else None)
            parsed = [
                f.market, f.zone,
                dt.date.fromisoformat(a["TradeDate"][:10]) if a.get("TradeDate", "").strip() else None,
                dt.datetime.fromisoformat(a["StartTime"].strip()) if a.get("StartTime", "").strip() else None,
                dt.datetime.fromisoformat(a["EndTime"].strip()) if a.get("EndTime", "").strip() else None,
                price,
            ]
            if kind == "imbalance":
                parsed.append(number(a.get("NetImbalanceVolume")))
            out.append(tuple(parsed + [f.doc_id]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_parser(spark, data_root, folder):
    files_df = tables.read_table(spark, f"{data_root}/{folder}", "report_files")
    files = files_df.collect()
    got_imb = sorted((tuple(r) for r in reports.ingest_imbalance_reports(files_df).collect()), key=repr)
    assert got_imb == expected_rows(files, "imbalance", "ImbalancePrice")
    got_dam = sorted((tuple(r) for r in reports.ingest_day_ahead_reports(files_df).collect()), key=repr)
    assert got_dam == expected_rows(files, "day_ahead", "Price")


def local(tag):
    return tag.rsplit("}", 1)[-1]


def child(node, name):
    return next((c for c in node if local(c.tag) == name), None)


def plain_merge(stored, batch, start, end, key_len):
    """Merge by the stated rule: covered in-range (series, trade_date) and outside-range (series, start_time) are replaced."""
    covered = {(r[0], r[1], r[2]) for r in batch if start <= r[2] <= end}
    outside = {(r[0], r[1], r[3]) for r in batch if not start <= r[2] <= end}
    kept = [r for r in stored if (r[0], r[1], r[2]) not in covered and (r[0], r[1], r[3]) not in outside]
    return sorted(kept + [r[:key_len] for r in batch], key=repr)


@pytest.mark.parametrize("kind", ["replace", "refresh_imbalance", "refresh_day_ahead"])
def test_merges_match_plain_rule(spark, data_root, kind):
    from powerlens.plans import reports as jobs

    d = f"{data_root}/sf0.01"
    files = tables.read_table(spark, d, "report_files").collect()
    if kind == "replace":
        start, end = dt.date(2025, 12, 18), dt.date(2025, 12, 31)
        batch = expected_rows(files, "imbalance", "ImbalancePrice")
        stored = [tuple(r) for r in tables.read_table(spark, d, "imbalance_prices").select(*tables.IMBALANCE_COLUMNS).collect()]
        got = jobs.replace_date_range(spark, d)
        width = 7
    elif kind == "refresh_imbalance":
        start, end = dt.date(2025, 12, 29), dt.date(2025, 12, 30)
        stamped = [f for f in files if f.name[-16:-8] in ("20251229", "20251230")]
        batch = expected_rows(stamped, "imbalance", "ImbalancePrice")
        stored = [tuple(r) for r in tables.read_table(spark, d, "imbalance_prices").select(*tables.IMBALANCE_COLUMNS).collect()]
        got = jobs.daily_refresh_imbalance(spark, d)
        width = 7
    else:
        start, end = dt.date(2025, 12, 29), dt.date(2025, 12, 30)
        stamped = [f for f in files if f.name[-12:-4] in ("20251230", "20251231")]
        batch = expected_rows(stamped, "day_ahead", "Price")
        stored = [tuple(r) for r in tables.read_table(spark, d, "dam_prices").select(*tables.DAY_AHEAD_COLUMNS).collect()]
        got = jobs.daily_refresh_day_ahead(spark, d)
        width = 6
    want = plain_merge(stored, batch, start, end, width)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


FIELDS = ("TradeDate", "StartTime", "EndTime", "ImbalancePrice", "NetImbalanceVolume", "Price")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attribute_rows_and_types_match_plain_parser(spark, data_root, folder):
    files_df = tables.read_table(spark, f"{data_root}/{folder}", "report_files")
    raw, typed = [], []
    for f in files_df.collect():
        if f.body is None:
            continue
        try:
            root = ET.fromstring(f.body.encode("utf-8"))
        except ET.ParseError:
            continue
        rows = [c for c in root if c.tag == "Row"]
        for i, row in enumerate(rows, start=1):
            a = row.attrib
            raw.append((f.doc_id, i, *[a.get(k) for k in FIELDS]))
            price = number(a["ImbalancePrice"]) if "ImbalancePrice" in a else number(a.get("Price"))
            typed.append((
                f.doc_id, i,
                dt.date.fromisoformat(a["TradeDate"].strip()[:10]) if (a.get("TradeDate") or "").strip() else None,
                dt.datetime.fromisoformat(a["StartTime"].strip()) if (a.get("StartTime") or "").strip() else None,
                dt.datetime.fromisoformat(a["EndTime"].strip()) if (a.get("EndTime") or "").strip() else None,
                price, number(a.get("NetImbalanceVolume")),
            ))
    got_raw = reports.parse_attribute_reports(files_df)
    assert sorted(tuple(r) for r in got_raw.collect()) == sorted(raw)
    got_typed = reports.coerce_report_types(got_raw)
    assert sorted((tuple(r) for r in got_typed.collect()), key=repr) == sorted(typed, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_lists_chosen_documents_that_do_not_parse(spark, data_root, folder):
    from powerlens.plans.reports import report_quarantine

    d = f"{data_root}/{folder}"
    best = {}
    for f in tables.read_table(spark, d, "report_files").collect():
        if f.status != 200 or f.body is None or len(f.body) <= 500:
            continue
        key = (f.market, f.zone, f.name)
        rank = (PRIORITY.get(f.location, 3), -f.fetched_at.timestamp(), f.doc_id)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, f)
    expected = set()
    for _, f in best.values():
        try:
            ET.fromstring(f.body.encode("utf-8"))
        except ET.ParseError:
            expected.add((f.doc_id, f.kind))
    got = {(r.doc_id, r.kind) for r in report_quarantine(spark, d).collect()}
    assert got == expected


def test_missing_reports_match_plain_manifest(spark, data_root):
    import re

    from powerlens.plans.reports import missing_reports

    d = f"{data_root}/sf0.01"
    files = tables.read_table(spark, d, "report_files").collect()
    expected = set()
    for kind in ("imbalance", "day_ahead"):
        landed = [f for f in files if f.kind == kind]
        by_series = {}
        for f in landed:
            m = re.search(r"_(\d{8})(\d{4})?\.xml$", f.name)
            if not m:
                continue
            day = dt.datetime.strptime(m.group(1), "%Y%m%d").date() - dt.timedelta(days=1 if kind == "day_ahead" else 0)
            by_series.setdefault((f.market, f.zone), []).append(day)
        for (market, zone), days in by_series.items():
            day = min(days)
            while day <= max(days):
                if kind == "imbalance":
                    names = [f"IMB5_{zone}_{(dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=5 * i)):%Y%m%d%H%M}.xml" for i in range(288)]
                else:
                    names = [f"DA60_{zone}_{day + dt.timedelta(days=1):%Y%m%d}.xml"]
                for name in names:
                    docs = [f for f in files if (f.market, f.zone, f.name) == (market, zone, name)]
                    ok = [f for f in docs if f.status == 200 and f.body is not None and len(f.body) > 500]
                    if not ok:
                        expected.add((market, zone, day, kind, name, "failed" if docs else "missing"))
                day += dt.timedelta(days=1)
    got = {(r.market, r.zone, r.day, r.kind, r.name, r.outcome) for r in missing_reports(spark, d).collect()}
    assert got == expected
