"""Landed reports: choice of document, XML parsing, typing, range merges and exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from powerlens.sinks import csv as csv_sink
from powerlens.sources import reports

FILES_SCHEMA = (
    "doc_id bigint, market string, zone string, kind string, name string, location string, "
    "fetched_at timestamp, status int, body string"
)
# Made-up report bodies for the tests; the padding comment pushes them past 500 characters.
PAD = "<!-- " + "x" * 520 + " -->"
REPORT = (
    '<Report>' + PAD
    + '<Header Issuer="x"/>'
    + '<Row TradeDate="2025-03-01" StartTime="2025-03-01T00:00:00" EndTime="2025-03-01T00:05:00" ImbalancePrice="100" NetImbalanceVolume="-5"/>'
    + '<Row TradeDate="2025-03-01" StartTime="2025-03-01T00:05:00" EndTime="2025-03-01T00:10:00" ImbalancePrice="n/a" NetImbalanceVolume="0"/>'
    + '</Report>'
)
BROKEN = REPORT[:-20]
T0 = dt.datetime(2025, 3, 1, 1, 0)


def landed(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_attribute_report_rows_and_types(spark):
    files = landed(spark, [(1, "M", "Z", "imbalance", "IMB5_Z_202503010000.xml", "primary", T0, 200, REPORT)])
    raw = reports.parse_attribute_reports(files).orderBy("row_no").collect()
    assert [(r.row_no, r.ImbalancePrice, r.Price) for r in raw] == [(1, "100", None), (2, "n/a", None)]
    typed = reports.ingest_imbalance_reports(files).orderBy("start_time").collect()
    assert [(t.price, t.niv) for t in typed] == [(100.0, -5.0), (None, 0.0)]
    assert typed[0].start_time == dt.datetime(2025, 3, 1, 0, 0) and typed[0].trade_date == dt.date(2025, 3, 1)


def test_document_choice_and_quarantine(spark):
    name = "IMB5_Z_202503010000.xml"
    files = landed(spark, [
        (1, "M", "Z", "imbalance", name, "archive", T0 + dt.timedelta(hours=5), 200, REPORT),
        (2, "M", "Z", "imbalance", name, "primary", T0, 200, BROKEN),
        (3, "M", "Z", "imbalance", name, "primary", T0 + dt.timedelta(hours=1), 503, None),
        (4, "M", "Z", "imbalance", "IMB5_Z_202503010005.xml", "primary", T0, 200, "<p>not published</p>"),
    ])
    assert reports.ingest_imbalance_reports(files).count() == 0
    assert [r.doc_id for r in reports.quarantined(files, "imbalance").collect()] == [2]


def test_resolve_reports_outcomes(spark):
    series = spark.createDataFrame([("M", "Z")], "market string, zone string")
    manifest = reports.report_manifest(series, dt.date(2025, 3, 1), dt.date(2025, 3, 1))
    assert manifest.count() == 290
    files = landed(spark, [
        (1, "M", "Z", "imbalance", "IMB5_Z_202503010000.xml", "primary", T0, 200, REPORT),
        (2, "M", "Z", "imbalance", "IMB5_Z_202503010005.xml", "primary", T0, 404, None),
        (3, "M", "Z", "day_ahead", "DA60_Z_20250302.xml", "archive", T0, 200, REPORT),
    ])
    got = {r.name: (r.outcome, r.location) for r in reports.resolve_reports(manifest, files).collect()}
    assert got["IMB5_Z_202503010000.xml"] == ("accepted", "primary")
    assert got["IMB5_Z_202503010005.xml"] == ("failed", None)
    assert got["IMB5_Z_202503012355.xml"] == ("missing", None)
    assert got["DA60_Z_20250302.xml"] == ("accepted", "archive")


def test_bad_time_is_an_error(spark):
    rows = spark.createDataFrame([(1, 1, "2025-03-01", "yesterday", None, "1", "1", None)],
                                 "doc_id bigint, row_no int, TradeDate string, StartTime string, EndTime string, ImbalancePrice string, NetImbalanceVolume string, Price string")
    with pytest.raises(Exception):
        reports.coerce_report_types(rows).collect()


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_awkward_names(spark):
    # Invented names with commas, quotes, padding and non-ASCII letters.
    names = ["plain", "comma, inside", 'quote "here"', "  padded  ", "Zürich Ελλάδα", None]
    df = spark.createDataFrame([(i, n, float(i) / 3 if i else None) for i, n in enumerate(names)], "id int, name string, v double")
    out = f"{spark.sparkContext.getCheckpointDir()}/csv-test"
    csv_sink.export_csv(df, out)
    back = csv_sink.read_csv(spark, out, "id int, name string, v double")
    assert rows_of(back) == rows_of(df)
