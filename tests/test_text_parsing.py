"""Odd texts in numbers, dates, catalogs and CSV, and date ranges; all rows are made up for the tests."""

import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from powerlens.functions.columns import num
from powerlens.plans import imbalance
from powerlens.sinks import csv
from powerlens.sources import tables
from powerlens.sources.scenarios import parse_scenario_catalog


def test_only_decimal_text_is_a_number(spark):
    texts = {"12": 12.0, " -1.5 ": -1.5, "1e3": 1000.0, ".5": 0.5, "12d": None, "7F": None, "0x1p3": None, "NaN": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", num("t")).collect()
    assert {t: v for t, v in rows} == texts


def test_catalog_with_leading_line_break_and_partial_dates(spark):
    dates = ["2025-04-02", "2025-04-02T10:30:00Z", "12:30", "2025", "2025-04"]
    body = "\n [" + ",".join(f'{{"id": "{i}", "publicationDate": "{d}"}}' for i, d in enumerate(dates)) + "]"
    rows = spark.createDataFrame([(1, "m", "z", None, 200, body)], "doc_id long, market string, zone string, fetched_at timestamp, status int, body string")
    got = parse_scenario_catalog(rows).orderBy("position").select(F.date_format("published_at", "yyyy-MM-dd HH:mm")).collect()
    assert [r[0] for r in got] == ["2025-04-02 00:00", "2025-04-02 10:30"] + ["2000-01-01 00:00"] * 3


def test_csv_keeps_empty_text_apart_from_null(spark):
    rows = [("", 1.0), (None, None), ("a", 2.0), (" b,\"c\" ", 3.0)]
    out = tempfile.mkdtemp(prefix="csv-") + "/out"
    csv.export_csv(spark.createDataFrame(rows, "name string, x double"), out)
    assert {tuple(r) for r in csv.read_csv(spark, out, "name string, x double").collect()} == set(rows)


@pytest.mark.parametrize("days", [7, 30, 31])
def test_bucket_jobs_keep_to_the_range(spark, data_root, days):
    src = f"{data_root}/sf0.001"
    end = tables.imbalance(spark, src).agg(F.max("trade_date")).first()[0]
    start = end - timedelta(days=days - 1)
    rows = tables.imbalance(spark, src).where(F.col("trade_date").between(start, end))
    got = imbalance.resample_imbalance(spark, src, start, end)
    assert got.agg(F.sum("n_rows")).first()[0] == rows.count() > 0
