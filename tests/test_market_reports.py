"""Hand-worked inputs for the weekly, capture, coverage, gap and scenario reports. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from powerlens.operators import buckets, capture, forecast, gaps, weekly
from powerlens.operators.distributions import price_percentiles, tag_feeds
from powerlens.operators.imbalance import period_price_stats, regime_exposure
from powerlens.plans import forecast as plans
from powerlens.plans import reports
from powerlens.sources.grid_feeds import grid_feed_coverage
from tests.cases import  imbalance_df, imbalance_rows, ts
from tests.support import assert_same_rows

MONDAY = dt.date(2025, 3, 3)


def test_wind_hours_weigh_the_price(spark):
    hourly = spark.createDataFrame([("M", "Z", ts(MONDAY, h), w) for h, w in ((0, 300.0), (1, 100.0), (2, None), (3, 50.0))], "market string, zone string, hour timestamp, wind_mw double")
    prices = spark.createDataFrame([("M", "Z", "day_ahead", ts(MONDAY, h, m), p) for h, m, p in ((0, 0, 30.0), (0, 30, 50.0), (1, 0, 80.0), (2, 0, 9.0), (3, 0, None))], "market string, zone string, feed string, start_time timestamp, price double")
    assert_same_rows([tuple(r) for r in capture.wind_capture_rates(hourly, prices).collect()], [("M", "Z", "day_ahead", dt.date(2025, 3, 1), 2, 400.0, 60.0, 50.0, 250 / 3)])


def test_gaps_run_over_midnight_and_whole_days(spark):
    at = [ts(MONDAY, 0, 0), ts(MONDAY, 0, 5), ts(MONDAY, 0, 5), ts(MONDAY, 0, 21), ts(MONDAY, 0, 25) + dt.timedelta(days=2)]
    rows = spark.createDataFrame([("M", "Z", "imbalance", t) for t in at], "market string, zone string, feed string, start_time timestamp")
    got = [tuple(r)[3:] for r in gaps.find_price_gaps(rows).orderBy("gap_start").collect()]
    assert got == [(ts(MONDAY, 0, 10), ts(MONDAY, 0, 20), 2), (ts(MONDAY, 0, 25), at[-1], 576)]


def _document(start: str, resolution: str, points: list[tuple]) -> str:
    body = "".join(f"<Point><position>{k}</position><price.amount>{p}</price.amount></Point>" for k, p in points)
    return f"<D><TimeSeries><Period><timeInterval><start>{start}</start></timeInterval><resolution>{resolution}</resolution>{body}</Period></TimeSeries></D>"


def test_coverage_counts_failed_downloads_and_missing_days(spark):
    good = "Time,Wind,REGION\n03 March 2025 00:00,5,X\n03 March 2025 00:15,-,X\n05 March 2025 00:00,7,X"
    span = (MONDAY, MONDAY + dt.timedelta(days=3))
    rows = [(1, "wind", 200, good), (2, "wind", 200, good), (3, "wind", 503, good), (4, "wind", 200, " Invalid Operation "), (5, "wind", 200, "Time,Wind,REGION\njunk"), (6, "other", 200, good)]
    files = spark.createDataFrame([(i, "M", "Z", f, *span, s, b) for i, f, s, b in rows], "doc_id bigint, market string, zone string, feed string, date_from date, date_to date, status int, body string")
    columns = spark.createDataFrame([("wind", 1, "wind_mw"), ("co2", 1, "co2_intensity")], "feed string, position int, metric string")
    got = sorted(tuple(r)[2:] for r in grid_feed_coverage(files, columns).collect())
    assert got == [("co2", 0, 0, 0, 4, 0, 4, 0.0), ("wind", 5, 2, 1, 4, 2, 2, 50.0)]


def test_scenarios_rank_by_their_error_since_publication(spark):
    ranked = spark.createDataFrame(
        [("M", "Z", 1, "a", "A", ts(dt.date(2024, 1, 1))), ("M", "Z", 2, "b", "B", ts(dt.date(2000, 1, 1))), ("M", "Z", 3, "c", "C", ts(dt.date(2026, 1, 1)))],
        "market string, zone string, rank int, scenario_id string, name string, published_at timestamp")
    prices = [("a", 2023, 999.0, 0), ("a", 2024, 100.0, 1), ("a", 2025, 90.0, 2), ("a", 2025, 1.0, 3), ("b", 2024, 81.0, 0), ("c", 2025, 1.0, 0)]
    curves = spark.createDataFrame([("M", "Z", s, y, p, k) for s, y, p, k in prices], "market string, zone string, scenario_id string, year int, price double, position int")
    imb = imbalance_df(spark, [r for y, p in ((2024, 80.0), (2025, 100.0)) for r in imbalance_rows("M", "Z", dt.date(y, 5, 1), [p], [1.0])])
    got = forecast.scenario_accuracy(ranked, curves, imb, dt.date(2025, 12, 31)).select("rank", "n_years", "mean_error", "mean_abs_error", "accuracy_rank").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 5.0, 15.0, 2), (2, 1, 1.0, 1.0, 1)]


def test_short_ranges_keep_their_raw_rows(spark):
    rows = [*imbalance_rows(), *imbalance_rows(prices=[7.0], nivs=[8.0], start_minute=60), *imbalance_rows(prices=[9.0], nivs=[8.0], start_minute=60)]
    got = [tuple(r) for r in buckets.resample_imbalance(imbalance_df(spark, rows), 7).collect()]
    assert_same_rows(got, [(r[0], r[1], r[3], r[5], r[6], 1) for r in rows])
    short = [tuple(r) for r in buckets.short_share_by_bucket(imbalance_df(spark, rows), 7).collect()]
    assert_same_rows(short, [(r[0], r[1], r[3], float(r[6] is not None and r[6] < 0)) for r in rows])


def test_a_feed_that_never_landed_is_missing_on_the_days_of_the_other(spark):
    files = spark.createDataFrame(
        [(1, "M", "Z", "imbalance", "IMB5_Z_202503030000.xml", "primary", "u", ts(MONDAY), 404, None)],
        "doc_id bigint, market string, zone string, kind string, name string, location string, url string, fetched_at timestamp, status int, body string")
    got = reports.due_report_flags(files, "day_ahead").select("day", "name", "outcome").collect()
    assert [tuple(r) for r in got] == [(MONDAY, "DA60_Z_20250304.xml", "missing")]


def test_default_scenarios_agree_with_the_forecast_report(spark, data_root):
    source = f"{data_root}/odd"
    shared = ["market", "zone", "scenario_id", "name", "published_at", "scenario_type", "undated", "near_mean", "medium_mean", "long_mean", "first_change", "ytd_actual"]
    outlook = plans.scenario_outlook(spark, source)
    assert_same_rows(outlook.where("is_default").select(*shared).collect(), plans.forecast_report(spark, source).select(*shared).collect())
    assert outlook.count() == plans.rank_scenarios(spark, source).count()
