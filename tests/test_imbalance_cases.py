"""Imbalance analytics on one hand-worked day: nulls, zeros, ties and a spike."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from powerlens.operators import buckets, distributions, imbalance
from powerlens.operators.prep import distinct_by_day
from powerlens.plans.commentary import budget_guidance, market_commentary
from tests.cases import DAY, dam_df, imbalance_df, imbalance_rows, ts


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_period_price_stats(spark):
    r = one(imbalance.period_price_stats(imbalance_df(spark)))
    assert r.n_rows == 7
    assert r.mean_price == pytest.approx(100)
    assert r.peak_price == 400
    assert r.sd_price == pytest.approx(151.3935, abs=1e-4)
    assert r.cv == pytest.approx(1.5139, abs=1e-4)


def test_cv_is_zero_for_non_positive_mean(spark):
    rows = imbalance_rows(prices=[-10.0, -20.0, 5.0], nivs=[1.0, 1.0, 1.0])
    assert one(imbalance.period_price_stats(imbalance_df(spark, rows))).cv == 0.0


def test_regime_exposure_rules(spark):
    got = {r.rule: r for r in imbalance.regime_exposure(imbalance_df(spark)).collect()}
    assert got["strict"].pct_short == pytest.approx(300 / 7)
    assert got["complement"].pct_short == pytest.approx(300 / 7)
    assert got["drop"].pct_short == pytest.approx(50)
    assert got["drop"].pct_long == pytest.approx(50)
    for rule in got.values():
        assert rule.short_mean == pytest.approx(250)
    assert got["strict"].long_mean == pytest.approx(110 / 3)
    assert got["complement"].long_mean == pytest.approx(25)


def test_price_spike(spark):
    r = one(imbalance.price_spike(imbalance_df(spark)))
    assert (r.spike_price, r.spike_time, r.regime) == (400, ts(DAY, 0, 25), "short")
    assert r.ratio == pytest.approx(4)


def test_price_spike_ties_take_earliest(spark):
    rows = imbalance_rows(prices=[5.0, 9.0, 9.0], nivs=[1.0, 2.0, -3.0])
    r = one(imbalance.price_spike(imbalance_df(spark, rows)))
    assert (r.spike_time, r.regime) == (ts(DAY, 0, 5), "long")


def test_latest_snapshot(spark):
    r = one(imbalance.latest_snapshot(imbalance_df(spark), dam_df(spark)))
    assert (r.imb_price, r.imb_state, r.dam_price) == (40, "long", 140)
    assert r.basis == pytest.approx(-100)


def test_latest_snapshot_keeps_series_with_one_feed(spark):
    dam = dam_df(spark).withColumn("zone", F.lit("OTHER"))
    got = {r.zone: r for r in imbalance.latest_snapshot(imbalance_df(spark), dam).collect()}
    assert got["Z1"].dam_price is None and got["Z1"].basis is None
    assert got["OTHER"].imb_state is None and got["OTHER"].dam_price == 140


def test_imbalance_percentiles(spark):
    prices = imbalance_df(spark).withColumn("feed", F.lit("imbalance"))
    r = one(distributions.price_percentiles(prices))
    assert [r.p10, r.p25, r.p50, r.p75, r.p90, r.iqr] == pytest.approx([5, 25, 45, 87.5, 250, 62.5])


def test_commentary_and_guidance(spark):
    imb, dam = imbalance_df(spark), dam_df(spark)
    notes = market_commentary(distinct_by_day(imb), dam).orderBy("seq").collect()
    assert [(n.rule, n.level) for n in notes] == [
        ("direction", "mixed"), ("volatility", "high"), ("spike", "significant"), ("basis", "above"),
    ]
    assert one(budget_guidance(imb, dam)).guidance == "cost_warning"


def test_commentary_without_prices(spark):
    rows = imbalance_rows(prices=[None, None], nivs=[1.0, -1.0])
    imb = imbalance_df(spark, rows)
    notes = market_commentary(distinct_by_day(imb), dam_df(spark).limit(0)).collect()
    assert [(n.seq, n.rule, n.level, n.metric) for n in notes] == [(1, "insufficient_data", None, None)]


def test_rolling_volatility_needs_full_gap_free_window(spark):
    hours = [10.0, 20.0, 30.0, None, 40.0, 50.0, 60.0]
    rows = [("M1", "Z1", ts(DAY, i), v, v, v) for i, v in enumerate(hours)]
    env = spark.createDataFrame(rows, "market string, zone string, bucket_start timestamp, mean_price double, high double, low double")
    got = [r.rolling_sd for r in buckets.rolling_volatility(env, days=5, rows=3).orderBy("bucket_start").collect()]
    assert got == [None, None, pytest.approx(10), None, None, None, pytest.approx(10)]


def test_volatility_shift_defaults(spark):
    r = one(buckets.volatility_shift(buckets.rolling_volatility(buckets.price_envelope(imbalance_df(spark), 1462), 1462)))
    assert (r.latest_sd, r.mean_sd, r.has_volatility) == (0.0, 1.0, False)


def test_envelope_keeps_empty_days(spark):
    rows = imbalance_rows(day=DAY) + imbalance_rows(day=DAY + dt.timedelta(days=2))
    env = buckets.price_envelope(imbalance_df(spark, rows), 60).orderBy("bucket_start").collect()
    assert len(env) == 3 and env[1].mean_price is None


def test_resample_grain_follows_range_length():
    assert [buckets.resample_grain(d) for d in (7, 8, 30, 31)] == ["raw", "hour", "hour", "day"]
    assert [buckets.envelope_grain(d) for d in (7, 8)] == ["hour", "day"]
    assert [buckets.rolling_window_rows(d) for d in (7, 30, 31)] == [24, 7, 14]


def test_price_overlay_monitor_view_pairs_raw_grain(spark):
    from powerlens.operators.buckets import price_overlay

    rows = imbalance_rows(prices=[10.0, 20.0], nivs=[1.0, -1.0]) + imbalance_rows(prices=[30.0], nivs=[1.0], start_minute=15)
    out = price_overlay(imbalance_df(spark, rows), dam_df(spark), days=3, view="monitor").collect()
    imb = sorted((r.ts, r.price) for r in out if r.kind == "imbalance")
    assert imb == [(ts(DAY, 0, 0), 10.0), (ts(DAY, 0, 5), 20.0), (ts(DAY, 0, 15), 30.0)]
    dam = sorted(r.price for r in out if r.kind == "day_ahead")
    assert dam == sorted([-10.0, 0.0, 50.0, 100.0, 200.0, 140.0])
    hist = price_overlay(imbalance_df(spark, rows), dam_df(spark), days=3, view="history").collect()
    assert sorted((r.ts, r.price) for r in hist if r.kind == "imbalance") == [(ts(DAY, 0), 20.0)]
    assert len([r for r in hist if r.kind == "day_ahead"]) == 6
