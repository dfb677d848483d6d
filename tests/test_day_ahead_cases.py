"""Day-ahead analytics on hand-worked prices and daily means."""

from __future__ import annotations

import datetime as dt

import pytest

from powerlens.operators import day_ahead
from tests.cases import DAY, dam_df


def daily_means(spark, values, days):
    rows = [("M1", "Z1", DAY + dt.timedelta(days=d), v, v, v, 0.0) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "market string, zone string, day date, mean_price double, high double, low double, spread double")


def test_price_zones(spark):
    got = {r.band: (r.n, r.pct) for r in day_ahead.price_zones(dam_df(spark)).collect()}
    assert [got[b][0] for b in day_ahead.PRICE_BANDS] == [1, 1, 1, 2, 1]
    assert sum(p for _, p in got.values()) == pytest.approx(100)


def test_summary_and_premium(spark):
    s = day_ahead.day_ahead_summary(dam_df(spark)).first()
    assert s.mean == pytest.approx(80)
    assert s.pct_above_100 == pytest.approx(100 / 3)
    assert s.pct_below_50 == pytest.approx(100 / 3)
    p = day_ahead.peak_offpeak_premium(dam_df(spark)).first()
    assert [p.peak_mean, p.offpeak_mean, p.premium_pct] == pytest.approx([350 / 3, 130 / 3, 169.2308], abs=1e-3)


def test_rolling_change_and_trend(spark):
    d = daily_means(spark, [100.0, 110.0, 99.0], [0, 1, 3])
    assert [r.rolling_mean for r in day_ahead.rolling_daily_mean(d).orderBy("day").collect()] == pytest.approx([100, 105, 103])
    ch = day_ahead.day_on_day_change(d).orderBy("day").collect()
    assert [r.change for r in ch] == [None, pytest.approx(10), pytest.approx(-11)]
    assert [r.pct_change for r in ch] == [None, pytest.approx(10), pytest.approx(-10)]
    assert [r.direction for r in ch] == ["up", "up", "down"]
    from powerlens.operators.buckets import day_ahead_trend

    t = day_ahead_trend(d, 3.0).first()
    assert t.trend_pct == pytest.approx(4.5) and t.direction == "rising"
    assert day_ahead_trend(d, 5.0).first().direction == "flat"


def test_trend_kpis_single_day(spark):
    k = day_ahead.day_ahead_trend_kpis(daily_means(spark, [50.0], [0])).first()
    assert (k.latest_change, k.latest_pct_change, k.rolling_gap) == (0.0, 0.0, 0.0)


def test_profile_extremes_ties_take_earliest_hour(spark):
    prof = day_ahead.hourly_profile(dam_df(spark, [
        ("M1", "Z1", DAY, dt.datetime(2025, 3, 1, h), dt.datetime(2025, 3, 1, h, 59), p)
        for h, p in [(3, 10.0), (5, 30.0), (9, 30.0), (11, 10.0)]
    ]))
    e = day_ahead.hourly_profile_extremes(prof).first()
    assert (e.dear_hour, e.cheap_hour, e.mean_of_hourly, e.dear_premium) == (5, 3, 20.0, 10.0)
