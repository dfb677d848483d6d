"""Jobs over the day-ahead price table.

Every job covers the trade dates from ``start`` to ``end``; a side left out is open.
"""

from __future__ import annotations

from datetime import date

from powerlens.operators import day_ahead as ops
from powerlens.sources import tables


def _dam(spark, d, start, end):
    return tables.day_ahead(spark, d, start, end)


def daily_price_range(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.daily_price_range(_dam(spark, tables_dir, start, end))


def rolling_daily_mean(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.rolling_daily_mean(ops.daily_price_range(_dam(spark, tables_dir, start, end)))


def day_on_day_change(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.day_on_day_change(ops.daily_price_range(_dam(spark, tables_dir, start, end)))


def day_ahead_trend_kpis(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.day_ahead_trend_kpis(ops.daily_price_range(_dam(spark, tables_dir, start, end)))


def rate_daily_spreads(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.rate_daily_spreads(ops.daily_price_range(_dam(spark, tables_dir, start, end)))


def hourly_profile(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.hourly_profile(_dam(spark, tables_dir, start, end))


def approx_hourly_profile(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.approx_hourly_profile(_dam(spark, tables_dir, start, end))


def hourly_profile_extremes(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.hourly_profile_extremes(ops.hourly_profile(_dam(spark, tables_dir, start, end)))


def price_zones(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.price_zones(_dam(spark, tables_dir, start, end))


def day_ahead_summary(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.day_ahead_summary(_dam(spark, tables_dir, start, end))


def peak_offpeak_premium(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.peak_offpeak_premium(_dam(spark, tables_dir, start, end))
