"""Jobs over price distributions of one or both feeds.

Every job covers the trade dates from ``start`` to ``end``; a side left out is open.
"""

from __future__ import annotations

from datetime import date

from powerlens.operators import distributions as ops
from powerlens.sources import tables


def _feeds(spark, d, start, end):
    return ops.tag_feeds(tables.imbalance(spark, d, start, end), tables.day_ahead(spark, d, start, end))


def hour_day_heatmap(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.hour_day_heatmap(_feeds(spark, tables_dir, start, end))


def heatmap_extremes(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.heatmap_extremes(ops.heatmap_cells(_feeds(spark, tables_dir, start, end)))


def price_percentiles(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.price_percentiles(_feeds(spark, tables_dir, start, end))


def approx_price_percentiles(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.approx_price_percentiles(_feeds(spark, tables_dir, start, end))


def price_histogram(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.price_histogram(tables.day_ahead(spark, tables_dir, start, end))


def regime_histogram(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.regime_histogram(tables.imbalance(spark, tables_dir, start, end))


def normal_fit_curve(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.normal_fit_curve(tables.imbalance(spark, tables_dir, start, end))


def intraday_box_stats(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.intraday_box_stats(tables.imbalance(spark, tables_dir, start, end))


def intraday_vs_day_ahead(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.intraday_vs_day_ahead(tables.imbalance(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))
