"""Jobs over the imbalance price table (and day-ahead where they compare the two).

Jobs with ``start`` and ``end`` cover the trade dates between them; a side left out is open.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.operators import buckets, capture, daily, flips, gaps, weekly
from powerlens.operators import imbalance as imb_ops
from powerlens.operators.distributions import tag_feeds
from powerlens.operators.prep import distinct_by_day
from powerlens.plans.defaults import HISTORY_END, HISTORY_START
from powerlens.sources import tables


def _imb(spark, d, start, end):
    return tables.imbalance(spark, d, start, end)


def _imb_days(spark, d, start, end):
    return distinct_by_day(tables.within(tables.read_table(spark, d, "imbalance_prices"), start, end).select(*tables.IMBALANCE_COLUMNS))


def scan_imbalance(spark: SparkSession, tables_dir: str, start: date = HISTORY_START, end: date = HISTORY_END) -> DataFrame:
    """Distinct imbalance rows whose trade date lies in [start, end]; the filter reaches the Parquet scan."""
    return tables.imbalance(spark, tables_dir, start, end)


def label_system_state(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.label_system_state(_imb(spark, tables_dir, start, end))


def split_price_by_regime(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.split_price_by_regime(_imb(spark, tables_dir, start, end))


def period_price_stats(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.period_price_stats(_imb(spark, tables_dir, start, end))


def trailing_24h_stats(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.trailing_24h_stats(_imb(spark, tables_dir, start, end))


def regime_exposure(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.regime_exposure(_imb(spark, tables_dir, start, end))


def price_spike(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.price_spike(_imb(spark, tables_dir, start, end))


def latest_snapshot(spark, tables_dir, start: date | None = None, end: date | None = None):
    return imb_ops.latest_snapshot(_imb(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def latest_readings(spark, tables_dir, n: int = 96, start: date | None = None, end: date | None = None):
    return imb_ops.latest_readings(_imb(spark, tables_dir, start, end), n)


def feed_availability(spark, tables_dir, start: date | None = None, end: date | None = None):
    keys = [
        tables.read_table(spark, tables_dir, name).select(*SERIES)
        for name in ("imbalance_prices", "dam_prices", "report_files", "grid_files")
    ]
    series = keys[0].unionByName(keys[1]).unionByName(keys[2]).unionByName(keys[3])
    return imb_ops.feed_availability(series, _imb(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def count_sign_flips(spark, tables_dir, start: date | None = None, end: date | None = None):
    return flips.count_sign_flips(_imb_days(spark, tables_dir, start, end))


def flip_rate(spark, tables_dir, start: date | None = None, end: date | None = None):
    return flips.flip_rate(_imb_days(spark, tables_dir, start, end))


def rate_flip_days(spark, tables_dir, start: date | None = None, end: date | None = None):
    return flips.rate_flip_days(flips.count_sign_flips(_imb_days(spark, tables_dir, start, end)))


def daily_summary(spark, tables_dir, start: date | None = None, end: date | None = None):
    """Flagship: per series and UTC day, price level and range, flips, short share and basis."""
    return daily.daily_summary(_imb_days(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def daily_hourly_trace(spark, tables_dir, start: date | None = None, end: date | None = None):
    return daily.daily_hourly_trace(_imb_days(spark, tables_dir, start, end))


def daily_basis(spark, tables_dir, start: date | None = None, end: date | None = None):
    return daily.daily_basis(_imb(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def period_basis(spark, tables_dir, start: date | None = None, end: date | None = None):
    return daily.period_basis(_imb(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def capture_rates(spark, tables_dir, start: date | None = None, end: date | None = None):
    return daily.capture_rates(_imb(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def _days(start, end):
    return buckets.range_days(start or HISTORY_START, end or HISTORY_END)


def resample_imbalance(spark, tables_dir, start: date | None = None, end: date | None = None):
    return buckets.resample_imbalance(_imb(spark, tables_dir, start, end), _days(start, end))


def short_share_by_bucket(spark, tables_dir, start: date | None = None, end: date | None = None):
    return buckets.short_share_by_bucket(_imb(spark, tables_dir, start, end), _days(start, end))


def price_envelope(spark, tables_dir, start: date | None = None, end: date | None = None):
    return buckets.price_envelope(_imb(spark, tables_dir, start, end), _days(start, end))


def rolling_volatility(spark, tables_dir, start: date | None = None, end: date | None = None):
    days = _days(start, end)
    return buckets.rolling_volatility(buckets.price_envelope(_imb(spark, tables_dir, start, end), days), days)


def volatility_shift(spark, tables_dir, start: date | None = None, end: date | None = None):
    days = _days(start, end)
    env = buckets.price_envelope(_imb(spark, tables_dir, start, end), days)
    return buckets.volatility_shift(buckets.rolling_volatility(env, days))


def half_period_trend(spark, tables_dir, start: date | None = None, end: date | None = None):
    from powerlens.operators.day_ahead import daily_price_range

    i = buckets.imbalance_trend(_imb(spark, tables_dir, start, end), _days(start, end)).withColumn("feed", F.lit("imbalance"))
    d = buckets.day_ahead_trend(daily_price_range(tables.day_ahead(spark, tables_dir, start, end))).withColumn("feed", F.lit("day_ahead"))
    cols = [*SERIES, "feed", "n_buckets", "first_mean", "second_mean", "trend_pct", "direction"]
    return i.select(*cols).unionByName(d.select(*cols))


def price_overlay(spark, tables_dir, start: date | None = None, end: date | None = None):
    return buckets.price_overlay(_imb(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end), _days(start, end))


def price_overlay_monitor(spark, tables_dir, start: date | None = None, end: date | None = None):
    return weekly.price_overlay_monitor(tables.imbalance(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def weekly_market_report(spark, tables_dir, start: date | None = None, end: date | None = None):
    return weekly.weekly_market_report(_imb_days(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))


def _starting(rows, start: date | None, end: date | None):
    """Rows that start on the UTC days from ``start`` to ``end``, as a range of times that reaches the scan."""
    if start is not None:
        rows = rows.where(F.col("start_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("start_time") < F.lit(end + timedelta(days=1)).cast("timestamp"))
    return rows


def volume_weighted_capture(spark, tables_dir, start: date | None = None, end: date | None = None):
    """Cost and capture rate of the contracted volumes of the UTC days from ``start`` to ``end``."""
    positions = tables.read_table(spark, tables_dir, "position_volumes").distinct()
    inputs = (positions, tables.imbalance(spark, tables_dir), tables.day_ahead(spark, tables_dir))
    return capture.volume_weighted_capture(*(_starting(rows, start, end) for rows in inputs))


def find_price_gaps(spark, tables_dir, start: date | None = None, end: date | None = None):
    return gaps.find_price_gaps(tag_feeds(*(tables.within(tables.read_table(spark, tables_dir, name), start, end) for name in ("imbalance_prices", "dam_prices"))))
