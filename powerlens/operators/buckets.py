"""Time buckets over the imbalance feed, with empty buckets kept.

The grain follows the length of the requested range: raw rows for short
ranges, hourly buckets for medium ones and daily buckets beyond that. Empty
buckets between a series' first and last bucket are generated from a per-series
spine (``sequence`` of bucket starts) and left-joined, so gaps stay visible.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import safe_div
from powerlens.operators.prep import priced

STEP = {"raw": "INTERVAL 5 MINUTES", "hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}


def range_days(start: date, end: date) -> int:
    """Inclusive length of a date range in days."""
    return (end - start).days + 1


def resample_grain(days: int) -> str:
    """Raw rows up to 7 days, hourly buckets up to 30, daily beyond."""
    return "raw" if days <= 7 else "hour" if days <= 30 else "day"


def envelope_grain(days: int) -> str:
    """Hourly buckets up to 7 days, daily beyond."""
    return "hour" if days <= 7 else "day"


def rolling_window_rows(days: int) -> int:
    """Buckets in a rolling volatility window: 24 hours, 7 days or 14 days."""
    return 24 if days <= 7 else 7 if days <= 30 else 14


def bucket_of(grain: str):
    ts = F.col("start_time")
    if grain == "raw":
        return ts
    return F.date_trunc(grain, ts)


def fill_gaps(agg: DataFrame, time_col: str, step: str, fill: dict | None = None) -> DataFrame:
    """Insert the empty buckets between each series' consecutive buckets.

    Each aggregated row expands into itself plus the empty buckets up to the
    next row (``lead`` over the series' bucket rows), so the gaps appear in the
    same pass without a bounds aggregate or a join. The window runs over
    already-aggregated bucket rows, whose number is bounded by the period.
    """
    fill = fill or {}
    step_e = F.expr(step)
    w = Window.partitionBy(*SERIES).orderBy(time_col)
    t = F.col(time_col)
    stop = F.greatest(t, F.coalesce(F.lead(time_col).over(w) - step_e, t))
    values = [c for c in agg.columns if c not in (*SERIES, time_col)]
    bounded = agg.withColumn("_stop", stop)
    slots = bounded.select(*SERIES, *values, F.posexplode(F.sequence(t, F.col("_stop"), step_e)).alias("_i", "_t"))
    first = F.col("_i") == 0
    return slots.select(
        *SERIES, F.col("_t").alias(time_col),
        *[(F.when(first, F.col(c)).otherwise(F.lit(fill[c])) if c in fill else F.when(first, F.col(c))).alias(c) for c in values],
    )


def with_spine(agg: DataFrame, grain: str, fill: dict) -> DataFrame:
    """Every bucket from each series' first to last, empty ones included."""
    return fill_gaps(agg, "bucket_start", STEP[grain], fill)


def _bucket_stats(imb: DataFrame, grain: str) -> DataFrame:
    return imb.withColumn("bucket_start", bucket_of(grain)).groupBy(*SERIES, "bucket_start").agg(
        F.avg("price").alias("mean_price"),
        F.avg("niv").alias("mean_niv"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("niv") < 0).alias("n_short"),
    )


def resample_imbalance(imb: DataFrame, days: int) -> DataFrame:
    """Mean price and NIV per bucket at the grain for ``days``, empty buckets kept.

    At the raw grain every row stays as it is, without gaps added.
    """
    grain = resample_grain(days)
    if grain == "raw":
        return imb.select(*SERIES, F.col("start_time").alias("bucket_start"), F.col("price").alias("mean_price"), F.col("niv").alias("mean_niv"), F.lit(1).cast("bigint").alias("n_rows"))
    agg = _bucket_stats(imb, grain)
    out = with_spine(agg, grain, {"n_rows": 0})
    return out.select(*SERIES, "bucket_start", "mean_price", "mean_niv", F.col("n_rows").cast("bigint"))


def short_share_by_bucket(imb: DataFrame, days: int) -> DataFrame:
    """Fraction of the intervals with the system short, for the rows of ``resample_imbalance``."""
    grain = resample_grain(days)
    if grain == "raw":
        return imb.select(*SERIES, F.col("start_time").alias("bucket_start"), F.when(F.col("niv") < 0, 1.0).otherwise(0.0).alias("short_share"))
    out = with_spine(_bucket_stats(imb, grain), grain, {})
    return out.select(*SERIES, "bucket_start", safe_div(F.col("n_short"), F.col("n_rows")).alias("short_share"))


def price_envelope(imb: DataFrame, days: int) -> DataFrame:
    """Mean, high and low price per bucket (hourly up to 7 days, else daily), gaps kept."""
    grain = envelope_grain(days)
    out = with_spine(_bucket_stats(imb, grain), grain, {})
    return out.select(*SERIES, "bucket_start", "mean_price", "high", "low")


def rolling_volatility(envelope: DataFrame, days: int, rows: int | None = None) -> DataFrame:
    """Sample deviation of bucket means over a full window with no empty bucket.

    The window (``rows`` buckets, by default set from ``days``) runs over bucket
    rows, not raw intervals, so its size is bounded by the buckets in the period.
    """
    n = rows or rolling_window_rows(days)
    w = Window.partitionBy(*SERIES).orderBy("bucket_start").rowsBetween(-(n - 1), 0)
    full = F.count("mean_price").over(w) == n
    return envelope.select(
        *SERIES, "bucket_start",
        F.when(full, F.stddev_samp("mean_price").over(w)).alias("rolling_sd"),
    )


def volatility_shift(rolling: DataFrame) -> DataFrame:
    """Latest rolling deviation against its period mean; 0 and 1 when there is none."""
    has = F.col("rolling_sd").isNotNull()
    agg = rolling.groupBy(*SERIES).agg(
        F.max_by("rolling_sd", F.when(has, F.col("bucket_start"))).alias("latest"),
        F.avg("rolling_sd").alias("mean"),
        F.count("rolling_sd").alias("n"),
    )
    some = F.col("n") > 0
    return agg.select(
        *SERIES,
        F.when(some, F.col("latest")).otherwise(F.lit(0.0)).alias("latest_sd"),
        F.when(some, F.col("mean")).otherwise(F.lit(1.0)).alias("mean_sd"),
        some.alias("has_volatility"),
    )


def half_period_trend(buckets: DataFrame, value: str, threshold: float, order: str) -> DataFrame:
    """Percentage change between the first-half and second-half mean of a series' buckets.

    The first half is the first max(n div 2, 1) buckets. A bucket's position
    comes from ``row_number`` over bucket rows, which are already aggregated.
    """
    w = Window.partitionBy(*SERIES).orderBy(order)
    j = buckets.withColumn("_rn", F.row_number().over(w)).withColumn(
        "n_buckets", F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    )
    half = F.greatest(F.floor(F.col("n_buckets") / 2), F.lit(1))
    agg = j.groupBy(*SERIES, "n_buckets").agg(
        F.avg(F.when(F.col("_rn") <= half, F.col(value))).alias("first_mean"),
        F.avg(F.when(F.col("_rn") > half, F.col(value))).alias("second_mean"),
    )
    single = F.col("n_buckets") == 1
    second = F.when(single, F.col("first_mean")).otherwise(F.col("second_mean"))
    first = F.col("first_mean")
    trend = (
        F.when(single | first.isNull() | (first <= 0), F.lit(0.0))
        .when(second.isNull(), F.lit(None).cast("double"))
        .otherwise((second / first - 1) * 100.0)
    )
    out = agg.select(*SERIES, F.col("n_buckets").cast("bigint"), "first_mean", second.alias("second_mean"), trend.alias("trend_pct"))
    return out.withColumn(
        "direction",
        F.when(F.col("trend_pct") > threshold, "rising")
        .when(F.col("trend_pct") < -threshold, "falling")
        .otherwise("flat"),
    )


def imbalance_trend(imb: DataFrame, days: int, threshold: float = 5.0) -> DataFrame:
    return half_period_trend(price_envelope(imb, days), "mean_price", threshold, "bucket_start")


def day_ahead_trend(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    return half_period_trend(daily, "mean_price", threshold, "day")


def price_overlay(imb: DataFrame, dam: DataFrame, days: int, view: str = "history") -> DataFrame:
    """Both price feeds on one time axis per series, tagged by ``kind``.

    The history view pairs the price envelope with raw day-ahead rows up to 7
    days and daily day-ahead means beyond. The monitor view pairs resampled
    imbalance buckets with raw day-ahead rows.
    """
    from powerlens.operators.day_ahead import daily_price_range

    if view == "monitor":
        i = resample_imbalance(imb, days).select(*SERIES, F.col("bucket_start").alias("ts"), F.col("mean_price").alias("price"))
        d = priced(dam).select(*SERIES, F.col("start_time").alias("ts"), "price")
    else:
        i = price_envelope(imb, days).select(*SERIES, F.col("bucket_start").alias("ts"), F.col("mean_price").alias("price"))
        if envelope_grain(days) == "hour":
            d = priced(dam).select(*SERIES, F.col("start_time").alias("ts"), "price")
        else:
            d = daily_price_range(dam).select(
                *SERIES, F.col("day").cast("timestamp").alias("ts"), F.col("mean_price").alias("price")
            )
    return (
        i.withColumn("kind", F.lit("imbalance"))
        .unionByName(d.withColumn("kind", F.lit("day_ahead")))
        .select(*SERIES, "kind", "ts", "price")
    )


def hourly_cells(imb: DataFrame) -> DataFrame:
    """Price sums, counts and extremes per series, UTC day and hour: a small, exact summary.

    Daily and hourly price envelopes and heatmap cells can all be rolled up
    from it, which lets a report read the raw rows once.
    """
    return (
        imb.withColumn("day", F.to_date("start_time")).withColumn("hour", F.hour("start_time"))
        .groupBy(*SERIES, "day", "hour").agg(
            F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
            F.max("price").alias("high"), F.min("price").alias("low"),
        )
    )


def envelope_from_cells(cells: DataFrame, days: int) -> DataFrame:
    """The price envelope (as ``price_envelope``) rolled up from hourly cells."""
    grain = envelope_grain(days)
    if grain == "hour":
        start = F.col("day").cast("timestamp") + F.make_interval(hours=F.col("hour"))
        agg = cells.select(*SERIES, start.alias("bucket_start"), (F.col("price_sum") / F.col("price_n")).alias("mean_price"), "high", "low")
    else:
        agg = cells.groupBy(*SERIES, F.col("day").cast("timestamp").alias("bucket_start")).agg(
            (F.sum("price_sum") / F.sum("price_n")).alias("mean_price"), F.max("high").alias("high"), F.min("low").alias("low"),
        )
    return with_spine(agg, grain, {}).select(*SERIES, "bucket_start", "mean_price", "high", "low")
