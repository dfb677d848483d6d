"""Prices weighted by volume: what contracted positions cost and what wind output earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import safe_div
from powerlens.operators.daily import daily_dam_mean
from powerlens.operators.prep import priced


def volume_weighted_capture(positions: DataFrame, imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Cost of each day's contracted volumes at imbalance prices, and their capture rate against day-ahead.

    Inputs are distinct rows. A revised price row never doubles a volume: an interval's
    price is the mean of its prices. Intervals without a price count in the contracted
    volume only.
    """
    price = priced(imb).groupBy(*SERIES, "start_time").agg(F.avg("price").alias("price"))
    held = positions.where(F.col("contracted_mwh") > 0).join(price, [*SERIES, "start_time"], "left")
    mwh, known = F.col("contracted_mwh"), F.col("price").isNotNull()
    days = held.groupBy(*SERIES, F.to_date("start_time").alias("day")).agg(
        F.sum(mwh).alias("contracted_mwh"),
        F.coalesce(F.sum(F.when(known, mwh)), F.lit(0.0)).alias("priced_mwh"),
        F.sum(mwh * F.col("price")).alias("cost_eur"),
    )
    out = days.withColumn("weighted_price", safe_div("cost_eur", "priced_mwh")).join(daily_dam_mean(dam), [*SERIES, "day"], "left")
    rate = F.when(F.col("dam_mean") > 0, F.col("weighted_price") * 100.0 / F.col("dam_mean"))
    return out.select(*SERIES, "day", "contracted_mwh", "priced_mwh", "cost_eur", "weighted_price", "dam_mean", rate.alias("capture_pct"))


def wind_capture_rates(hourly: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly price that wind output earned against the plain mean price, per series and feed.

    ``hourly`` holds grid means per hour, ``prices`` rows of (market, zone, feed,
    start_time, price). Only hours with both wind output and a price count.
    """
    mean = priced(prices).groupBy(*SERIES, "feed", F.date_trunc("hour", "start_time").alias("hour")).agg(F.avg("price").alias("price"))
    wind = hourly.where(F.col("wind_mw").isNotNull()).select(*SERIES, "hour", F.greatest("wind_mw", F.lit(0.0)).alias("wind"))
    months = mean.join(wind, [*SERIES, "hour"]).groupBy(*SERIES, "feed", F.trunc(F.to_date("hour"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("wind").alias("wind_mwh"), F.avg("price").alias("mean_price"),
        F.sum(F.col("wind") * F.col("price")).alias("earned"),
    )
    out = months.withColumn("wind_price", safe_div("earned", "wind_mwh")).drop("earned")
    return out.withColumn("capture_pct", F.when(F.col("mean_price") > 0, F.col("wind_price") * 100.0 / F.col("mean_price")))
