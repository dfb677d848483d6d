"""Weekly views of both price feeds, Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import safe_div
from powerlens.operators.daily import capture_rate, day_ahead_profile
from powerlens.operators.flips import flip_rate
from powerlens.operators.imbalance import cv_of, imbalance_profile


def week_of(day) -> F.Column:
    return F.to_date(F.date_trunc("week", day))


def price_overlay_monitor(imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Both feeds row by row with the week they belong to; imbalance prices are split by regime."""
    price, niv, none = F.col("price"), F.col("niv"), F.lit(None).cast("double")
    i = imb.select(
        *SERIES, week_of("trade_date").alias("week_start"), F.lit("imbalance").alias("kind"), F.col("start_time").alias("ts"), "price", "niv",
        F.when(niv < 0, price).alias("short_price"), F.when(niv >= 0, price).alias("long_price"),
    )
    d = dam.select(
        *SERIES, week_of("start_time").alias("week_start"), F.lit("day_ahead").alias("kind"), F.col("start_time").alias("ts"), "price",
        none.alias("niv"), none.alias("short_price"), none.alias("long_price"),
    )
    return i.unionByName(d)


def weekly_market_report(imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Price level, volatility, regimes, flips, basis and capture rate of every week by itself.

    Each week of a series is handed to the period operators as a series of its own, by
    making the week a part of the zone key.
    """
    def weekly(df, day):
        return df.withColumn("zone", F.struct("zone", week_of(day).alias("week_start")))

    imb, dam = weekly(imb, "trade_date"), weekly(dam, "start_time")
    d = day_ahead_profile(dam).select(*SERIES, F.col("mean").alias("dam_mean"))
    rows = imbalance_profile(imb).join(flip_rate(imb).select(*SERIES, "flips", "flips_per_day"), list(SERIES), "left").join(d, list(SERIES), "left")
    mean = F.col("mean_price")
    return rows.select(
        "market", F.col("zone.zone").alias("zone"), F.col("zone.week_start").alias("week_start"), F.col("n_all").alias("n_rows"),
        "mean_price", "peak_price", "sd_price", cv_of(F.col("sd_price"), mean).alias("cv"),
        safe_div(F.col("n_short") * 100.0, F.col("n_all")).alias("pct_short"), "short_mean", "long_mean",
        *[F.col("pcts")[i].alias(p) for i, p in ((0, "p10"), (2, "p50"), (4, "p90"))],
        "flips", "flips_per_day", "dam_mean", (mean - F.col("dam_mean")).alias("basis"), capture_rate(mean, F.col("dam_mean")).alias("overall_rate"),
    )
