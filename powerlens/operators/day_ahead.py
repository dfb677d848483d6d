"""Day-ahead price analytics: daily ranges, rolling means, profiles and bands.

Rolling windows run over daily rows, which are already aggregated, so a
series' window holds at most a few thousand rows however long the raw feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import ladder, safe_div
from powerlens.operators.imbalance import cv_of
from powerlens.operators.prep import priced, with_day

PEAK_HOURS = (8, 20)
PRICE_BANDS = ("negative", "0_50", "50_100", "100_200", "200_plus")


def daily_price_range(dam: DataFrame) -> DataFrame:
    """Mean, high, low and spread per series and delivery day that has prices."""
    d = with_day(priced(dam)).groupBy(*SERIES, "day").agg(
        F.avg("price").alias("mean_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )
    return d.withColumn("spread", F.col("high") - F.col("low"))


def _by_day(rows: int):
    return Window.partitionBy(*SERIES).orderBy("day").rowsBetween(-(rows - 1), 0)


def rolling_daily_mean(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of the current and up to ``rows - 1`` previous daily means (rows, not days)."""
    return daily.select(
        *SERIES, "day", "mean_price", F.avg("mean_price").over(_by_day(rows)).alias("rolling_mean")
    )


def day_on_day_change(daily: DataFrame) -> DataFrame:
    """Change and % change of the daily mean from the previous day row."""
    w = Window.partitionBy(*SERIES).orderBy("day")
    prev = F.lag("mean_price").over(w)
    d = daily.withColumn("prev", prev)
    change = F.col("mean_price") - F.col("prev")
    return d.select(
        *SERIES, "day", "mean_price", change.alias("change"),
        safe_div(change * 100.0, F.col("prev")).alias("pct_change"),
        F.when(change < 0, "down").otherwise("up").alias("direction"),
    )


def day_ahead_trend_kpis(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of daily means, the latest rolling mean and its gap, the latest change."""
    w = Window.partitionBy(*SERIES).orderBy("day")
    d = daily.select(
        *SERIES, "day", "mean_price",
        F.avg("mean_price").over(_by_day(rows)).alias("rolling_mean"),
        (F.col("mean_price") - F.lag("mean_price").over(w)).alias("change"),
        F.lag("mean_price").over(w).alias("prev"),
    ).withColumn("pct_change", safe_div(F.col("change") * 100.0, F.col("prev")))
    agg = d.groupBy(*SERIES).agg(
        F.avg("mean_price").alias("mean_of_daily"),
        F.max_by("rolling_mean", "day").alias("latest_rolling"),
        F.max_by("change", "day").alias("change"),
        F.max_by("pct_change", "day").alias("pct_change"),
        F.count(F.lit(1)).alias("n_days"),
    )
    single = F.col("n_days") == 1
    return agg.select(
        *SERIES, "mean_of_daily", "latest_rolling",
        (F.col("latest_rolling") - F.col("mean_of_daily")).alias("rolling_gap"),
        F.when(single, F.lit(0.0)).otherwise(F.col("change")).alias("latest_change"),
        F.when(single, F.lit(0.0)).otherwise(F.col("pct_change")).alias("latest_pct_change"),
    )


def rate_daily_spreads(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Rate each day's spread against the series' median spread."""
    d = daily.select(
        *SERIES, "day", "spread", F.avg("spread").over(_by_day(rows)).alias("rolling_spread"),
        F.median("spread").over(Window.partitionBy(*SERIES)).alias("median_spread"),
    )
    return d.select(
        *SERIES, "day", "spread", "rolling_spread", "median_spread",
        F.when(F.col("spread") > F.col("median_spread") * 1.5, "extreme")
        .when(F.col("spread") > F.col("median_spread"), "wide")
        .otherwise("normal").alias("rating"),
    )


def _hourly(dam: DataFrame, quantiles) -> DataFrame:
    p = priced(dam).withColumn("hour", F.hour("start_time"))
    return p.groupBy(*SERIES, "hour").agg(
        F.avg("price").alias("mean"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        quantiles.alias("q"),
        F.sum("price").alias("_sum"),
        F.count("price").alias("_n"),
    )


def hourly_profile(dam: DataFrame) -> DataFrame:
    """Mean, high, low, exact P10 and P90 per hour of day, flagged peak or off-peak."""
    h = _hourly(dam, F.percentile("price", [0.1, 0.9]))
    w = Window.partitionBy(*SERIES)
    return h.select(
        *SERIES, F.col("hour").cast("int"), "mean", "high", "low",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p90"),
        F.col("hour").between(PEAK_HOURS[0], PEAK_HOURS[1] - 1).alias("is_peak"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("overall_mean"),
    )


def approx_hourly_profile(dam: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The hourly profile with P10 and P90 from a mergeable quantile sketch.

    The sketch's rank error is at most n / accuracy, and its size does not grow
    with the group, so a hot hour never has to fit in one task's memory.
    """
    h = _hourly(dam, F.percentile_approx("price", [0.1, 0.9], accuracy))
    return h.select(
        *SERIES, F.col("hour").cast("int"), "mean", "high", "low",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p90"),
    )


def hourly_profile_extremes(profile: DataFrame) -> DataFrame:
    """Dearest and cheapest hour and the dearest hour's premium over the mean of hourly means."""
    agg = profile.groupBy(*SERIES).agg(
        F.min_by(F.struct("hour", "mean"), F.struct(-F.col("mean"), F.col("hour"))).alias("dear"),
        F.min_by(F.struct("hour", "mean"), F.struct(F.col("mean"), F.col("hour"))).alias("cheap"),
        F.avg("mean").alias("mean_of_hourly"),
    )
    return agg.select(
        *SERIES,
        F.col("dear.hour").alias("dear_hour"), F.col("dear.mean").alias("dear_mean"),
        F.col("cheap.hour").alias("cheap_hour"), F.col("cheap.mean").alias("cheap_mean"),
        "mean_of_hourly",
        (F.col("dear.mean") - F.col("mean_of_hourly")).alias("dear_premium"),
    )


def price_zones(dam: DataFrame) -> DataFrame:
    """Count and share of prices in five bands; empty bands appear with 0."""
    p = F.col("price")
    conds = {
        "negative": p < 0,
        "0_50": (p >= 0) & (p < 50),
        "50_100": (p >= 50) & (p < 100),
        "100_200": (p >= 100) & (p < 200),
        "200_plus": p >= 200,
    }
    agg = priced(dam).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(conds[b]).alias(f"b{i}") for i, b in enumerate(PRICE_BANDS)],
    )
    rows = F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"b{i}").cast("bigint").alias("n"))
        for i, b in enumerate(PRICE_BANDS)
    ])
    out = agg.select(*SERIES, "total", F.inline(rows))
    return out.select(*SERIES, "band", "n", (F.col("n") * 100.0 / F.col("total")).alias("pct"))


def day_ahead_profile(dam: DataFrame) -> DataFrame:
    """Every per-series day-ahead aggregate of the period views, in one pass.

    Summary, peak premium, mean and latest price are projections of it; unused
    aggregates are pruned by Catalyst.
    """
    p = F.col("price")
    hour = F.hour("start_time")
    peak = hour.between(PEAK_HOURS[0], PEAK_HOURS[1] - 1)
    latest_key = F.struct(F.col("start_time"), p.isNotNull(), p)
    return dam.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_prices"),
        F.avg(p).alias("mean"), F.max(p).alias("high"), F.min(p).alias("low"),
        F.stddev_samp(p).alias("sd"),
        F.count_if(p > 100).alias("n_above_100"),
        F.count_if(p < 50).alias("n_below_50"),
        F.avg(F.when(peak, p)).alias("peak_mean"),
        F.avg(F.when(~peak, p)).alias("offpeak_mean"),
        F.max_by(F.struct("start_time", "price"), latest_key).alias("latest"),
    )


def summary_columns(profile: DataFrame) -> DataFrame:
    prof = profile.where(F.col("n_prices") > 0)
    cv_pct = cv_of(F.col("sd"), F.col("mean")) * 100.0
    out = prof.select(
        *SERIES, "mean", "high", "low", "sd", cv_pct.alias("cv_pct"),
        (F.col("n_above_100") * 100.0 / F.col("n_prices")).alias("pct_above_100"),
        (F.col("n_below_50") * 100.0 / F.col("n_prices")).alias("pct_below_50"),
    )
    return out.select(
        "*",
        ladder("cv_pct", [(">", 60.0, "high"), (">", 35.0, "moderate")], "low").alias("cv_rating"),
        ladder("pct_above_100", [(">", 20.0, "frequent"), (">", 5.0, "occasional")], "rare")
        .alias("above_100_rating"),
    )


def day_ahead_summary(dam: DataFrame) -> DataFrame:
    """Level, dispersion, shares above 100 and below 50 EUR/MWh, and their ratings."""
    return summary_columns(day_ahead_profile(dam))


def premium_columns(profile: DataFrame) -> DataFrame:
    prof = profile.where(F.col("n_prices") > 0)
    ok = (F.col("peak_mean") != 0) & (F.col("offpeak_mean") > 0)
    return prof.select(
        *SERIES, "peak_mean", "offpeak_mean",
        F.when(ok, (F.col("peak_mean") / F.col("offpeak_mean") - 1) * 100.0).alias("premium_pct"),
    )


def peak_offpeak_premium(dam: DataFrame) -> DataFrame:
    """Mean price in peak hours [08:00, 20:00) UTC against the rest, and the premium in %."""
    return premium_columns(day_ahead_profile(dam))
