"""Everything the period reports need to know about a day of imbalance prices, and its sum over days.

A day profile is one row per series and UTC day: counts, means, squared deviations, extremes,
the first and last reading and the sign flips. Profiles of days merge into those of any
period, so a report reads the five-minute rows once and then works on one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import safe_div
from powerlens.operators.flips import crosses_midnight, mark_flips
from powerlens.operators.imbalance import latest_key, spike_key

#: Prices whose mean is kept, by the sign of the net imbalance.
REGIMES = {"short": "niv < 0", "long": "niv >= 0", "long_or_null": "niv >= 0 or niv is null"}


def day_profile(imb: DataFrame) -> DataFrame:
    """One row per series and day of distinct rows.

    The sign flips need the rows of a day side by side and in order. The aggregate after
    them finds the rows so, and neither moves nor sorts them again.
    """
    price, niv = F.col("price"), F.col("niv")
    signed = F.when(F.col("sign").isNotNull(), F.struct("start_time", "niv", "sign"))
    regimes = [f(F.when(F.expr(rule), price)).alias(f"{name}_{k}") for name, rule in REGIMES.items() for k, f in (("sum", F.sum), ("n", F.count))]
    return mark_flips(imb).groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("n_all"), F.count(price).alias("n_prices"), F.sum(price).alias("price_sum"), F.var_pop(price).alias("price_var"),
        F.max(price).alias("peak_price"), F.min(price).alias("low_price"), F.count(niv).alias("n_niv"), F.count_if(niv < 0).alias("n_short"), *regimes,
        F.min(spike_key()).alias("spike"), F.max(latest_key("price", "niv")).alias("latest"), F.min("start_time").alias("first_time"),
        F.count_if("flip").alias("flips"), F.min(signed).alias("first_sign"), F.max(signed).alias("last_sign"),
    )


def period_profile(days: DataFrame) -> DataFrame:
    """The day profiles of each series merged into one row: the columns of ``imbalance_profile`` but for percentiles, and the flip rate."""
    series = Window.partitionBy(*SERIES)
    mean = F.sum("price_sum").over(series) / F.sum("n_prices").over(series)
    apart = F.col("price_sum") / F.col("n_prices") - F.col("_mean")
    rows = days.withColumn("_mean", mean).withColumn("_cross", crosses_midnight(F.col("first_sign.sign"), F.col("last_sign.sign")))
    total = lambda name: F.sum(name).alias(name)
    merged = rows.groupBy(*SERIES).agg(
        *map(total, ("n_all", "n_prices", "n_niv", "n_short", "price_sum", *(f"{r}_{k}" for r in REGIMES for k in ("sum", "n")))),
        F.max("peak_price").alias("peak_price"), F.min("low_price").alias("low_price"),
        F.sum(F.col("n_prices") * (F.col("price_var") + apart * apart)).alias("squares"),
        F.min("spike").alias("spike"), F.max("latest").alias("latest"),
        (F.sum("flips") + F.sum("_cross")).alias("flips"), F.min("first_time").alias("first_time"),
    )
    span = (F.unix_micros("latest.start_time") - F.unix_micros("first_time")) / 86_400_000_000.0
    ratio = lambda a, b: safe_div(F.col(a), F.col(b))
    return merged.select(
        *SERIES, "n_all", "n_prices", ratio("price_sum", "n_prices").alias("mean_price"), "peak_price", "low_price",
        F.when(F.col("n_prices") > 1, F.sqrt(F.col("squares") / (F.col("n_prices") - 1))).alias("sd_price"), "n_niv", "n_short",
        *(ratio(f"{r}_sum", f"{r}_n").alias(f"{r}_mean") for r in REGIMES),
        F.when(F.col("spike").isNotNull(), F.struct((-F.col("spike.below")).alias("price"), "spike.start_time", "spike.niv")).alias("spike"),
        F.struct("latest.start_time", "latest.price", "latest.niv").alias("latest"), "flips",
        (F.col("flips") / F.greatest(F.lit(1.0), span)).alias("flips_per_day"),
    )
