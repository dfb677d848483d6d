"""Runs of missing intervals in the price feeds, as a list for reloading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerlens import SERIES

DAY_SECONDS = 86_400


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Each run of consecutive missing slots per series and feed.

    ``prices`` has (market, zone, feed, start_time); the imbalance feed has slots of five
    minutes, the day-ahead feed of an hour. Filled slots are gathered per day, at most
    288 of them, and each day starts from the last filled slot of the day before, so
    no task sorts the raw rows of a whole series.
    """
    step = F.when(F.col("feed") == "imbalance", 300).otherwise(3600)
    slot = F.floor(F.unix_seconds("start_time") / step)
    filled = prices.where(F.col("start_time").isNotNull()).select(*SERIES, "feed", step.alias("step"), slot.alias("slot"))
    days = filled.groupBy(*SERIES, "feed", "step", F.floor(F.col("slot") * F.col("step") / DAY_SECONDS).alias("day")).agg(F.sort_array(F.collect_set("slot")).alias("slots"))
    last = F.lag(F.array_max("slots")).over(Window.partitionBy(*SERIES, "feed").orderBy("day"))
    chained = days.withColumn("slots", F.concat(F.array_compact(F.array(last)), "slots"))
    steps = F.zip_with(F.slice("slots", 1, F.size("slots") - 1), F.slice("slots", 2, F.size("slots")), lambda a, b: F.struct((a + 1).alias("first"), b.alias("next")))
    gaps = chained.select(*SERIES, "feed", "step", F.inline(F.filter(steps, lambda g: g["next"] > g["first"])))
    return gaps.select(
        *SERIES, "feed", F.timestamp_seconds(F.col("first") * F.col("step")).alias("gap_start"),
        F.timestamp_seconds(F.col("next") * F.col("step")).alias("gap_end"), (F.col("next") - F.col("first")).alias("n_missing"),
    )
