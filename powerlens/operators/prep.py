"""Input preparation shared by the imbalance and day-ahead operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``start_time`` (not the trade date)."""
    if "day" in df.columns:
        return df
    return df.withColumn("day", F.to_date("start_time"))


def distinct_by_day(df: DataFrame) -> DataFrame:
    """Distinct rows with their UTC ``day``, ready for per-day windows.

    The de-duplication combines map-side first, so a group of exact copies, even
    a third of all rows, shrinks to one row before any shuffle. The later per-day
    window, aggregate and join then share one (market, zone, day) partitioning,
    and a day holds a bounded number of intervals, so a series with a third of
    all rows still spreads over many tasks.
    """
    return with_day(df).distinct()


def priced(df: DataFrame) -> DataFrame:
    return df.where(F.col("price").isNotNull())
