"""Readers for the stored tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``, or one published under that name (see
``powerlens.published``). The loaded price
tables may hold exact repeated rows from re-runs; ``imbalance`` and
``day_ahead`` return them once, which every analytic expects.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens.published import read_version, version_of
from powerlens.session import prepare

IMBALANCE_COLUMNS = ["market", "zone", "trade_date", "start_time", "end_time", "price", "niv"]
DAY_AHEAD_COLUMNS = ["market", "zone", "trade_date", "start_time", "end_time", "price"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table as a pattern, which a stream can read whether it is one file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_path(spark, table_path(folder, name))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """The table stored at ``path``, in its newest version if it has been published there."""
    prepare(spark)
    version = version_of(spark, path)
    return read_version(spark, version) if version else spark.read.parquet(path)


def within(rows: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Rows whose trade date lies in [start, end]; a side left out is open."""
    if start is not None:
        rows = rows.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(end))
    return rows


def imbalance(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Distinct imbalance rows of the trade dates from ``start`` to ``end``: an exact repeated row counts once."""
    return within(read_table(spark, folder, "imbalance_prices"), start, end).select(*IMBALANCE_COLUMNS).distinct()


def day_ahead(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Distinct day-ahead rows of the trade dates from ``start`` to ``end``: an exact repeated row counts once."""
    return within(read_table(spark, folder, "dam_prices"), start, end).select(*DAY_AHEAD_COLUMNS).distinct()


