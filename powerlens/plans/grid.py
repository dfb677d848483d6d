"""Jobs over grid operator downloads, from raw CSV to the daily generation mix.

Jobs with ``start`` and ``end`` cover the days between them; a side left out is open.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens.operators import capture
from powerlens.operators import grid as ops
from powerlens.operators.distributions import tag_feeds
from powerlens.session import new_work_path
from powerlens.sources import tables
from powerlens.sources.grid_feeds import feed_layout, grid_records
from powerlens.sources.grid_feeds import grid_feed_coverage as coverage
from powerlens.sources.grid_feeds import parse_grid_feeds as parse


def _covering(files: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Downloads whose window reaches into the days from ``start`` to ``end``."""
    if start is not None:
        files = files.where(F.col("date_to").isNull() | (F.col("date_to") >= F.lit(start)))
    if end is not None:
        files = files.where(F.col("date_from").isNull() | (F.col("date_from") <= F.lit(end)))
    return files


def _on_days(rows: DataFrame, start: date | None, end: date | None) -> DataFrame:
    if start is not None:
        rows = rows.where(F.to_date("ts") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.to_date("ts") <= F.lit(end))
    return rows


def parse_grid_feeds(spark, tables_dir, start: date | None = None, end: date | None = None):
    """Readings of the days from ``start`` to ``end``; downloads of other days are not parsed."""
    files = _covering(tables.read_table(spark, tables_dir, "grid_files"), start, end)
    return _on_days(parse(files, tables.read_table(spark, tables_dir, "feed_columns")), start, end)


def align_grid_feeds(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.align_grid_feeds(parse_grid_feeds(spark, tables_dir, start, end))


def grid_hourly(spark, tables_dir, start: date | None = None, end: date | None = None):
    files = _covering(tables.read_table(spark, tables_dir, "grid_files"), start, end)
    layout = feed_layout(tables.read_table(spark, tables_dir, "feed_columns"))
    return ops.hourly_from_records(_on_days(grid_records(files, layout), start, end), layout)


def derive_carbon_intensity(spark, tables_dir, start: date | None = None, end: date | None = None):
    h = ops.derive_carbon_intensity(grid_hourly(spark, tables_dir, start, end))
    return h.select("market", "zone", "hour", "generation_mw", "co2_emission", "co2_intensity", "derived")


def grid_daily(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.grid_daily(ops.derive_carbon_intensity(grid_hourly(spark, tables_dir, start, end)))


def generation_split(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.generation_split(grid_daily(spark, tables_dir, start, end))


def wind_penetration(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.wind_penetration(grid_daily(spark, tables_dir, start, end))


def rate_grid_days(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.rate_grid_days(grid_daily(spark, tables_dir, start, end))


def grid_period_kpis(spark, tables_dir, start: date | None = None, end: date | None = None):
    return ops.grid_period_kpis(grid_daily(spark, tables_dir, start, end))


def grid_feed_coverage(spark, tables_dir):
    return coverage(tables.read_table(spark, tables_dir, "grid_files"), tables.read_table(spark, tables_dir, "feed_columns"))


def wind_capture_rates(spark, tables_dir, start: date | None = None, end: date | None = None):
    prices = tag_feeds(tables.imbalance(spark, tables_dir, start, end), tables.day_ahead(spark, tables_dir, start, end))
    return capture.wind_capture_rates(grid_hourly(spark, tables_dir, start, end), prices)


def grid_mix_daily(spark: SparkSession, tables_dir: str, output_path: str | None = None, start: date | None = None, end: date | None = None) -> DataFrame:
    """Write the daily grid mix table (Parquet, partitioned by market) and return it as stored.

    Missing feeds and unreadable downloads become null columns; they never fail the job.
    """
    out = output_path or new_work_path(spark, "grid_mix_daily")
    mix = ops.grid_mix_daily(grid_hourly(spark, tables_dir, start, end))
    mix.write.partitionBy("market").parquet(out)
    stored = spark.read.schema(mix.schema).parquet(out)
    return stored.select(
        "market", "zone", "day", "generation_mw", "wind_mw", "demand_mw", "co2_intensity",
        "interconnection_net_mw", "fossil_mw", "renewable_mw", "renewable_pct", "fossil_pct",
        "wind_pct", "renewable_rating", "wind_rating", "intensity_rating", "flow",
    )
