"""Nightly loads run again, morning by morning, as they would have gone at the time.

A replay shows what each night would have changed: which prices were new, which were
corrected by a later report and which were loaded a second time for nothing. Every run
only sees the downloads that had landed by then and goes on from the tables that the run
before it published. Downloads are parsed once for all runs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.plans.reports import refresh_window
from powerlens.published import publish, version_of
from powerlens.session import new_work_path
from powerlens.sinks.tables import publish_merged
from powerlens.sources import reports, tables

FIRST_MORNING, LAST_MORNING = date(2025, 12, 19), date(2026, 1, 2)
FEEDS = {"imbalance": ("imbalance_prices", tables.IMBALANCE_COLUMNS), "day_ahead": ("dam_prices", tables.DAY_AHEAD_COLUMNS)}
LOG = "as_of date, feed string, market string, zone string, trade_date date, n_new bigint, n_changed bigint, n_same bigint"
#: A merge over a range without days replaces single intervals and never whole dates.
NO_DAYS = (date(1970, 1, 2), date(1970, 1, 1))


def parse_downloads(spark: SparkSession, tables_dir: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """The accepted downloads of ``feed`` without their bodies, and the typed rows of all of them, both as stored."""
    files = tables.read_table(spark, tables_dir, "report_files").where(F.col("kind") == feed)
    found = files.where(reports.accepted(files))
    fields = reports.IMBALANCE_FIELDS if feed == "imbalance" else reports.DAY_AHEAD_FIELDS
    parts = {
        "downloads": found.select("doc_id", *SERIES, "name", "location", "fetched_at"),
        "rows": reports.typed_rows(reports.parse_documents(found, "Row", fields), feed),
    }
    path = new_work_path(spark, f"parsed-{feed}")
    for name, part in parts.items():
        part.write.parquet(f"{path}/{name}")
    return tuple(spark.read.schema(part.schema).parquet(f"{path}/{name}") for name, part in parts.items())


def batch_of(downloads: DataFrame, rows: DataFrame, as_of: date) -> DataFrame:
    """Rows of the two trade dates before ``as_of``, from the downloads that had landed by the end of that day."""
    landed = downloads.where(F.col("fetched_at") < F.lit(as_of + timedelta(days=1)).cast("timestamp"))
    start, end = refresh_window(as_of)
    wanted = rows.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    return wanted.join(reports.chosen_ids(landed), "doc_id", "left_semi").drop("doc_id")


def compare_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per series and trade date, how many intervals of ``batch`` are new, changed or the same in ``stored``.

    Repeated rows count once, and null equals null.
    """
    keys = [*SERIES, "start_time"]
    row = F.array_sort(F.collect_set(F.struct(*stored.columns)))
    after = batch.groupBy(*keys).agg(row.alias("after"), F.collect_set("trade_date").alias("dates"))
    before = stored.join(batch.select(*keys).distinct(), keys, "left_semi").groupBy(*keys).agg(row.alias("before"))
    new, same = F.col("before").isNull(), F.col("before") == F.col("after")
    found = after.join(before, keys, "left").withColumn("trade_date", F.explode("dates"))
    return found.groupBy(*SERIES, "trade_date").agg(
        F.count_if(new).alias("n_new"), F.count_if(~new & ~same).alias("n_changed"), F.count_if(~new & same).alias("n_same"),
    )


def load_batch(spark: SparkSession, output_path: str, feed: str, batch: DataFrame, as_of: date, log_path: str) -> None:
    """Merge ``batch`` into the table of ``feed`` published under ``output_path``, publish it again and log what changed.

    An interval in the batch replaces the stored rows of its series and start time, and
    all other rows stay. An empty batch leaves the table as it is.
    """
    name, columns = FEEDS[feed]
    times = batch.agg(F.min("start_time").alias("first"), F.max("start_time").alias("last")).first()
    if times["first"] is None:
        return
    path = tables.table_path(output_path, name)
    stored = tables.read_path(spark, path).select(*columns)
    near = stored.where(F.col("start_time").between(F.lit(times["first"]), F.lit(times["last"])))
    log = compare_batch(near, batch.select(*columns)).select(F.lit(as_of).alias("as_of"), F.lit(feed).alias("feed"), "*")
    log.write.mode("append").parquet(log_path)
    publish_merged(spark, path, path, stored, batch, *NO_DAYS)


def replay_nightly_loads(spark, tables_dir, first: date = FIRST_MORNING, last: date = LAST_MORNING, output_path: str | None = None):
    """Run the nightly load for every morning from ``first`` to ``last`` and return what each run changed.

    One row per morning, feed, series and trade date that had reports. Both price tables are
    published under ``output_path`` after every run. Tables published there already are gone
    on from; otherwise the first run starts from those in ``tables_dir``.
    """
    out, log_path = output_path or new_work_path(spark, "replayed-loads"), new_work_path(spark, "load-log")
    spark.createDataFrame([], LOG).write.parquet(log_path)
    parsed = {}
    for feed, (name, columns) in FEEDS.items():
        source, target = tables.table_path(tables_dir, name), tables.table_path(out, name)
        if version_of(spark, target) is None:
            publish(spark, source, target, tables.read_path(spark, source).select(*columns), set(), "trade_date")
        downloads, rows = parse_downloads(spark, tables_dir, feed)
        parsed[feed] = downloads, rows, {r["trade_date"] for r in rows.select("trade_date").distinct().collect()}
    for morning in range((last - first).days + 1):
        as_of = first + timedelta(days=morning)
        for feed, (downloads, rows, dates) in parsed.items():
            if dates.intersection(refresh_window(as_of)):
                load_batch(spark, out, feed, batch_of(downloads, rows, as_of), as_of, log_path)
    return spark.read.schema(LOG).parquet(log_path)
