"""Jobs that load landed report downloads into the price tables, and CSV exports."""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.operators.daily import DAILY_SUMMARY, DAILY_SUMMARY_SCHEMA, daily_summary
from powerlens.operators.prep import distinct_by_day
from powerlens.plans.defaults import AS_OF, BACKFILL_END, BACKFILL_START, HISTORY_END, HISTORY_START
from powerlens.published import Version, among, changed_dates, publish, read_version, version_of
from powerlens.session import checkpoint_root, new_work_path
from powerlens.sinks import csv as csv_sink
from powerlens.sinks.tables import merge_batch, publish_merged
from powerlens.sources import day_ahead_api, reports, tables

IMBALANCE_SCHEMA = (
    "market string, zone string, trade_date date, start_time timestamp, end_time timestamp, price double, niv double"
)
SCENARIO_COMPARISON_SCHEMA = (
    "market string, zone string, rank int, scenario_id string, name string, published_at timestamp, "
    "price_y0 double, price_y2 double, price_y5 double"
)


def _files(spark, d):
    return tables.read_table(spark, d, "report_files")


def report_manifest(spark, tables_dir, start: date = BACKFILL_START, end: date = BACKFILL_END):
    return reports.report_manifest(_files(spark, tables_dir), start, end)


def resolve_reports(spark, tables_dir, start: date = BACKFILL_START, end: date = BACKFILL_END):
    files = _files(spark, tables_dir)
    return reports.resolve_reports(reports.report_manifest(files, start, end), files)


def parse_attribute_reports(spark, tables_dir):
    return reports.parse_attribute_reports(_files(spark, tables_dir))


def coerce_report_types(spark, tables_dir):
    return reports.coerce_report_types(reports.parse_attribute_reports(_files(spark, tables_dir)))


def parse_day_ahead_documents(spark, tables_dir):
    return day_ahead_api.parse_day_ahead_documents(tables.read_table(spark, tables_dir, "dam_responses"))


def load_day_ahead_responses(spark, tables_dir, output_path: str | None = None):
    """Day-ahead table rows from API responses, one price per series and time, written by trade_date."""
    out = output_path or new_work_path(spark, "day-ahead-responses")
    rows = day_ahead_api.day_ahead_prices(tables.read_table(spark, tables_dir, "dam_responses"))
    rows.repartition("trade_date").write.partitionBy("trade_date").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*tables.DAY_AHEAD_COLUMNS)


def store_landed_reports(spark, tables_dir, output_path: str | None = None):
    """Add landed downloads to a table stored by the day in their name; return its downloads per series, feed and day.

    The daily loads then read the reports of their days instead of every body. Only new
    downloads are added, so landing the same ones again changes nothing.
    """
    target = tables.table_path(output_path or new_work_path(spark, "landed-reports"), "report_files")
    landed = reports.by_report_date(_files(spark, tables_dir))
    known = version_of(spark, target)
    if known:
        landed = landed.join(read_version(spark, known).select("doc_id"), "doc_id", "left_anti").select(*known.layout.names)
    dates = {r["report_date"] for r in landed.select("report_date").distinct().collect()}
    kept = [read_version(spark, known).where(among("report_date", dates))] if known else []
    rows = landed.unionByName(kept[0]) if kept else landed
    stored = read_version(spark, publish(spark, target, target, rows, dates, "report_date", ["kind", *SERIES, "name"]))
    return stored.groupBy(*SERIES, "kind", "report_date").agg(
        F.count("*").alias("n_files"), F.count_if(reports.accepted(stored)).cast("bigint").alias("n_accepted"), F.countDistinct("name").alias("n_reports"),
    )


def nightly_market_update(spark, tables_dir, as_of: date = AS_OF, output_path: str | None = None):
    """Refresh both price tables from the landed reports and bring the daily summary up to date.

    ``tables_dir`` holds the landed reports. The tables are published under ``output_path``;
    a later run with the same path goes on from there, and the first one from the tables in
    ``tables_dir``. Only days that a run touches are written or summarised again.
    """
    out = output_path or new_work_path(spark, "market-update")
    daily_refresh_imbalance(spark, tables_dir, as_of, out)
    daily_refresh_day_ahead(spark, tables_dir, as_of, out)
    return read_version(spark, refresh_summary(spark, out)).select(*DAILY_SUMMARY)


def refresh_summary(spark: SparkSession, folder: str) -> Version:
    """Bring ``daily_summary`` in ``folder`` in line with the price tables published there.

    The summary notes which versions of the tables it was made from, so a run that broke off
    in between is made good by the next one.
    """
    path = tables.table_path(folder, "daily_summary")
    names = {"imbalance_prices": tables.IMBALANCE_COLUMNS, "dam_prices": tables.DAY_AHEAD_COLUMNS}
    now = {name: version_of(spark, tables.table_path(folder, name)) for name in names}
    stored = version_of(spark, path)
    seen = json.loads(stored.note) if stored else {}
    days: set[date] | None = set()
    for name, version in now.items():
        before = version_of(spark, tables.table_path(folder, name), seen[name]) if name in seen else None
        dates = changed_dates(before, version)
        if dates is None:
            days = None
            break
        rows = [read_version(spark, v).where(among("trade_date", dates)).select(F.to_date("start_time").alias("day")) for v in (before, version)]
        days |= {r["day"] for r in rows[0].union(rows[1]).distinct().collect()} if dates else set()
    imb, dam = (read_version(spark, now[name]).select(*columns) for name, columns in names.items())
    if days is not None:
        imb, dam = (on_days(t, days) for t in (imb, dam))
    summary = daily_summary(distinct_by_day(imb), dam.distinct())
    if days is None:
        summary = summary.checkpoint(eager=True)
        days = {r["day"] for r in summary.select("day").distinct().collect()}
    return publish(spark, path, path, summary, days, "day", SERIES, json.dumps({name: version.number for name, version in now.items()}))


def on_days(rows: DataFrame, days: set[date]) -> DataFrame:
    """Rows that start on one of ``days`` (UTC), with a range of times that reaches the scan."""
    if not days:
        return rows.limit(0)
    low, high = (F.lit(d).cast("timestamp") for d in (min(days), max(days) + timedelta(days=1)))
    return rows.where((F.col("start_time") >= low) & (F.col("start_time") < high) & F.to_date("start_time").isin(sorted(days)))


def due_report_flags(files: DataFrame, kind: str) -> DataFrame:
    """Due reports of ``kind`` that failed or are missing, over each series' landed days.

    A series' days run from the first to the last day stamped in its landed names of that
    kind. If none of them landed, the days of its other reports count.
    """
    stamp = reports.name_stamp_date(F.col("name"))
    day = F.when(F.col("kind") == "day_ahead", F.date_sub(stamp, 1)).otherwise(stamp)
    own = F.when(F.col("kind") == kind, day)
    span = files.groupBy(*SERIES).agg(F.coalesce(F.min(own), F.min(day)).alias("d0"), F.coalesce(F.max(own), F.max(day)).alias("d1"))
    span = span.where(F.col("d0").isNotNull())
    series_days = span.select(*SERIES, F.explode(F.sequence("d0", "d1")).alias("day"))
    manifest = reports.due_reports(series_days).where(F.col("kind") == kind)
    flags = reports.resolve_reports(manifest, files.where(F.col("kind") == kind))
    return flags.where(F.col("outcome") != "accepted")


def _ingest(spark: SparkSession, tables_dir: str, kind: str, output_path: str | None) -> DataFrame:
    """Write typed rows partitioned by trade_date, the quarantine and the due-report flags.

    Documents are parsed once; the parsed copy is checkpointed under the shared
    checkpoint folder and both the rows and the quarantine are read from it.
    """
    out = output_path or new_work_path(spark, f"ingest-{kind}")
    files = _files(spark, tables_dir)
    checkpoint_root(spark)
    parsed = reports.parse_chosen(files, kind).checkpoint(eager=True)
    rows = reports.typed_rows(parsed, kind)
    rows.write.partitionBy("trade_date").parquet(f"{out}/rows")
    reports.quarantine_of(parsed).write.parquet(f"{out}/quarantine")
    due_report_flags(files, kind).write.parquet(f"{out}/flags")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def ingest_imbalance_reports(spark, tables_dir, output_path: str | None = None):
    """Typed imbalance rows from landed reports, written by trade_date; malformed documents quarantined."""
    rows = _ingest(spark, tables_dir, "imbalance", output_path)
    return rows.select(*SERIES, "trade_date", "start_time", "end_time", "price", "niv", "doc_id")


def ingest_day_ahead_reports(spark, tables_dir, output_path: str | None = None):
    """Typed day-ahead rows from landed reports (archive copy as fallback), written by trade_date."""
    rows = _ingest(spark, tables_dir, "day_ahead", output_path)
    return rows.select(*SERIES, "trade_date", "start_time", "end_time", "price", "doc_id")


def _published_after(spark, tables_dir, name, batch, start, end, columns, output_path):
    """Merge ``batch`` into a price table and publish it under ``output_path``, going on from what is published there."""
    out = tables.table_path(output_path or new_work_path(spark, f"{name}-refreshed"), name)
    source = out if version_of(spark, out) else tables.table_path(tables_dir, name)
    stored = tables.read_path(spark, source).select(*columns)
    return read_version(spark, publish_merged(spark, source, out, stored, batch, start, end)).select(*columns)


def replace_date_range(spark: SparkSession, tables_dir: str, start: date = BACKFILL_START, end: date = BACKFILL_END, output_path: str | None = None) -> DataFrame:
    """Backfill: replace [start, end] of the imbalance table with every landed report's rows and publish it."""
    batch = reports.ingest_imbalance_reports(_files(spark, tables_dir)).drop("doc_id")
    return _published_after(spark, tables_dir, "imbalance_prices", batch, start, end, tables.IMBALANCE_COLUMNS, output_path)


def refresh_window(as_of: date) -> tuple[date, date]:
    """The two trade dates before ``as_of``; the overlap picks up late reports."""
    return as_of - timedelta(days=2), as_of - timedelta(days=1)


def daily_refresh_imbalance(spark, tables_dir, as_of: date = AS_OF, output_path: str | None = None):
    """Daily load of the imbalance table for the two trade dates before ``as_of``.

    Only reports stamped with a window day are parsed.
    """
    start, end = refresh_window(as_of)
    stamped = reports.stamped_between(_files(spark, tables_dir), start, end)
    batch = reports.ingest_imbalance_reports(stamped).drop("doc_id")
    return _published_after(spark, tables_dir, "imbalance_prices", batch, start, end, tables.IMBALANCE_COLUMNS, output_path)


def daily_refresh_day_ahead(spark, tables_dir, as_of: date = AS_OF, output_path: str | None = None):
    """Daily load of the day-ahead table for the two auction days before ``as_of``.

    Day-ahead files are stamped with the delivery day, the day after the auction.
    """
    start, end = refresh_window(as_of)
    stamped = reports.stamped_between(_files(spark, tables_dir), start + timedelta(days=1), end + timedelta(days=1))
    batch = reports.ingest_day_ahead_reports(stamped).drop("doc_id")
    return _published_after(spark, tables_dir, "dam_prices", batch, start, end, tables.DAY_AHEAD_COLUMNS, output_path)


def merged_imbalance_view(spark, tables_dir, start: date = BACKFILL_START, end: date = BACKFILL_END) -> DataFrame:
    """The backfill merge as a plan only, without writing (for previews)."""
    stored = tables.read_table(spark, tables_dir, "imbalance_prices").select(*tables.IMBALANCE_COLUMNS)
    batch = reports.ingest_imbalance_reports(_files(spark, tables_dir)).drop("doc_id")
    return merge_batch(stored, batch, start, end)


def export_daily_summary_csv(spark, tables_dir, output_path: str | None = None):
    """Write the daily summary as CSV with a header and return the rows read back from it."""
    out = output_path or new_work_path(spark, "daily-summary-csv")
    imb = distinct_by_day(tables.read_table(spark, tables_dir, "imbalance_prices").select(*tables.IMBALANCE_COLUMNS))
    csv_sink.export_csv(daily_summary(imb, tables.day_ahead(spark, tables_dir)), out)
    return csv_sink.read_csv(spark, out, DAILY_SUMMARY_SCHEMA)


def export_imbalance_csv(spark, tables_dir, start: date = HISTORY_START, end: date = HISTORY_END, output_path: str | None = None):
    """Write the raw imbalance rows of a trade-date range as CSV and return them read back."""
    from powerlens.plans.imbalance import scan_imbalance

    out = output_path or new_work_path(spark, "imbalance-csv")
    csv_sink.export_csv(scan_imbalance(spark, tables_dir, start, end), out)
    return csv_sink.read_csv(spark, out, IMBALANCE_SCHEMA)


def export_scenario_comparison_csv(spark, tables_dir, as_of: date = AS_OF, output_path: str | None = None):
    """Write the scenario comparison as CSV and return it read back."""
    from powerlens.plans.forecast import scenario_comparison

    out = output_path or new_work_path(spark, "scenario-comparison-csv")
    csv_sink.export_csv(scenario_comparison(spark, tables_dir, as_of), out)
    return csv_sink.read_csv(spark, out, SCENARIO_COMPARISON_SCHEMA)


def report_quarantine(spark, tables_dir):
    """Chosen accepted report documents of both kinds that are not well-formed XML."""
    files = _files(spark, tables_dir)
    imb = reports.quarantined(files, "imbalance").withColumn("kind", F.lit("imbalance"))
    dam = reports.quarantined(files, "day_ahead").withColumn("kind", F.lit("day_ahead"))
    return imb.unionByName(dam).select("doc_id", *SERIES, "kind", "name", "location", "fetched_at")


def missing_reports(spark, tables_dir):
    """Due reports over the days the landed names cover that failed or were never fetched."""
    files = _files(spark, tables_dir)
    return due_report_flags(files, "imbalance").unionByName(due_report_flags(files, "day_ahead"))
