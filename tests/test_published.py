"""Published tables, and the loads that publish them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.plans import reports as jobs
from powerlens.published import changed_dates, publish, read_version, version_of
from powerlens.sources import tables
from tests.cases import imbalance_df, imbalance_rows
from tests.support import assert_same_rows

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 3)]


def files_under(path):
    return sorted(os.path.join(root, f) for root, _, names in os.walk(path) for f in names if f.endswith(".parquet"))


def table_at(spark, folder, rows):
    path = f"{folder}/imbalance_prices.parquet"
    imbalance_df(spark, rows).write.parquet(path)
    return path


def test_versions_and_emptied_dates(spark, tmp_path):
    path = table_at(spark, tmp_path, imbalance_rows(day=DAYS[0]) + imbalance_rows(day=DAYS[1]))
    rows = tables.read_path(spark, path)
    first = publish(spark, path, path, rows.limit(0), {DAYS[0]}, "trade_date", SERIES)
    second = publish(spark, path, path, imbalance_df(spark, imbalance_rows(day=DAYS[2])), {DAYS[2]}, "trade_date", SERIES)
    dates = lambda version: {r[0] for r in read_version(spark, version).select("trade_date").distinct().collect()}
    assert dates(first) == {DAYS[1]} and dates(second) == {DAYS[1], DAYS[2]} == dates(version_of(spark, path))
    assert dates(version_of(spark, path, 1)) == {DAYS[1]}
    assert changed_dates(first, second) == {DAYS[2]} and changed_dates(None, first) is None
    assert first.runs[DAYS[0]] is None and spark.read.parquet(path).count() == 14


def test_a_date_filter_reaches_the_partitions(spark, tmp_path):
    path = f"{tmp_path}/imbalance_prices.parquet"
    publish(spark, path, path, imbalance_df(spark, [r for d in DAYS for r in imbalance_rows(day=d)]), set(DAYS), "trade_date", SERIES)
    plan = tables.read_path(spark, path).where(F.col("trade_date") == F.lit(DAYS[1]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan and plan.count("FileScan") == 1


def test_loads_read_the_landed_reports_of_their_days(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    first = jobs.store_landed_reports(spark, source, str(tmp_path)).collect()
    files = files_under(tmp_path)
    assert_same_rows(jobs.store_landed_reports(spark, source, str(tmp_path)).collect(), first)
    assert files_under(tmp_path) == files
    assert sum(r["n_files"] for r in first) == tables.read_table(spark, source, "report_files").count()
    landed = tables.read_table(spark, str(tmp_path), "report_files")
    start, end = jobs.refresh_window(jobs.AS_OF)
    plan = jobs.reports.stamped_between(landed, start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan
    for name in ("imbalance_prices", "dam_prices"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    assert_same_rows(jobs.daily_refresh_imbalance(spark, str(tmp_path)).collect(), jobs.daily_refresh_imbalance(spark, source).collect())
