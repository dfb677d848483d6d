"""Plan checks: no Python UDFs, every window partitioned, and date filters reach the scan."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from tests.support import PLAN_MODULES

WRITES = {
    "ingest_forecast_curves", "grid_mix_daily", "ingest_imbalance_reports", "ingest_day_ahead_reports",
    "replace_date_range", "daily_refresh_imbalance", "daily_refresh_day_ahead", "export_daily_summary_csv",
    "export_imbalance_csv", "export_scenario_comparison_csv", "forecast_report",
}


def jobs():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"powerlens.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            optional = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]
                    and optional and name not in WRITES):
                out.append((f"{m}.{name}", fn))
    return out


def unpartitioned_windows(plan):
    """Window operators of a plan whose specification names no partition column."""
    return [w for w in re.findall(r"windowspecdefinition\(([^\n]*)", plan) if re.match(r"[^,]* (ASC|DESC) NULLS|specifiedwindowframe", w)]


def test_unpartitioned_window_is_noticed(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(3).withColumn("k", F.col("id") % 2)
    for w, bad in ((Window.orderBy("id"), True), (Window.partitionBy("k").orderBy("id"), False)):
        plan = rows.select(F.lag("id").over(w))._jdf.queryExecution().executedPlan().toString()
        assert bool(unpartitioned_windows(plan)) == bad


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_plan_is_jvm_side_and_partitioned(spark, data_root, name, fn):
    plan = fn(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not unpartitioned_windows(plan)


def test_trade_date_filter_is_pushed_down(spark, data_root):
    from powerlens.plans.imbalance import scan_imbalance

    plan = scan_imbalance(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(trade_date", plan)
