"""Heatmap cells are averaged where all rows of their day are, so no task holds parts of other tasks' cells."""

from __future__ import annotations

from datetime import datetime, timedelta

from powerlens.operators import distributions


def test_each_cell_is_averaged_in_one_task(spark):
    start = datetime(2025, 3, 1)
    rows = [("M", "Z", "imbalance", start + timedelta(minutes=5 * i), float(i)) for i in range(576)]
    prices = spark.createDataFrame(rows, "market string, zone string, feed string, start_time timestamp, price double")
    cells = distributions.heatmap_cells(prices.repartition(8, "start_time", "price"))
    last, *before = cells._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "HashAggregate" in last
    assert before and not any("HashAggregate" in part for part in before)
    assert sorted(r["cell"] for r in cells.collect()) == [12 * i + 5.5 for i in range(48)]
