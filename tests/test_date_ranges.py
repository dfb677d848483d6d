"""A date range leaves no row outside it, reaches the scan, and equals the same job on a table cut to the range."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from powerlens.plans import commentary, day_ahead, distributions, grid, imbalance, views

START, END = date(2024, 9, 1), date(2025, 12, 30)
PRICE_JOBS = [
    imbalance.period_price_stats, imbalance.regime_exposure, imbalance.count_sign_flips, imbalance.daily_summary,
    imbalance.period_basis, day_ahead.daily_price_range, day_ahead.hourly_profile, distributions.price_percentiles,
    distributions.regime_histogram, views.commercial_report_job, commentary.budget_guidance_job,
]


@pytest.fixture(scope="module")
def stored():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def cut(spark, stored, tmp_path_factory):
    """The price tables with the range only."""
    folder = str(tmp_path_factory.mktemp("cut"))
    for name in ("imbalance_prices", "dam_prices"):
        rows = spark.read.parquet(f"{stored}/{name}.parquet").where(F.col("trade_date").between(START, END))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    flat = lambda v: round(v, 6) if isinstance(v, float) else v
    return sorted(str([flat(v) for v in r]) for r in df.collect())


@pytest.mark.parametrize("job", PRICE_JOBS, ids=lambda j: j.__name__)
def test_range_equals_a_cut_table(spark, stored, cut, job):
    found = rows_of(job(spark, stored, start=START, end=END))
    assert found
    assert found == rows_of(job(spark, cut))


def test_grid_days_lie_in_the_range(spark, stored):
    every = grid.grid_daily(spark, stored)
    part = grid.grid_daily(spark, stored, START, END)
    assert rows_of(part) == rows_of(every.where(F.col("day").between(START, END)))


def test_volumes_of_a_range_are_those_of_its_days(spark, stored):
    every = imbalance.volume_weighted_capture(spark, stored)
    days = sorted(r["day"] for r in every.select("day").distinct().collect())
    first, last = days[len(days) // 4], days[len(days) // 2]
    part = rows_of(imbalance.volume_weighted_capture(spark, stored, first, last))
    assert part and part == rows_of(every.where(F.col("day").between(first, last)))


def test_range_reaches_the_scan(spark, stored, capsys):
    imbalance.period_price_stats(spark, stored, START, END).explain("formatted")
    assert "GreaterThanOrEqual(trade_date,2024-09-01)" in capsys.readouterr().out
