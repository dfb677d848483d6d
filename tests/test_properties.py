"""Laws the analytics obey whatever the data: counts add up, order and partitioning do not matter,
and a series' result does not depend on other series."""

from __future__ import annotations

from pyspark.sql import functions as F

from powerlens.operators import day_ahead, distributions
from powerlens.sources import tables


def test_histogram_and_band_counts_add_up(spark, data_root):
    d = f"{data_root}/sf0.01"
    dam = tables.day_ahead(spark, d)
    totals = {(r.market, r.zone): r.n for r in dam.where(F.col("price").isNotNull()).groupBy("market", "zone").agg(F.count(F.lit(1)).alias("n")).collect()}
    hist = distributions.price_histogram(dam).groupBy("market", "zone").agg(F.sum("n").alias("n")).collect()
    assert {(r.market, r.zone): r.n for r in hist} == totals
    zones = day_ahead.price_zones(dam).groupBy("market", "zone").agg(F.sum("n").alias("n"), F.sum("pct").alias("pct")).collect()
    assert {(r.market, r.zone): r.n for r in zones} == totals
    assert all(abs(r.pct - 100) < 1e-9 for r in zones)
    imb = tables.imbalance(spark, d)
    reg = distributions.regime_histogram(imb).groupBy("market", "zone").agg(F.sum("n").alias("n")).collect()
    priced = imb.where(F.col("price").isNotNull()).groupBy("market", "zone").count().collect()
    assert {(r.market, r.zone): r.n for r in reg} == {(r.market, r.zone): r["count"] for r in priced}
