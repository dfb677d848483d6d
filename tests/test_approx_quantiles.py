"""Approximate percentiles stay within the stated rank error of the exact order statistics."""

from __future__ import annotations

import bisect

import duckdb
import pytest
from pyspark.sql import functions as F

from powerlens.operators import day_ahead, distributions
from powerlens.sources import tables


def within_rank_error(sorted_prices, value, q):
    """True when ``value`` is a price whose 1-based rank r can satisfy |r - q n| <= 0.01 n + 1."""
    n = len(sorted_prices)
    lo = bisect.bisect_left(sorted_prices, value)
    hi = bisect.bisect_right(sorted_prices, value)
    if lo == hi:
        return False
    best = min(abs(r - q * n) for r in (lo + 1, hi, min(max(round(q * n), lo + 1), hi)))
    return best <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_price_percentiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    feeds = distributions.tag_feeds(tables.imbalance(spark, d), tables.day_ahead(spark, d))
    got = distributions.approx_price_percentiles(feeds).collect()
    rows = feeds.where(F.col("price").isNotNull()).select("market", "zone", "feed", "price").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.market, r.zone, r.feed), []).append(r.price)
    assert {(g.market, g.zone, g.feed) for g in got} == set(groups)
    for g in got:
        prices = sorted(groups[(g.market, g.zone, g.feed)])
        values = [g.p10, g.p25, g.p50, g.p75, g.p90]
        assert values == sorted(values)
        assert g.iqr == pytest.approx(g.p75 - g.p25)
        for q, v in zip((0.1, 0.25, 0.5, 0.75, 0.9), values):
            assert within_rank_error(prices, v, q), (g, q, v)


def test_approx_hourly_profile(spark, data_root):
    d = f"{data_root}/sf0.01"
    dam = tables.day_ahead(spark, d)
    got = day_ahead.approx_hourly_profile(dam).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT market, zone, hour(timezone('UTC', start_time)) AS h, list(price ORDER BY price) "
        f"FROM (SELECT DISTINCT * FROM read_parquet('{d}/dam_prices.parquet')) WHERE price IS NOT NULL GROUP BY ALL"
    ).fetchall()
    groups = {(m, z, h): p for m, z, h, p in rows}
    assert {(g.market, g.zone, g.hour) for g in got} == set(groups)
    for g in got:
        prices = groups[(g.market, g.zone, g.hour)]
        assert g.p10 <= g.p90
        assert within_rank_error(prices, g.p10, 0.1) and within_rank_error(prices, g.p90, 0.9)
        assert g.mean == pytest.approx(sum(prices) / len(prices))
        assert (g.high, g.low) == (max(prices), min(prices))
