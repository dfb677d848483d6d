"""Small hand-built inputs with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

IMB_SCHEMA = "market string, zone string, trade_date date, start_time timestamp, end_time timestamp, price double, niv double"
DAM_SCHEMA = "market string, zone string, trade_date date, start_time timestamp, end_time timestamp, price double"

DAY = dt.date(2025, 3, 1)
PRICES = [100.0, 50.0, 20.0, None, -10.0, 400.0, 40.0]
NIVS = [-5.0, 0.0, 3.0, -2.0, None, -1.0, 4.0]
DAM_HOURS = [6, 7, 8, 12, 19, 20]
DAM_PRICES = [-10.0, 0.0, 50.0, 100.0, 200.0, 140.0]


def ts(day: dt.date, h: int = 0, m: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, h, m)


def imbalance_rows(market="M1", zone="Z1", day=DAY, prices=PRICES, nivs=NIVS, start_minute=0):
    rows = []
    for i, (p, n) in enumerate(zip(prices, nivs)):
        t = ts(day) + dt.timedelta(minutes=start_minute + 5 * i)
        rows.append((market, zone, t.date(), t, t + dt.timedelta(minutes=5), p, n))
    return rows


def dam_rows(market="M1", zone="Z1", day=DAY, hours=DAM_HOURS, prices=DAM_PRICES):
    return [
        (market, zone, day - dt.timedelta(days=1), ts(day, h), ts(day, h) + dt.timedelta(hours=1), p)
        for h, p in zip(hours, prices)
    ]


def imbalance_df(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows if rows is not None else imbalance_rows(), IMB_SCHEMA)


def dam_df(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows if rows is not None else dam_rows(), DAM_SCHEMA)
