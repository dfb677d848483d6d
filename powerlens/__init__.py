"""Power-market analytics on Spark.

Typed loaders for landed price reports, grid feeds and forecast curves, and
DataFrame-to-DataFrame operators for imbalance and day-ahead price analytics.
Every operator works per series key ``(market, zone)``, so one job covers any
number of markets and zones.
"""

SERIES = ("market", "zone")
