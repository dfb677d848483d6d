"""One-row-per-series views that combine the period metrics of each dashboard tab.

Each view reads the imbalance feed through one de-duplicated, day-partitioned
input, computes one profile per feed, projects it once into a wide row per series, and
full-joins the two feeds. Profiles are merged from day profiles, but for views that
need exact percentiles of all prices.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import safe_div, state_of
from powerlens.operators import day_ahead, imbalance as imb_ops
from powerlens.operators.day_profile import day_profile, period_profile
from powerlens.operators.imbalance import cv_of
from powerlens.operators.prep import distinct_by_day
from powerlens.sources import tables


def feeds_side_by_side(ip: DataFrame, dam: DataFrame, imb_cols: dict, dam_cols: dict) -> DataFrame:
    """Full join of one projection of each feed's profile on the series keys; ``ip`` is the imbalance profile."""
    dp = day_ahead.day_ahead_profile(dam)
    i = ip.select(*SERIES, *[c.alias(k) for k, c in imb_cols.items()])
    d = dp.select(*SERIES, *[c.alias(k) for k, c in dam_cols.items()])
    return i.join(d, list(SERIES), "full")


def _availability(imb_rows: Column, dam_rows: Column) -> Column:
    i, d = F.coalesce(imb_rows, F.lit(0)), F.coalesce(dam_rows, F.lit(0))
    return (
        F.when((i > 0) & (d > 0), "both").when(i > 0, "imbalance_only")
        .when(d > 0, "day_ahead_only").otherwise("none")
    )


def monitor_report(imb_by_day: DataFrame, dam: DataFrame) -> DataFrame:
    """Latest reading, period statistics, regime split, spike, flip rate, basis and availability."""
    mean = F.col("mean_price")
    imb_cols = {
        "imb_time": F.col("latest.start_time"), "imb_price": F.col("latest.price"), "imb_niv": F.col("latest.niv"),
        "n_rows": F.col("n_all"), "mean_price": mean, "peak_price": F.col("peak_price"), "sd_price": F.col("sd_price"),
        "cv": cv_of(F.col("sd_price"), mean),
        "pct_short": safe_div(F.col("n_short") * 100.0, F.col("n_all")),
        "short_mean": F.col("short_mean"), "long_mean": F.col("long_mean"),
        "spike_price": F.col("spike.price"), "spike_time": F.col("spike.start_time"), "flips_per_day": F.col("flips_per_day"),
        "spike_ratio": F.when(F.col("n_prices") > 0, F.when(mean > 0, F.col("spike.price") / mean).otherwise(F.lit(1.0))),
    }
    dam_cols = {"dam_price": F.col("latest.price"), "dam_mean": F.col("mean"), "dam_rows": F.col("n_rows")}
    out = feeds_side_by_side(period_profile(day_profile(imb_by_day)), dam, imb_cols, dam_cols)
    has_imb = F.col("n_rows").isNotNull()
    return out.select(
        *SERIES, "imb_time", "imb_price", "imb_niv",
        F.when(has_imb, state_of(F.col("imb_niv"))).alias("imb_state"),
        "dam_price", (F.col("imb_price") - F.col("dam_price")).alias("latest_basis"),
        "n_rows", "mean_price", "peak_price", "sd_price", "cv", "pct_short", "short_mean", "long_mean",
        "spike_price", "spike_time", "spike_ratio", "flips_per_day",
        (F.col("mean_price") - F.col("dam_mean")).alias("basis"),
        _availability(F.col("n_rows"), F.col("dam_rows")).alias("availability"),
    )


def commercial_report(imb_by_day: DataFrame, dam: DataFrame) -> DataFrame:
    """Capture rates, basis, percentiles, short share, day-ahead dispersion, premium and guidance."""
    priced = F.col("n_prices") > 0
    imb_cols = {
        "overall_mean": F.col("mean_price"), "long_mean": F.col("long_or_null_mean"), "short_mean": F.col("short_mean"),
        "p10": F.when(priced, F.col("pcts")[0]), "p50": F.when(priced, F.col("pcts")[2]), "p90": F.when(priced, F.col("pcts")[4]),
        "pct_short": safe_div(F.col("n_short") * 100.0, F.col("n_all")),
    }
    dam_priced = F.col("n_prices") > 0
    dam_cols = {
        "dam_mean": F.col("mean"),
        "dam_cv_pct": F.when(dam_priced, cv_of(F.col("sd"), F.col("mean")) * 100.0),
        "premium_pct": F.when(
            dam_priced & (F.col("peak_mean") != 0) & (F.col("offpeak_mean") > 0),
            (F.col("peak_mean") / F.col("offpeak_mean") - 1) * 100.0,
        ),
    }
    j = feeds_side_by_side(imb_ops.imbalance_profile(imb_by_day), dam, imb_cols, dam_cols)
    dm = F.col("dam_mean")

    def rate(c):
        m = F.col(c)
        return F.when(dm.isNotNull() & (dm > 0) & m.isNotNull() & (m != 0), m * 100.0 / dm)

    basis = F.col("overall_mean") - dm
    has_imb = F.col("overall_mean").isNotNull() | F.col("pct_short").isNotNull()
    return j.select(
        *SERIES, rate("overall_mean").alias("overall_rate"), rate("long_mean").alias("long_rate"),
        rate("short_mean").alias("short_rate"), basis.alias("basis"), "p10", "p50", "p90", "pct_short",
        "dam_mean", "dam_cv_pct", "premium_pct",
        F.when(has_imb, F.when(basis > 10, "cost_warning").when(basis < -10, "favourable").otherwise("range")).alias("guidance"),
    )


def _inputs(spark, d, start, end):
    imb = distinct_by_day(tables.within(tables.read_table(spark, d, "imbalance_prices"), start, end).select(*tables.IMBALANCE_COLUMNS))
    return imb, tables.day_ahead(spark, d, start, end)


def monitor_report_job(spark, tables_dir, start: date | None = None, end: date | None = None):
    return monitor_report(*_inputs(spark, tables_dir, start, end))


def commercial_report_job(spark, tables_dir, start: date | None = None, end: date | None = None):
    return commercial_report(*_inputs(spark, tables_dir, start, end))

