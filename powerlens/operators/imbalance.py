"""Imbalance price statistics per series: levels, regimes, spikes and latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import direction_of, safe_div, state_of

NULL_NIV_RULES = ("strict", "drop", "complement")


def label_system_state(imb: DataFrame) -> DataFrame:
    """Each interval with its three-way state and two-way direction."""
    return imb.select(
        *SERIES, "start_time", "price", "niv",
        state_of("niv").alias("state"),
        direction_of("niv").alias("direction"),
    )


def split_price_by_regime(imb: DataFrame) -> DataFrame:
    """Short-regime price (niv < 0) and long-regime price (niv >= 0) columns."""
    return imb.select(
        *SERIES, "start_time", "price", "niv",
        F.when(F.col("niv") < 0, F.col("price")).alias("short_price"),
        F.when(F.col("niv") >= 0, F.col("price")).alias("long_price"),
    )


def cv_of(sd, mean):
    """Coefficient of variation: sd / mean when the mean is positive, else 0."""
    return F.when(mean > 0, safe_div(sd, mean)).otherwise(F.lit(0.0))


def latest_key(*cols):
    """Sort key for 'latest row': later time, then higher values with nulls last."""
    parts = [F.col("start_time")]
    for c in cols:
        parts += [F.col(c).isNotNull().alias(f"has_{c}"), F.col(c)]
    return F.struct(*parts)


def spike_key():
    """Sort key for 'highest price': smaller is higher, then earlier, then the lower net imbalance with nulls last."""
    price, niv = F.col("price"), F.col("niv")
    return F.when(price.isNotNull(), F.struct((-price).alias("below"), F.col("start_time"), niv.isNull().alias("no_niv"), niv))


def imbalance_profile(imb: DataFrame) -> DataFrame:
    """Every per-series imbalance aggregate the period metrics need, in one pass.

    The period statistics, regime shares, spike, latest reading and means are
    projections of this one aggregate. Catalyst prunes the aggregates a query
    does not use, and a report that needs several metrics still scans and
    shuffles the rows once. All of them combine map-side.
    """
    price, niv = F.col("price"), F.col("niv")
    short, long_, unknown = niv < 0, niv >= 0, niv.isNull()
    return imb.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count(price).alias("n_prices"),
        F.avg(price).alias("mean_price"),
        F.max(price).alias("peak_price"),
        F.min(price).alias("low_price"),
        F.stddev_samp(price).alias("sd_price"),
        F.count(niv).alias("n_niv"),
        F.count_if(short).alias("n_short"),
        F.avg(F.when(short, price)).alias("short_mean"),
        F.avg(F.when(long_, price)).alias("long_mean"),
        F.avg(F.when(long_ | unknown, price)).alias("long_or_null_mean"),
        F.min_by(F.struct("price", "start_time", "niv"), spike_key()).alias("spike"),
        F.max_by(F.struct("start_time", "price", "niv"), latest_key("price", "niv")).alias("latest"),
        F.percentile(price, [0.1, 0.25, 0.5, 0.75, 0.9]).alias("pcts"),
    )


def period_price_stats(imb: DataFrame) -> DataFrame:
    """Row count, mean, peak, sample deviation and CV of prices per series."""
    p = imbalance_profile(imb)
    return p.select(
        *SERIES, F.col("n_all").alias("n_rows"), "mean_price", "peak_price", "sd_price",
        cv_of(F.col("sd_price"), F.col("mean_price")).alias("cv"),
    )


def trailing_24h_stats(imb: DataFrame, hours: int = 24) -> DataFrame:
    """High, low, range and mean over the last ``hours`` before each series' latest interval.

    The latest start time is a per-series aggregate joined back, so no window
    ever holds a whole series in one task.
    """
    last = imb.groupBy(*SERIES).agg(F.max("start_time").alias("t_last"))
    window = (
        imb.join(last, list(SERIES))
        .where(F.col("start_time") >= F.col("t_last") - F.expr(f"INTERVAL {int(hours)} HOURS"))
    )
    out = window.groupBy(*SERIES, "t_last").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.avg("price").alias("mean_price"),
    )
    return out.select(
        *SERIES, "t_last", "n_rows", "high", "low", "mean_price",
        (F.col("high") - F.col("low")).alias("price_range"),
    )


def regime_rows(profile: DataFrame, rules=NULL_NIV_RULES) -> DataFrame:
    """Regime shares and means per series and null-NIV rule, from the profile."""
    pct_all = safe_div(F.col("n_short") * 100.0, F.col("n_all"))
    pct_known = safe_div(F.col("n_short") * 100.0, F.col("n_niv"))
    per_rule = {
        "strict": (pct_all, F.col("long_mean")),
        "drop": (pct_known, F.col("long_mean")),
        "complement": (pct_all, F.col("long_or_null_mean")),
    }
    rows = F.array(*[
        F.struct(
            F.lit(r).alias("rule"),
            per_rule[r][0].alias("pct_short"),
            F.col("short_mean").alias("short_mean"),
            per_rule[r][1].alias("long_mean"),
        )
        for r in rules
    ])
    out = profile.select(*SERIES, F.inline(rows))
    return out.select(
        *SERIES, "rule", "pct_short",
        (F.lit(100.0) - F.col("pct_short")).alias("pct_long"),
        "short_mean", "long_mean",
    )


def regime_exposure(imb: DataFrame, rules=NULL_NIV_RULES) -> DataFrame:
    """Share of short and long intervals and the mean price of each regime.

    Null NIV follows one of three rules: ``strict`` keeps it in the denominator
    only, ``drop`` leaves it out entirely, ``complement`` counts it as long.
    """
    return regime_rows(imbalance_profile(imb), rules)


def spike_columns(profile: DataFrame) -> DataFrame:
    """The spike of each series with prices, from the profile."""
    p = profile.where(F.col("n_prices") > 0)
    return p.select(
        *SERIES,
        F.col("spike.price").alias("spike_price"),
        F.col("spike.start_time").alias("spike_time"),
        direction_of(F.col("spike.niv")).alias("regime"),
        "mean_price",
        F.when(F.col("mean_price") > 0, F.col("spike.price") / F.col("mean_price"))
        .otherwise(F.lit(1.0)).alias("ratio"),
    )


def price_spike(imb: DataFrame) -> DataFrame:
    """Highest price, its earliest time, the regime then and its ratio to the mean.

    The spike row is the minimum of (-price, start_time, niv nulls last), a
    partial aggregate, so a hot series still combines map-side.
    """
    return spike_columns(imbalance_profile(imb))


def day_ahead_latest(dam: DataFrame) -> DataFrame:
    return dam.groupBy(*SERIES).agg(
        F.max_by(F.struct("start_time", "price"), latest_key("price")).alias("d")
    )


def snapshot_columns(imb_profile: DataFrame, dam_latest: DataFrame) -> DataFrame:
    j = imb_profile.select(*SERIES, F.col("latest").alias("i")).join(dam_latest, list(SERIES), "full")
    return j.select(
        *SERIES,
        F.col("i.start_time").alias("imb_time"),
        F.col("i.price").alias("imb_price"),
        F.col("i.niv").alias("imb_niv"),
        F.when(F.col("i").isNotNull(), state_of(F.col("i.niv"))).alias("imb_state"),
        F.col("d.start_time").alias("dam_time"),
        F.col("d.price").alias("dam_price"),
        (F.col("i.price") - F.col("d.price")).alias("basis"),
    )


def latest_snapshot(imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Latest imbalance reading and state beside the latest day-ahead price.

    The two times can differ; this is not an as-of join.
    """
    return snapshot_columns(imbalance_profile(imb), day_ahead_latest(dam))


def latest_readings(imb: DataFrame, n: int = 96) -> DataFrame:
    """The ``n`` newest intervals per series with their direction and max |niv|.

    ``row_number() <= n`` lets Spark cut each partition to its top ``n`` before
    the shuffle, so the cost does not grow with the length of a series. The
    largest |niv| is a window over the at most ``n`` kept rows of each series.
    """
    from pyspark.sql import Window

    by_series = Window.partitionBy(*SERIES)
    w = by_series.orderBy(
        F.col("start_time").desc(), F.col("price").desc_nulls_last(), F.col("niv").desc_nulls_last()
    )
    top = imb.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    max_abs = F.max(F.abs("niv")).over(by_series)
    out = top.withColumn("max_abs", max_abs)
    return out.select(
        *SERIES, F.col("rank").cast("int").alias("rank"), "start_time", "price", "niv",
        direction_of("niv").alias("direction"),
        F.when(F.coalesce(F.col("max_abs"), F.lit(0.0)) == 0, F.lit(1.0))
        .otherwise(F.col("max_abs")).alias("max_abs_niv"),
    )


def feed_availability(series: DataFrame, imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Class each series by the price feeds it has: both, one of them or none."""
    keys = series.select(*SERIES).distinct()
    ic = imb.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("imb_rows"))
    dc = dam.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("dam_rows"))
    j = keys.join(ic, list(SERIES), "left").join(dc, list(SERIES), "left")
    i_n = F.coalesce(F.col("imb_rows"), F.lit(0)).cast("bigint")
    d_n = F.coalesce(F.col("dam_rows"), F.lit(0)).cast("bigint")
    return j.select(
        *SERIES, i_n.alias("imb_rows"), d_n.alias("dam_rows"),
        F.when((i_n > 0) & (d_n > 0), "both")
        .when(i_n > 0, "imbalance_only")
        .when(d_n > 0, "day_ahead_only")
        .otherwise("none").alias("availability"),
    )
