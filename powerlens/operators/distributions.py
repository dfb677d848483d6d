"""Price distributions: heatmaps, percentiles, histograms and box statistics.

Exact percentiles use Spark's ``percentile``, which merges value counts map-side;
the ``approx_`` variants use the mergeable ``percentile_approx`` sketch whose
memory does not grow with the group. Histogram bins come from per-series bounds
joined back to the rows, never from a window over a whole series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.operators.prep import priced, with_day

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def tag_feeds(imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Both price feeds as one long table with a ``feed`` column."""
    cols = [*SERIES, "start_time", "price"]
    return (
        imb.select(*cols).withColumn("feed", F.lit("imbalance"))
        .unionByName(dam.select(*cols).withColumn("feed", F.lit("day_ahead")))
    )


def heatmap_cells(prices: DataFrame) -> DataFrame:
    """Mean non-null price per feed, series, UTC day and hour of day.

    The rows of a day are brought together before they are averaged. Distinct rows are
    spread by all their columns, so each task would otherwise hold a part of nearly every
    cell, almost as many parts as there are rows.
    """
    keys = [*SERIES, "feed", "day"]
    d = with_day(prices).select(*keys, F.hour("start_time").alias("hour"), "price").repartition(*keys)
    return d.groupBy(*keys, "hour").agg(F.avg("price").alias("cell"))


def hour_day_heatmap(prices: DataFrame) -> DataFrame:
    """Day-by-hour matrix of mean prices: one row per feed, series and day, h00 to h23."""
    d = with_day(prices).withColumn("hour", F.hour("start_time"))
    return d.groupBy(*SERIES, "feed", "day").agg(
        *[F.avg(F.when(F.col("hour") == h, F.col("price"))).alias(f"h{h:02d}") for h in range(24)]
    )


def heatmap_extremes(cells: DataFrame) -> DataFrame:
    """Dearest and cheapest hour and day from means of heatmap cells (ties: earliest)."""
    keys = [*SERIES, "feed"]
    live = cells.where(F.col("cell").isNotNull())

    def extremes(by: str, prefix: str) -> DataFrame:
        v = live.groupBy(*keys, by).agg(F.avg("cell").alias("v"))
        return v.groupBy(*keys).agg(
            F.min_by(F.struct(by, "v"), F.struct(-F.col("v"), F.col(by))).alias("dear"),
            F.min_by(F.struct(by, "v"), F.struct(F.col("v"), F.col(by))).alias("cheap"),
        ).select(
            *keys,
            F.col(f"dear.{by}").alias(f"dear_{prefix}"), F.col("dear.v").alias(f"dear_{prefix}_price"),
            F.col(f"cheap.{by}").alias(f"cheap_{prefix}"), F.col("cheap.v").alias(f"cheap_{prefix}_price"),
        )

    h = extremes("hour", "hour")
    d = extremes("day", "day")
    return h.join(d, keys, "full").select(
        *keys, F.col("dear_hour").cast("int"), "dear_hour_price",
        F.col("cheap_hour").cast("int"), "cheap_hour_price",
        "dear_day", "dear_day_price", "cheap_day", "cheap_day_price",
    )


def _percentile_table(prices: DataFrame, q) -> DataFrame:
    agg = priced(prices).groupBy(*SERIES, "feed").agg(q.alias("q"))
    return agg.select(
        *SERIES, "feed",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    ).withColumn("iqr", F.col("p75") - F.col("p25"))


def price_percentiles(prices: DataFrame) -> DataFrame:
    """Exact P10, P25, P50, P75, P90 (linear interpolation) and IQR per feed and series."""
    return _percentile_table(prices, F.percentile("price", list(QUANTILES)))


def approx_price_percentiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The five percentiles from a quantile sketch with rank error at most n / accuracy."""
    return _percentile_table(prices, F.percentile_approx("price", list(QUANTILES), accuracy))


def _bin_of(value, lo, width, bins: int):
    """Equal-width bin index with edges recomputed as lo + i * width; the last bin is closed."""
    raw = F.floor((value - lo) / width).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when(value < lo + raw * width, raw - 1)
        .when((raw < bins - 1) & (value >= lo + (raw + 1) * width), raw + 1)
        .otherwise(raw)
    )
    return F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))


def histogram(prices: DataFrame, bins: int, group: list[str] | None = None, groups=None) -> DataFrame:
    """Counts per equal-width bin between each series' min and max price.

    ``group`` names a column that splits the counts (such as a regime) while the
    bin edges stay shared per series; ``groups`` lists its values so that every
    (value, bin) pair appears, empty ones with n = 0.
    """
    group = group or []
    p = priced(prices)
    bounds = p.groupBy(*SERIES).agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = p.join(bounds, list(SERIES)).withColumn(
        "bin", _bin_of(F.col("price"), F.col("lo"), F.col("width"), bins)
    )
    counts = binned.groupBy(*SERIES, *group, "bin").agg(F.count(F.lit(1)).alias("n"))
    n_bins = F.when(F.col("width") == 0, F.lit(0)).otherwise(F.lit(bins - 1))
    spine = bounds.select(*SERIES, "lo", "width", F.explode(F.sequence(F.lit(0), n_bins)).alias("bin"))
    if group:
        values = F.array(*[F.lit(g) for g in groups])
        spine = spine.withColumn(group[0], F.explode(values))
    out = spine.join(counts, [*SERIES, *group, "bin"], "left")
    return out.select(
        *SERIES, *group, F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def price_histogram(dam: DataFrame, bins: int = 40) -> DataFrame:
    """Day-ahead price counts in ``bins`` equal-width bins per series."""
    return histogram(dam, bins)


def regime_histogram(imb: DataFrame, bins: int = 50) -> DataFrame:
    """Imbalance price counts in shared bins, split into short and not-short intervals."""
    tagged = imb.withColumn("regime", F.when(F.col("niv") < 0, "short").otherwise("not_short"))
    return histogram(tagged, bins, ["regime"], ["short", "not_short"]).select(
        *SERIES, "regime", "bin", "bin_low", "bin_high", "n"
    )


def normal_fit_curve(imb: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Normal density with the sample mean and deviation, scaled to the histogram."""
    s = priced(imb).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mu"), F.stddev_samp("price").alias("sigma"),
        F.min("price").alias("lo"), F.max("price").alias("hi"),
    ).where(F.col("sigma").isNotNull() & (F.col("sigma") != 0))
    pts = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    z = (F.col("x") - F.col("mu")) / F.col("sigma")
    scale = F.col("n") * (F.col("hi") - F.col("lo")) / bins
    return pts.withColumn("x", x).select(
        *SERIES, F.col("point").cast("int"), "x",
        (scale * F.exp(-(z * z) / 2) / (F.col("sigma") * math.sqrt(2 * math.pi))).alias("density"),
    )


def intraday_box_stats(imb: DataFrame) -> DataFrame:
    """Box-plot statistics of prices per series and UTC hour of day.

    Quartiles come from one aggregate; whiskers and outliers from a second pass
    over the rows joined to their hour's statistics, which are carried through
    as grouping columns rather than joined back a second time.
    """
    p = priced(imb).withColumn("hour", F.hour("start_time"))
    keys = [*SERIES, "hour"]
    s = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("price", [0.25, 0.5, 0.75]).alias("q"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("sd"),
    ).select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"), "mean", "sd")
    s = s.withColumn("iqr", F.col("q3") - F.col("q1"))
    stats = ["n", "q1", "median", "q3", "iqr", "mean", "sd"]
    lo_f = F.col("q1") - F.col("iqr") * 1.5
    hi_f = F.col("q3") + F.col("iqr") * 1.5
    out = p.select(*keys, "price").join(s, keys).groupBy(*keys, *stats).agg(
        F.min(F.when(F.col("price") >= lo_f, F.col("price"))).alias("lower_whisker"),
        F.max(F.when(F.col("price") <= hi_f, F.col("price"))).alias("upper_whisker"),
        F.count_if((F.col("price") < lo_f) | (F.col("price") > hi_f)).alias("n_outliers"),
    )
    return out.select(
        *SERIES, F.col("hour").cast("int"), F.col("n").cast("bigint"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("bigint"), "mean", "sd",
    )


def intraday_vs_day_ahead(imb: DataFrame, dam: DataFrame) -> DataFrame:
    """The hourly imbalance distribution beside that hour's mean day-ahead price."""
    p = priced(imb).withColumn("hour", F.hour("start_time"))
    keys = [*SERIES, "hour"]
    i = p.groupBy(*keys).agg(
        F.percentile("price", [0.25, 0.5, 0.75]).alias("q"), F.avg("price").alias("mean")
    )
    d = priced(dam).withColumn("hour", F.hour("start_time")).groupBy(*keys).agg(
        F.avg("price").alias("dam_mean")
    )
    j = i.join(d, keys, "full")
    return j.select(
        *SERIES, F.col("hour").cast("int"),
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "mean", "dam_mean", (F.col("mean") - F.col("dam_mean")).alias("gap"),
    )
