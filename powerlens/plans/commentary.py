"""Rule tables: observations, chart notes and budget guidance per series.

Each rule set builds an ordered array of candidate rows per series from joined
per-series metrics, drops the rules that do not fire, and numbers the rest, so
the messages follow a fixed order without any driver-side logic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.operators import buckets, distributions
from powerlens.operators.day_profile import day_profile, period_profile
from powerlens.operators.imbalance import cv_of, imbalance_profile
from powerlens.operators.prep import distinct_by_day
from powerlens.plans.views import feeds_side_by_side
from powerlens.session import checkpoint_root
from powerlens.plans.defaults import HISTORY_END, HISTORY_START
from powerlens.sources import tables


def _rule(name: str, level: Column, metric: Column, fires: Column | None = None) -> Column:
    row = F.struct(F.lit(name).alias("rule"), level.cast("string").alias("level"), metric.cast("double").alias("metric"))
    return row if fires is None else F.when(fires, row)


def _number(df: DataFrame, rules: Column) -> DataFrame:
    kept = F.filter(rules, lambda r: r.isNotNull())
    out = df.select(*SERIES, F.posexplode(kept).alias("i", "r"))
    return out.select(*SERIES, (F.col("i") + 1).cast("int").alias("seq"), "r.rule", "r.level", "r.metric")


def market_commentary(imb_by_day: DataFrame, dam: DataFrame) -> DataFrame:
    """Direction, volatility, spike, flip-rate and basis observations in fixed order."""
    mean = F.col("mean_price")
    imb_cols = {
        "n_prices": F.col("n_prices"),
        "pct_short": F.try_divide(F.col("n_short") * 100.0, F.col("n_niv")),
        "cv": cv_of(F.col("sd_price"), mean),
        "ratio": F.when(mean > 0, F.col("spike.price") / mean).otherwise(F.lit(1.0)),
        "imb_mean": mean, "flips_per_day": F.col("flips_per_day"),
    }
    j = feeds_side_by_side(period_profile(day_profile(imb_by_day)), dam, imb_cols, {"dam_mean": F.col("mean")})
    has_prices = F.coalesce(F.col("n_prices"), F.lit(0)) > 0
    pct_short, cv, ratio, fpd = F.col("pct_short"), F.col("cv"), F.col("ratio"), F.col("flips_per_day")
    b = F.col("imb_mean") - F.col("dam_mean")
    rules = F.when(~has_prices, F.array(_rule("insufficient_data", F.lit(None), F.lit(None)))).otherwise(F.array(
        _rule("direction", F.when(pct_short > 65, "short").when(pct_short < 35, "long").otherwise("mixed"), pct_short),
        _rule("volatility", F.when(cv > 0.9, "high").when(cv > 0.45, "moderate").otherwise("contained"), cv),
        _rule("spike", F.when(ratio > 3, "significant").otherwise("elevated"), ratio, ratio > 1.8),
        _rule("flips", F.when(fpd > 25, "high").otherwise("moderate"), fpd, fpd > 12),
        _rule("basis", F.when(b > 15, "above").when(b < -15, "below").otherwise("tracking"), b, F.col("dam_mean").isNotNull()),
    ))
    return _number(j, rules)


def period_chart_notes(imb: DataFrame, dam: DataFrame, days: int) -> DataFrame:
    """Trend, volatility shift, dearest and cheapest hour and day, and basis notes.

    The bucketed views (envelope, trend, volatility, heatmap extremes) roll up
    from one checkpointed table of hourly cells, so the raw rows are read for
    the profile and the cells only.
    """
    mean = F.col("mean_price")
    imb_cols = {"n_all": F.col("n_all"), "cv_pct": cv_of(F.col("sd_price"), mean) * 100.0, "imb_mean": mean}
    j = feeds_side_by_side(imbalance_profile(imb), dam, imb_cols, {"dam_mean": F.col("mean")}).where(F.col("n_all").isNotNull())
    spark = imb.sparkSession
    checkpoint_root(spark)
    cells = buckets.hourly_cells(imb).checkpoint(eager=True)
    env = buckets.envelope_from_cells(cells, days)
    trend = buckets.half_period_trend(env, "mean_price", 5.0, "bucket_start").select(*SERIES, "trend_pct", "direction")
    vol = buckets.volatility_shift(buckets.rolling_volatility(env, days))
    heat = cells.where(F.col("price_n") > 0).select(
        *SERIES, F.lit("imbalance").alias("feed"), "day", "hour", (F.col("price_sum") / F.col("price_n")).alias("cell")
    )
    ext = distributions.heatmap_extremes(heat).drop("feed")
    for part in (trend, vol, ext):
        j = j.join(part, list(SERIES), "left")
    latest, mean_sd = F.col("latest_sd"), F.col("mean_sd")
    vol_level = (
        F.when(latest > mean_sd * 1.4, "spiking").when(latest < mean_sd * 0.6, "compressed")
        .when(F.col("cv_pct") > 60, "dispersed")
    )
    b = F.col("imb_mean") - F.col("dam_mean")

    def hour_note(name, hour, price):
        return _rule(name, F.lpad(F.col(hour).cast("string"), 2, "0"), F.col(price), F.col(hour).isNotNull())

    def day_note(name, day, price):
        return _rule(name, F.date_format(F.col(day), "yyyy-MM-dd"), F.col(price), F.col(day).isNotNull())

    rules = F.array(
        _rule("trend", F.col("direction"), F.col("trend_pct")),
        _rule("volatility", vol_level, latest, vol_level.isNotNull()),
        hour_note("dear_hour", "dear_hour", "dear_hour_price"),
        hour_note("cheap_hour", "cheap_hour", "cheap_hour_price"),
        day_note("dear_day", "dear_day", "dear_day_price"),
        day_note("cheap_day", "cheap_day", "cheap_day_price"),
        _rule("basis", F.when(b > 10, "above").when(b < -10, "below").otherwise("tracking"), b, F.col("dam_mean").isNotNull()),
    )
    return _number(j, rules)


def budget_guidance(imb: DataFrame, dam: DataFrame) -> DataFrame:
    """Cost warning or favourable note from the basis, else the price range; always the context."""
    priced = F.col("n_prices") > 0
    imb_cols = {
        "p10": F.when(priced, F.col("pcts")[0]), "p90": F.when(priced, F.col("pcts")[4]),
        "pct_short": F.try_divide(F.col("n_short") * 100.0, F.col("n_all")),
        "short_mean": F.col("short_mean"), "long_mean": F.col("long_or_null_mean"), "mean_price": F.col("mean_price"),
    }
    j = feeds_side_by_side(imbalance_profile(imb), dam, imb_cols, {"dam_mean": F.col("mean")}).where(F.col("pct_short").isNotNull())
    b = F.col("mean_price") - F.col("dam_mean")
    return j.select(
        *SERIES,
        F.when(b > 10, "cost_warning").when(b < -10, "favourable").otherwise("range").alias("guidance"),
        b.alias("basis"), "p10", "p90", "pct_short", "short_mean", "long_mean", "mean_price",
    )


def _load(spark, d, start, end):
    by_day = distinct_by_day(tables.within(tables.read_table(spark, d, "imbalance_prices"), start, end).select(*tables.IMBALANCE_COLUMNS))
    return by_day, tables.day_ahead(spark, d, start, end)


def market_commentary_job(spark, tables_dir, start: date | None = None, end: date | None = None):
    by_day, dam = _load(spark, tables_dir, start, end)
    return market_commentary(by_day, dam)


def period_chart_notes_job(spark, tables_dir, start: date | None = None, end: date | None = None):
    by_day, dam = _load(spark, tables_dir, start, end)
    days = buckets.range_days(start or HISTORY_START, end or HISTORY_END)
    return period_chart_notes(by_day, dam, days)


def budget_guidance_job(spark, tables_dir, start: date | None = None, end: date | None = None):
    by_day, dam = _load(spark, tables_dir, start, end)
    return budget_guidance(by_day, dam)
