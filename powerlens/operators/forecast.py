"""Forecast scenarios and curves against actual imbalance prices.

``as_of`` replaces the wall clock; ``Y`` below is its year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerlens import SERIES

SCENARIO = [*SERIES, "scenario_id"]
BANDS = {"near_mean": (0, 2), "medium_mean": (3, 6), "long_mean": (7, 15)}


def with_ranks(scenarios: DataFrame) -> DataFrame:
    """Catalog items with rank, newest publication first (catalog order breaks ties), and is_default.

    The default is the best-ranked scenario whose lower-cased name contains
    'central', else rank 1.
    """
    w = Window.partitionBy(*SERIES).orderBy(F.col("published_at").desc(), F.col("position"))
    ranked = scenarios.withColumn("rank", F.row_number().over(w).cast("int"))
    central = F.lower(F.col("name")).contains("central")
    default_rank = F.coalesce(F.min(F.when(central, F.col("rank"))).over(Window.partitionBy(*SERIES)), F.lit(1))
    return ranked.withColumn("is_default", F.col("rank") == default_rank)


def rank_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios by rank, with the default one marked."""
    return with_ranks(scenarios).select(*SERIES, "rank", "position", "scenario_id", "name", "published_at", "is_default")


def scenario_type(name) -> F.Column:
    n = F.lower(name)
    return (
        F.when(n.contains("central"), "Central").when(n.contains("high"), "High")
        .when(n.contains("low"), "Low").otherwise("Scenario")
    )


def classify_scenarios(ranked: DataFrame) -> DataFrame:
    """Label each scenario by its name and flag publications dated 2000 or earlier."""
    return ranked.select(
        *SERIES, "rank", "scenario_id", "name",
        scenario_type(F.col("name")).alias("scenario_type"),
        (F.year("published_at") <= 2000).alias("undated"),
    )


def split_curve_horizon(curves: DataFrame, as_of: date) -> DataFrame:
    """Tag each curve year past or future, and flag the current year and the ten-year view."""
    y = as_of.year
    return curves.select(
        *SCENARIO, "position", "year", "price",
        F.when(F.col("year") < y, "past").otherwise("future").alias("horizon"),
        (F.col("year") == y).alias("is_current"),
        F.col("year").between(y, y + 10).alias("in_ten_year_view"),
    )


def curve_horizon_bands(curves: DataFrame, as_of: date) -> DataFrame:
    """Mean price over near (Y..Y+2), medium (Y+3..Y+6) and long (Y+7..Y+15) years."""
    y = as_of.year
    return curves.groupBy(*SCENARIO).agg(
        *[F.avg(F.when(F.col("year").between(y + a, y + b), F.col("price"))).alias(k) for k, (a, b) in BANDS.items()]
    )


def curve_first_year_change(curves: DataFrame, as_of: date) -> DataFrame:
    """Price change from the first to the second future year listed, adjacent or not."""
    y = as_of.year
    future = F.col("year") >= y
    w = Window.partitionBy(*SCENARIO).orderBy((~future).alias("_past"), "year", "position")
    ranked = curves.withColumn("_rn", F.when(future, F.row_number().over(w)))
    out = ranked.groupBy(*SCENARIO).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("_rn") == 2, F.col("year"))).alias("second_year"),
        F.max(F.when(F.col("_rn") == 1, F.col("price"))).alias("p1"),
        F.max(F.when(F.col("_rn") == 2, F.col("price"))).alias("p2"),
    )
    return out.select(
        *SCENARIO, F.col("first_year").cast("int"), F.col("second_year").cast("int"),
        (F.col("p2") - F.col("p1")).alias("first_change"),
    )


def annual_actuals(imb: DataFrame, as_of: date, years_back: int = 3) -> DataFrame:
    """Mean imbalance price per start-time year, trade dates from 1 Jan of Y-3 to as_of."""
    start = date(as_of.year - years_back, 1, 1)
    p = imb.where(F.col("trade_date").between(F.lit(start), F.lit(as_of)) & F.col("price").isNotNull())
    return p.groupBy(*SERIES, F.year("start_time").alias("year")).agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_prices")
    ).select(*SERIES, F.col("year").cast("int"), "mean_price", "n_prices")


def year_to_date(imb: DataFrame, as_of: date) -> DataFrame:
    """Mean non-null imbalance price per series over trade dates 1 Jan of Y to as_of."""
    p = imb.where(F.col("trade_date").between(F.lit(date(as_of.year, 1, 1)), F.lit(as_of)))
    return p.groupBy(*SERIES).agg(F.avg("price").alias("ytd_actual"))


def curve_vs_year_to_date(curves: DataFrame, imb: DataFrame, as_of: date) -> DataFrame:
    """Every curve row with its series' year-to-date mean imbalance price."""
    return curves.join(year_to_date(imb, as_of), list(SERIES), "left").select(
        *SCENARIO, "position", "year", "price", "ytd_actual"
    )


def forecast_vs_actuals(ranked: DataFrame, curves: DataFrame, imb: DataFrame, as_of: date) -> DataFrame:
    """Annual actuals and the default scenario's future curve years on one year axis."""
    y = as_of.year
    actual = annual_actuals(imb, as_of).select(
        *SERIES, F.lit("actual").alias("kind"), F.lit(None).cast("string").alias("scenario_id"),
        F.lit(None).cast("int").alias("position"), "year", F.col("mean_price").alias("price"),
    )
    default = ranked.where(F.col("is_default") & F.col("scenario_id").isNotNull()).select(*SCENARIO)
    fc = curves.join(default, SCENARIO).where(F.col("year") >= y).select(
        *SERIES, F.lit("forecast").alias("kind"), "scenario_id", "position", "year", "price"
    )
    return actual.unionByName(fc)


def scenario_comparison(ranked: DataFrame, curves: DataFrame, as_of: date, limit: int = 6) -> DataFrame:
    """Prices for Y, Y+2 and Y+5 of up to ``limit`` newest scenarios per series.

    Only series with two or more scenarios are compared. The newest ``limit``
    are taken first; those without an id or curve are then dropped, not refilled.
    """
    y = as_of.year
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    top = ranked.withColumn("n", n).where((F.col("n") >= 2) & (F.col("rank") <= limit) & F.col("scenario_id").isNotNull())

    def at(offset):
        hit = F.col("year") == y + offset
        return F.bround(F.min_by(F.when(hit, F.col("price")), F.when(hit, F.col("position"))), 1).alias(f"price_y{offset}")

    prices = curves.groupBy(*SCENARIO).agg(at(0), at(2), at(5))
    out = top.join(prices, SCENARIO)
    return out.select(*SERIES, "rank", "scenario_id", "name", "published_at", "price_y0", "price_y2", "price_y5")


def forecast_report(ranked: DataFrame, curves: DataFrame, imb: DataFrame, as_of: date) -> DataFrame:
    """One row per series with a default scenario: its type, bands, first change and YTD actual."""
    counted = ranked.withColumn("n_scenarios", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)))
    default = counted.where(F.col("is_default"))
    bands = curve_horizon_bands(curves, as_of)
    change = curve_first_year_change(curves, as_of).select(*SCENARIO, "first_change")
    out = (
        default.join(bands, SCENARIO, "left")
        .join(change, SCENARIO, "left")
        .join(year_to_date(imb, as_of), list(SERIES), "left")
    )
    return out.select(
        *SERIES, "scenario_id", "name", "published_at",
        scenario_type(F.col("name")).alias("scenario_type"),
        (F.year("published_at") <= 2000).alias("undated"),
        "near_mean", "medium_mean", "long_mean", "first_change", "ytd_actual", "n_scenarios",
    )


def scenario_outlook(ranked: DataFrame, curves: DataFrame, imb: DataFrame, as_of: date) -> DataFrame:
    """Details, horizon prices, first change and this year's actual price of every scenario.

    ``ranked`` comes from ``with_ranks``. Scenarios without an id or a curve keep their row.
    """
    future = curves.groupBy(*SCENARIO).agg(F.count_if(F.col("year") >= as_of.year).alias("n_future"))
    out = (
        ranked.join(curve_horizon_bands(curves, as_of), SCENARIO, "left")
        .join(curve_first_year_change(curves, as_of).select(*SCENARIO, "first_change"), SCENARIO, "left")
        .join(future, SCENARIO, "left").join(year_to_date(imb, as_of), list(SERIES), "left")
    )
    return out.select(
        *SERIES, "rank", "scenario_id", "name", "description", "published_at", "is_default", scenario_type(F.col("name")).alias("scenario_type"),
        (F.year("published_at") <= 2000).alias("undated"), *BANDS, "first_change", F.coalesce("n_future", F.lit(0)).cast("bigint").alias("n_future"), "ytd_actual",
    )


def scenario_accuracy(ranked: DataFrame, curves: DataFrame, imb: DataFrame, as_of: date) -> DataFrame:
    """Error of each scenario's curve in the years since its publication, ranked within the series.

    Years before the publication are hindsight and left out. A year listed twice counts
    with its first position.
    """
    price = curves.groupBy(*SCENARIO, "year").agg(F.min_by("price", "position").alias("price"))
    years = price.join(annual_actuals(imb, as_of), [*SERIES, "year"]).join(ranked, SCENARIO).where(F.col("year") >= F.year("published_at"))
    error = F.col("price") - F.col("mean_price")
    out = years.groupBy(*SERIES, "rank", "scenario_id", "name", "published_at").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
    )
    return out.withColumn("accuracy_rank", F.row_number().over(Window.partitionBy(*SERIES).orderBy("mean_abs_error", "rank")))
