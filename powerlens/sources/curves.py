"""Forecast curve downloads: choosing one file per scenario and reading its layout.

Curve files are small CSV documents with two header rows. Each document is one
row, and the three known layouts are read with array expressions inside that
row, so reading needs no shuffle at all:

* years as rows: a column labelled ``year`` and a labelled price column;
* years as columns: header cells 2020 to 2060, with a labelled price row or
  else the first fully numeric row;
* a year index: the first column holds years and a labelled column the price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions.columns import num

# Labels that mark a price column or row, matched case-insensitively as substrings.
PRICE_WORDS = ("price", "power", "eur", "wholesale", "electricity", "pwr")
PRICE_PATTERN = "(" + "|".join(PRICE_WORDS) + ")"
YEAR_RANGE = (2020, 2060)
# Download candidates tried after the discovered definitions, in this order.
DEFAULT_CANDIDATES = (
    ("system", "1y"),
    ("power_price", "1y"),
    ("PowerPrice", "1y"),
    ("price", "1y"),
    ("system", "yearly"),
    ("power_price", "yearly"),
)
SCENARIO = [*SERIES, "scenario_id"]


def _whole(x: Column) -> Column:
    return x.try_cast("int")


def _is_year(x: Column) -> Column:
    w = _whole(num(x))
    return w.between(*YEAR_RANGE)


def _has_price_word(x: Column) -> Column:
    return F.lower(x).rlike(PRICE_PATTERN)


def _cells(line: Column) -> Column:
    return F.split(line, ",")


def readable_body(body: Column) -> Column:
    """Non-blank with at least three lines (two headers and a data line)."""
    trimmed = F.regexp_replace(body, r"[\r\n\s]+$", "")
    return body.isNotNull() & (F.trim(body) != "") & (F.size(F.split(trimmed, r"\r?\n")) >= 3)


def select_curve_payloads(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """Choose one download per scenario: discovered definitions first, then the defaults.

    Discovered pairs come from the lowest-positioned region entry that names the
    zone or market and has metadata. A candidate's file is its latest readable
    status-200 download; the best-ranked candidate with a file wins.
    """
    scenarios = files.select(*SCENARIO).unionByName(definitions.select(*SCENARIO)).distinct()
    code = F.lower(F.trim(F.col("region_code")))
    matching = definitions.where(
        ((code == F.lower(F.col("zone"))) | (code == F.lower(F.col("market")))) & F.col("meta_url").isNotNull()
    )
    entry = matching.groupBy(*SCENARIO).agg(F.min("region_position").alias("region_position"))
    pairs = (
        matching.join(entry, [*SCENARIO, "region_position"])
        .where(F.col("download_type").isNotNull() & F.col("granularity").isNotNull())
        .groupBy(*SCENARIO, "download_type", "granularity")
        .agg(F.min(F.coalesce(F.col("position"), F.lit(2**31 - 1))).alias("p"))
    )
    w = Window.partitionBy(*SCENARIO).orderBy("p", "download_type", "granularity")
    discovered = pairs.select(*SCENARIO, "download_type", "granularity", F.row_number().over(w).alias("rank"))
    n_disc = discovered.groupBy(*SCENARIO).agg(F.count(F.lit(1)).alias("k"))
    defaults = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(t).alias("download_type"), F.lit(g).alias("granularity"))
        for i, (t, g) in enumerate(DEFAULT_CANDIDATES)
    ])
    fallback = (
        scenarios.select(*SCENARIO, F.inline(defaults))
        .join(discovered, [*SCENARIO, "download_type", "granularity"], "left_anti")
        .join(n_disc, SCENARIO, "left")
    )
    wf = Window.partitionBy(*SCENARIO).orderBy("i")
    fallback = fallback.select(
        *SCENARIO, "download_type", "granularity",
        (F.coalesce(F.col("k"), F.lit(0)) + F.row_number().over(wf)).alias("rank"),
    )
    candidates = discovered.unionByName(fallback)
    ok = files.where((F.col("status") == 200) & readable_body(F.col("body")))
    chosen = ok.groupBy(*SCENARIO, "download_type", "granularity").agg(
        F.max_by("doc_id", F.struct(F.col("fetched_at"), -F.col("doc_id"))).alias("doc_id")
    )
    with_file = candidates.join(chosen, [*SCENARIO, "download_type", "granularity"])
    win = with_file.groupBy(*SCENARIO).agg(
        F.min_by(F.struct("download_type", "granularity", "doc_id", "rank"), F.col("rank")).alias("w")
    )
    return win.select(
        *SCENARIO, F.col("w.download_type").alias("download_type"), F.col("w.granularity").alias("granularity"),
        F.col("w.doc_id").alias("doc_id"), F.col("w.rank").cast("int").alias("rank"),
    )


def read_curve_layouts(payloads: DataFrame) -> DataFrame:
    """Detect each body's layout and read its (year, price, position) rows.

    Returns one row per curve point with a ``layout`` column of ``year_rows``,
    ``year_columns`` or ``year_index``; a body no layout fits gives no rows.
    """
    lines = F.split(F.col("body"), r"\r?\n")
    h1 = _cells(F.get(lines, 0))
    h2 = _cells(F.coalesce(F.get(lines, 1), F.lit("")))
    labels = F.transform(h1, lambda x, i: F.concat(F.trim(x), F.lit("|"), F.trim(F.coalesce(F.get(h2, i), F.lit("")))))
    data = F.when(F.size(lines) > 2, F.slice(lines, 3, F.size(lines) - 2)).otherwise(F.array().cast("array<string>"))
    d = payloads.select(*SCENARIO, h1.alias("h1"), labels.alias("labels"), data.alias("data"))

    year_idx = F.array_position(F.transform("labels", lambda l: F.lower(l).contains("year")), True) - 1
    price_idx = F.array_position(F.transform("labels", _has_price_word), True) - 1
    year_cols = F.filter(F.sequence(F.lit(0), F.size("h1") - 1), lambda j: F.coalesce(_is_year(F.get(F.col("h1"), j)), F.lit(False)))
    d = d.select("*", year_idx.alias("yi"), price_idx.alias("pi"), year_cols.alias("yc"))

    is_rows = (F.col("yi") >= 0) & (F.col("pi") >= 0)
    is_cols = ~is_rows & (F.size("yc") > 0)
    first_cell = F.get(_cells(F.get(F.col("data"), 0)), 0)
    is_index = ~is_rows & ~is_cols & F.coalesce(_is_year(first_cell), F.lit(False)) & (F.col("pi") >= 0)

    def point(y, p, pos):
        return F.struct(_whole(y).alias("year"), p.alias("price"), pos.cast("int").alias("position"))

    def keep(r):
        return r["year"].isNotNull() & r["price"].isNotNull()

    def rows_by_line(ycol):
        return F.filter(
            F.transform("data", lambda line, i: point(num(F.get(_cells(line), ycol)), num(F.get(_cells(line), F.col("pi"))), i)),
            keep,
        )

    kw_line = F.get(F.filter("data", lambda line: F.exists(_cells(line), _has_price_word)), 0)
    numeric_line = F.get(
        F.filter("data", lambda line: F.forall("yc", lambda j: num(F.get(_cells(line), j)).isNotNull())), 0
    )
    price_line = F.coalesce(kw_line, numeric_line)
    rows_by_column = F.filter(
        F.transform("yc", lambda j, k: point(num(F.get(F.col("h1"), j)), num(F.get(_cells(price_line), j)), k)),
        keep,
    )
    layout = F.when(is_rows, "year_rows").when(is_cols, "year_columns").when(is_index, "year_index")
    points = (
        F.when(is_rows, rows_by_line(F.col("yi")))
        .when(is_cols, F.when(price_line.isNotNull(), rows_by_column))
        .when(is_index, rows_by_line(F.lit(0)))
    )
    out = d.select(*SCENARIO, layout.alias("layout"), F.inline_outer(points))
    return out.where(F.col("layout").isNotNull() & F.col("year").isNotNull()).select(
        *SCENARIO, "layout", "year", "price", "position"
    )


def winning_bodies(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """The chosen download's body per scenario."""
    win = select_curve_payloads(definitions, files)
    return win.join(files.select("doc_id", "body"), "doc_id").select(*SCENARIO, "doc_id", "body")


def curves_for_layout(definitions: DataFrame, files: DataFrame, layout: str) -> DataFrame:
    rows = read_curve_layouts(winning_bodies(definitions, files))
    return rows.where(F.col("layout") == layout).select(*SCENARIO, "year", "price", "position")


def ingest_forecast_curves(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """One price per scenario and year from the chosen download, first layout that fits."""
    rows = read_curve_layouts(winning_bodies(definitions, files))
    return rows.select(*SCENARIO, "year", "price", "position")


def curve_issues(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """Defined or downloaded scenarios without a winning file or whose chosen file gives an empty curve."""
    scenarios = files.select(*SCENARIO).unionByName(definitions.select(*SCENARIO)).distinct()
    win = select_curve_payloads(definitions, files)
    rows = read_curve_layouts(winning_bodies(definitions, files)).select(*SCENARIO).distinct()
    no_file = scenarios.join(win, SCENARIO, "left_anti").withColumn("issue", F.lit("no_file"))
    empty = win.select(*SCENARIO).join(rows, SCENARIO, "left_anti").withColumn("issue", F.lit("empty_curve"))
    return no_file.unionByName(empty)
