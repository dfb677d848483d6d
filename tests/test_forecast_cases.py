"""Scenario catalogs, curve layouts and curve summaries."""

from __future__ import annotations

import datetime as dt

import pytest

from powerlens.operators import forecast
from powerlens.sources import curves, scenarios

AS_OF = dt.date(2025, 6, 30)
CATALOG = """{"data": {"getScenarios": [
  {"scenarioGlobalId": "a", "name": "Spring Central", "publicationDate": "2025-04-01T00:00:00Z"},
  {"id": "b", "name": "Summer High", "publicationDate": "2025-07-01T00:00:00Z"},
  {"id": "c", "name": "Low demand", "publicationDate": "unknown"}
]}}"""
LAYOUT_A = "Year,Baseload price\n,EUR/MWh\n2025,100\n2026,90\n"
LAYOUT_B = "Variable,2025,2026\nunit,real,real\nDemand,30,31\nWholesale price,100,90\n"
LAYOUT_C = ",Baseload price\n,EUR/MWh\n2025,100\n2026,90\n"


def catalogs(spark, bodies):
    rows = [(i + 1, "M", "Z", dt.datetime(2025, 8, 1, i), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, market string, zone string, fetched_at timestamp, status int, body string")


def test_catalog_parse_rank_and_classify(spark):
    parsed = scenarios.parse_scenario_catalog(catalogs(spark, [CATALOG]))
    ranked = forecast.rank_scenarios(parsed).orderBy("rank").collect()
    assert [r.scenario_id for r in ranked] == ["b", "a", "c"]
    assert [r.is_default for r in ranked] == [False, True, False]
    assert ranked[2].published_at == dt.datetime(2000, 1, 1)
    kinds = forecast.classify_scenarios(forecast.rank_scenarios(parsed)).orderBy("rank").collect()
    assert [(k.scenario_type, k.undated) for k in kinds] == [("High", False), ("Central", False), ("Low", True)]


def test_catalog_bare_list_and_garbage(spark):
    bare = '[{"id": "x", "name": " padded ", "longDescription": "long", "publicationDate": "2024-02-03"}]'
    rows = scenarios.parse_scenario_catalog(catalogs(spark, [bare, "not json", '{"errors": []}'])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.scenario_id, r.name, r.description, r.published_at) == ("x", " padded ", "long", dt.datetime(2024, 2, 3))


@pytest.mark.parametrize("body,layout", [(LAYOUT_A, "year_rows"), (LAYOUT_B, "year_columns"), (LAYOUT_C, "year_index")])
def test_curve_layouts(spark, body, layout):
    df = spark.createDataFrame([("M", "Z", "s", body)], "market string, zone string, scenario_id string, body string")
    got = [(r.layout, r.year, r.price) for r in curves.read_curve_layouts(df).orderBy("year").collect()]
    assert got == [(layout, 2025, 100.0), (layout, 2026, 90.0)]


def test_curve_without_price_is_empty(spark):
    df = spark.createDataFrame([("M", "Z", "s", "Technology,Capacity\n,MW\nWind,4000\nSolar,1200\n")], "market string, zone string, scenario_id string, body string")
    assert curves.read_curve_layouts(df).count() == 0


def curve(spark, points):
    rows = [("M", "Z", "s", y, p, i) for i, (y, p) in enumerate(points)]
    return spark.createDataFrame(rows, "market string, zone string, scenario_id string, year int, price double, position int")


def test_bands_change_and_comparison(spark):
    c = curve(spark, [(2024, 120.0), (2025, 100.0), (2026, 90.0), (2027, 80.0), (2028, 70.0), (2030, 60.0), (2032, 50.0), (2041, 40.0)])
    b = forecast.curve_horizon_bands(c, AS_OF).first()
    assert [b.near_mean, b.medium_mean, b.long_mean] == pytest.approx([90, 65, 50])
    ch = forecast.curve_first_year_change(c, AS_OF).first()
    assert (ch.first_year, ch.second_year, ch.first_change) == (2025, 2026, pytest.approx(-10))
    ranked = spark.createDataFrame(
        [("M", "Z", 1, 0, "s", "one", dt.datetime(2025, 1, 1), True), ("M", "Z", 2, 1, None, "two", dt.datetime(2024, 1, 1), False)],
        "market string, zone string, rank int, position int, scenario_id string, name string, published_at timestamp, is_default boolean",
    )
    cmp_ = forecast.scenario_comparison(ranked, curve(spark, [(2025, 100.0), (2027, 80.0), (2030, 60.0)]), AS_OF).collect()
    assert [(r.scenario_id, r.price_y0, r.price_y2, r.price_y5) for r in cmp_] == [("s", 100.0, 80.0, 60.0)]


def test_select_payload_prefers_discovered_then_defaults(spark):
    defs = spark.createDataFrame(
        [("s", "M", "Z", " z ", 0, "u", "custom", "1y", 0), ("s", "M", "Z", "m", 1, "u", "system", "1y", 0)],
        "scenario_id string, market string, zone string, region_code string, region_position int, meta_url string, download_type string, granularity string, position int",
    )
    t = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [(1, "s", "M", "Z", "custom", "1y", t, 200, ""), (2, "s", "M", "Z", "power_price", "1y", t, 200, LAYOUT_A),
         (3, "s", "M", "Z", "system", "1y", t, 404, None)],
        "doc_id bigint, scenario_id string, market string, zone string, download_type string, granularity string, fetched_at timestamp, status int, body string",
    )
    w = curves.select_curve_payloads(defs, files).first()
    assert (w.download_type, w.granularity, w.doc_id, w.rank) == ("power_price", "1y", 2, 3)
