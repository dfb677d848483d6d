"""Grid feeds: CSV parsing, alignment, derived intensity and the generation split."""

from __future__ import annotations

import datetime as dt

import pytest
from powerlens.sources.grid_feeds import parse_grid_feeds

FEEDS = [
    ("generationactual", 1, "generation_mw"), ("windactual", 1, "wind_forecast_mw"), ("windactual", 2, "wind_mw"),
    ("co2emission", 1, "co2_emission"), ("co2intensity", 1, "co2_intensity"),
]
FILE_SCHEMA = "doc_id bigint, market string, zone string, feed string, status int, body string"


def files(spark, rows):
    return spark.createDataFrame(rows, FILE_SCHEMA)


def feed_columns(spark):
    return spark.createDataFrame(FEEDS, "feed string, position int, metric string")


def test_parse_skips_failed_and_empty_downloads(spark):
    rows = [
        (1, "M", "Z", "co2intensity", 200, "Invalid Operation"),
        (2, "M", "Z", "co2intensity", 200, "   "),
        (3, "M", "Z", "co2intensity", 503, None),
        (4, "M", "Z", "co2intensity", 200, None),
    ]
    assert parse_grid_feeds(files(spark, rows), feed_columns(spark)).count() == 0
