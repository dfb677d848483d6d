"""Forecast-vendor scenario catalogs (JSON) unpacked into one row per scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES

ITEM = (
    "struct<scenarioGlobalId: string, id: string, name: string, description: string, "
    "longDescription: string, publicationDate: string>"
)
#: An ISO date, alone or with a time of day.
PUBLISHED = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?\s*$"
UNDATED = "2000-01-01 00:00:00"


def _non_empty(c):
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def parse_scenario_catalog(catalogs: DataFrame) -> DataFrame:
    """One row per listed scenario of each status-200 catalog.

    A catalog is either ``{"data": {"getScenarios": [...]}}`` or a bare list;
    anything else lists nothing. The id falls back from ``scenarioGlobalId`` to
    ``id`` and the description from ``description`` to ``longDescription``; a
    missing or unreadable publication date becomes 2000-01-01 UTC.
    """
    ok = catalogs.where((F.col("status") == 200) & F.col("body").isNotNull())
    body = F.col("body")
    items = (
        F.when(body.rlike(r"^\s*\["), F.from_json("body", f"array<{ITEM}>"))
        .when(body.rlike(r"^\s*\{"), F.from_json("body", f"struct<data: struct<getScenarios: array<{ITEM}>>>")["data"]["getScenarios"])
    )
    rows = ok.select("doc_id", *SERIES, "fetched_at", F.posexplode(items).alias("position", "s"))
    rows = rows.select(
        "doc_id", *SERIES, "fetched_at", F.col("position").cast("int"),
        F.col("s.scenarioGlobalId").alias("gid"), F.col("s.id").alias("sid"),
        F.col("s.name").alias("name"),
        F.col("s.description").alias("d1"), F.col("s.longDescription").alias("d2"),
        F.col("s.publicationDate").alias("pub"),
    )
    dated = F.when(F.col("pub").rlike(PUBLISHED), F.trim("pub").try_cast("timestamp"))
    published = F.coalesce(dated, F.lit(UNDATED).cast("timestamp"))
    return rows.select(
        "doc_id", *SERIES, "fetched_at", "position",
        F.coalesce(_non_empty("gid"), _non_empty("sid")).alias("scenario_id"),
        "name",
        F.coalesce(_non_empty("d1"), _non_empty("d2")).alias("description"),
        published.alias("published_at"),
    )


def latest_catalogs(catalogs: DataFrame) -> DataFrame:
    """The latest status-200 catalog per series (later fetch, then smaller doc_id)."""
    ok = catalogs.where(F.col("status") == 200)
    pick = ok.groupBy(*SERIES).agg(
        F.max_by("doc_id", F.struct(F.col("fetched_at"), -F.col("doc_id"))).alias("doc_id")
    )
    return ok.join(pick.select("doc_id"), "doc_id", "left_semi")
