"""Grid operator CSV downloads parsed into typed records and long readings.

Each download is one row holding a whole CSV body; lines are exploded inside
that row's task, so parsing scales with the number of documents. A line becomes
one record with its time and up to as many values as its feed has columns; their
names come from the small, fixed ``feed_columns`` table, which is read when the
plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import num, pct

GRID_TIME_FORMAT = "dd MMMM yyyy HH:mm"


def readable_grid_files(files: DataFrame) -> DataFrame:
    """Downloads with status 200 and a body that is not empty or an error page."""
    body = F.trim(F.col("body"))
    return files.where(
        (F.col("status") == 200) & body.isNotNull() & (body != "") & (body != "Invalid Operation")
    )


def feed_layout(feed_columns: DataFrame) -> dict[str, dict[int, str]]:
    """The metric at each position of each feed."""
    layout: dict[str, dict[int, str]] = {}
    for r in feed_columns.where("feed is not null and position > 0 and metric is not null").select("feed", "position", "metric").distinct().collect():
        layout.setdefault(r["feed"], {})[r["position"]] = r["metric"]
    return layout


def _known_positions(layout: dict[str, dict[int, str]]) -> list[int]:
    return sorted({p for positions in layout.values() for p in positions})


def grid_records(files: DataFrame, layout: dict[str, dict[int, str]]) -> DataFrame:
    """One typed record per CSV line: document, series, feed, ``ts`` and a column ``v<position>`` for each known position.

    The first line is the header; REGION columns are skipped and the remaining
    value columns take positions 1, 2, ... in order, and ``has<position>`` tells which
    there are. ``ts`` is null where the time does not parse; a cell of '-', empty or
    non-numeric text reads as null. Feeds that ``layout`` does not know give no records.
    """
    positions = _known_positions(layout)
    docs = readable_grid_files(files).where(F.col("feed").isin(list(layout))).select(
        "doc_id", *SERIES, "feed", F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n").alias("lines"),
    )
    header = F.split(F.col("lines")[0], ",")
    value_cols = F.filter(F.sequence(F.lit(0), F.size(header) - 1), lambda j: (j > 0) & (F.upper(F.trim(F.get(header, j))) != "REGION"))
    docs = docs.withColumn("at", value_cols).select("*", *(F.get("at", F.lit(p - 1)).alias(f"at{p}") for p in positions)).drop("at")
    lines = docs.select("*", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line")).drop("lines")
    cells = lines.withColumn("cells", F.split("line", ","))
    time = F.try_to_timestamp(F.trim(F.col("cells")[0]), F.lit(GRID_TIME_FORMAT))
    values = [F.get("cells", F.col(f"at{p}")).alias(f"v{p}") for p in positions]
    typed = cells.select("doc_id", *SERIES, "feed", time.alias("ts"), *(f"at{p}" for p in positions), *values)
    return typed.select("doc_id", *SERIES, "feed", "ts", *(F.col(f"at{p}").isNotNull().alias(f"has{p}") for p in positions), *(num(f"v{p}").alias(f"v{p}") for p in positions))


def parse_grid_feeds(files: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """One reading per document, timestamp and metric (see ``grid_records``)."""
    layout = feed_layout(feed_columns)
    reading = lambda p, metric: F.when(F.col(f"has{p}"), F.struct(F.lit(metric).alias("metric"), F.col(f"v{p}").alias("value")))
    none = F.array().cast("array<struct<metric:string,value:double>>")
    readings = none
    for feed, positions in layout.items():
        readings = F.when(F.col("feed") == feed, F.array(*(reading(p, m) for p, m in positions.items()))).otherwise(readings)
    rows = grid_records(files, layout).where("ts is not null").select("doc_id", *SERIES, "feed", "ts", F.explode(readings).alias("r"))
    return rows.where("r is not null").select("doc_id", *SERIES, "feed", "ts", "r.metric", "r.value")


def grid_feed_coverage(files: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """Days with and without readings, and failed downloads, for every series and known feed.

    A day is due if any download of the series covers it. Equal bodies of a feed are
    equally readable, so downloads are matched to their readings by a hash of the body.
    The days of a series are held as arrays, bounded by the length of its history. The
    few feed names are read when the plan is built.
    """
    feeds = sorted(r[0] for r in feed_columns.where(F.col("feed").isNotNull()).select("feed").distinct().collect())
    keyed = files.withColumn("doc_id", F.xxhash64("feed", "body"))
    days = F.when(F.col("date_from") <= F.col("date_to"), F.sequence("date_from", "date_to"))
    every = lambda c: F.array_distinct(F.flatten(F.collect_set(c)))
    due = keyed.groupBy(*SERIES).agg(every(days).alias("due"))
    due = due.withColumn("feed", F.explode(F.array(*map(F.lit, feeds)).cast("array<string>")))
    read = parse_grid_feeds(keyed, feed_columns).where(F.col("value").isNotNull())
    read = read.groupBy(*SERIES, "feed", "doc_id").agg(F.collect_set(F.to_date("ts")).alias("days"))
    usable = readable_grid_files(keyed).groupBy(*SERIES, "feed").agg(F.count(F.lit(1)).alias("usable"))
    per_feed = keyed.join(read, [*SERIES, "feed", "doc_id"], "left").groupBy(*SERIES, "feed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if((F.col("status") == 200) & F.col("days").isNotNull()).alias("read"), every("days").alias("days"),
    )
    out = due.join(per_feed, [*SERIES, "feed"], "left").join(usable, [*SERIES, "feed"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    known = F.coalesce("days", F.array().cast("array<date>"))
    n_due, missing = F.size("due"), F.size(F.array_except("due", known))
    return out.select(
        *SERIES, "feed", count(F.col("n")).alias("n_downloads"), count(F.col("n") - F.coalesce("usable", F.lit(0))).alias("missing_downloads"),
        count(F.col("usable") - F.col("read")).alias("unreadable_downloads"), count(n_due).alias("days_due"), count(F.size(known)).alias("days_with_readings"),
        count(missing).alias("days_missing"), pct(n_due - missing, n_due).alias("coverage_pct"),
    )
