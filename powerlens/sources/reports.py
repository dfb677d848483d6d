"""Landed XML price reports: which are due, which landed, and their typed rows.

Reports are attribute-style XML documents; each ``Row`` child of the root holds
one record in its attributes. Parsing uses Spark's ``from_xml`` on the body
column, so documents are read in parallel on the executors. A document that is
not well-formed fills the parser's corrupt-record field and is quarantined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.functions import num

MIN_BODY_CHARS = 500
INTERVALS_PER_DAY = 288
REPORT_FIELDS = ("TradeDate", "StartTime", "EndTime", "ImbalancePrice", "NetImbalanceVolume", "Price")
IMBALANCE_FIELDS = ("TradeDate", "StartTime", "EndTime", "ImbalancePrice", "NetImbalanceVolume")
DAY_AHEAD_FIELDS = ("TradeDate", "StartTime", "EndTime", "Price")
REPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
LOCATION_PRIORITY = {"primary": 1, "archive": 2}


def report_manifest(series: DataFrame, start: date, end: date) -> DataFrame:
    """Every report due per series and day in [start, end].

    Imbalance: 288 five-minute files ``IMB5_<zone>_<yyyyMMddHHmm>.xml`` at the
    primary location. Day-ahead: one file ``DA60_<zone>_<yyyyMMdd>.xml`` stamped
    with the next day, at the primary and then the archive location.
    """
    days = series.select(*SERIES).distinct().select(
        *SERIES, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    return due_reports(days)


def due_reports(days: DataFrame) -> DataFrame:
    """The reports due for each (market, zone, day) row of ``days``."""
    slots = days.select(
        *SERIES, "day", F.explode(F.sequence(F.lit(0), F.lit(INTERVALS_PER_DAY - 1))).alias("i")
    )
    stamp = F.date_format(F.col("day").cast("timestamp") + F.make_interval(mins=F.col("i") * 5), "yyyyMMddHHmm")
    imb = slots.select(
        *SERIES, "day", F.lit("imbalance").alias("kind"),
        F.concat(F.lit("IMB5_"), F.col("zone"), F.lit("_"), stamp, F.lit(".xml")).alias("name"),
        F.lit("primary").alias("location"), F.lit(1).alias("priority"),
    )
    locations = F.array(*[F.struct(F.lit(k).alias("location"), F.lit(v).alias("priority")) for k, v in LOCATION_PRIORITY.items()])
    dam = days.select(
        *SERIES, "day", F.lit("day_ahead").alias("kind"),
        F.concat(F.lit("DA60_"), F.col("zone"), F.lit("_"), F.date_format(F.date_add("day", 1), "yyyyMMdd"), F.lit(".xml")).alias("name"),
        F.inline(locations),
    )
    return imb.unionByName(dam)


def accepted(files: DataFrame) -> Column:
    """A download is accepted with status 200 and a body over 500 characters."""
    return (F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > MIN_BODY_CHARS)


def _choice_key() -> Column:
    """Smaller is better: primary before archive, later fetch, smaller doc_id."""
    prio = F.when(F.col("location") == "primary", 1).when(F.col("location") == "archive", 2).otherwise(3)
    return F.struct(prio, -F.unix_micros("fetched_at"), F.col("doc_id"))


def chosen_ids(downloads: DataFrame) -> DataFrame:
    """The doc_id of one of the accepted ``downloads`` per (market, zone, name): primary, then latest, then smallest id."""
    return downloads.groupBy(*SERIES, "name").agg(F.min_by("doc_id", _choice_key()).alias("doc_id")).select("doc_id")


def choose_documents(files: DataFrame) -> DataFrame:
    """The chosen accepted document of each (market, zone, name)."""
    ok = files.where(accepted(files))
    return ok.join(chosen_ids(ok), "doc_id", "left_semi")


def resolve_reports(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Each due report with its chosen download, or flagged failed or missing."""
    due = manifest.select(*SERIES, "day", "kind", "name").distinct()
    docs = files.groupBy(*SERIES, "name").agg(
        F.min_by(F.struct("doc_id", "location"), F.when(accepted(files), _choice_key())).alias("pick"),
        F.count(F.lit(1)).alias("n_docs"),
    )
    j = due.join(docs, [*SERIES, "name"], "left")
    return j.select(
        *SERIES, "day", "kind", "name",
        F.when(F.col("pick").isNotNull(), "accepted").when(F.col("n_docs") > 0, "failed")
        .otherwise("missing").alias("outcome"),
        F.col("pick.doc_id").alias("doc_id"), F.col("pick.location").alias("location"),
    )


def _xml_schema(row_tag: str, fields) -> str:
    attrs = ", ".join(f"`_{f}`: string" for f in fields)
    return f"`{row_tag}` array<struct<{attrs}>>, `_corrupt_record` string"


XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
}


def parse_documents(docs: DataFrame, row_tag: str = "Row", fields=REPORT_FIELDS) -> DataFrame:
    """Parse each body; adds ``rows`` (array of attribute structs) and ``malformed``."""
    x = F.from_xml(F.col("body"), _xml_schema(row_tag, fields), XML_OPTIONS)
    return docs.withColumn("_x", x).select(
        "*", F.col(f"_x.`{row_tag}`").alias("rows"), F.col("_x._corrupt_record").isNotNull().alias("malformed")
    ).drop("_x")


def parse_attribute_reports(docs: DataFrame, row_tag: str = "Row", fields=REPORT_FIELDS) -> DataFrame:
    """One row per ``row_tag`` child of each document's root, with the raw attribute texts."""
    parsed = parse_documents(docs.where(F.col("body").isNotNull()), row_tag, fields)
    rows = parsed.select("doc_id", F.posexplode("rows").alias("i", "r"))
    return rows.select(
        "doc_id", (F.col("i") + 1).cast("int").alias("row_no"),
        *[F.col(f"r._{f}").alias(f) for f in fields],
    )


def coerce_report_types(rows: DataFrame) -> DataFrame:
    """Typed report rows: dates, UTC timestamps and doubles.

    Unreadable numbers become null; a present time that does not parse fails the
    job, since a corrupted time must not turn into a silently missing interval.
    """
    cols = set(rows.columns)

    def raw(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    def text(name):
        return F.when(F.trim(raw(name)) != "", raw(name))

    def ts(name):
        return F.to_timestamp(F.trim(text(name)), REPORT_TIME_FORMAT)

    trade = F.to_date(F.substring(F.trim(text("TradeDate")), 1, 10), "yyyy-MM-dd")
    price = F.when(raw("ImbalancePrice").isNotNull(), num(raw("ImbalancePrice"))).otherwise(num(raw("Price")))
    keep = [c for c in rows.columns if c not in REPORT_FIELDS]
    return rows.select(
        *keep, trade.alias("trade_date"), ts("StartTime").alias("start_time"), ts("EndTime").alias("end_time"),
        price.alias("price"), num(raw("NetImbalanceVolume")).alias("niv"),
    )


def parse_chosen(files: DataFrame, kind: str) -> DataFrame:
    """The chosen accepted document of each ``kind`` report name, parsed once.

    Columns: doc_id, series, name, location, fetched_at, rows (attribute
    structs) and malformed. Typed rows and the quarantine both derive from it.
    """
    fields = IMBALANCE_FIELDS if kind == "imbalance" else DAY_AHEAD_FIELDS
    chosen = choose_documents(files.where(F.col("kind") == kind))
    parsed = parse_documents(chosen.select("doc_id", *SERIES, "name", "location", "fetched_at", "body"), "Row", fields)
    return parsed.drop("body")


def typed_rows(parsed: DataFrame, kind: str, *extra: str) -> DataFrame:
    """Typed rows of parsed documents, in the column order of the loaded table of ``kind``.

    ``extra`` may add ``row_no``, the 1-based position of a row in its document.
    """
    fields = IMBALANCE_FIELDS if kind == "imbalance" else DAY_AHEAD_FIELDS
    t = _flatten(parsed, fields)
    if kind == "imbalance":
        return t.select(*SERIES, "trade_date", "start_time", "end_time", "price", "niv", "doc_id", *extra)
    return t.select(*SERIES, "trade_date", "start_time", "end_time", "price", "doc_id", *extra)


def _flatten(parsed: DataFrame, fields) -> DataFrame:
    rows = parsed.select("doc_id", *SERIES, F.posexplode("rows").alias("i", "r"))
    flat = rows.select("doc_id", *SERIES, (F.col("i") + 1).alias("row_no"), *[F.col(f"r._{f}").alias(f) for f in fields])
    return coerce_report_types(flat)


def ingest_imbalance_reports(files: DataFrame) -> DataFrame:
    """Typed imbalance rows from the chosen accepted document of each report name."""
    return typed_rows(parse_chosen(files, "imbalance"), "imbalance")


def ingest_day_ahead_reports(files: DataFrame) -> DataFrame:
    """Typed hourly day-ahead rows from the chosen accepted document (archive as fallback)."""
    return typed_rows(parse_chosen(files, "day_ahead"), "day_ahead")


def quarantine_of(parsed: DataFrame) -> DataFrame:
    return parsed.where("malformed").select("doc_id", *SERIES, "name", "location", "fetched_at")


def quarantined(files: DataFrame, kind: str) -> DataFrame:
    """Chosen accepted documents of ``kind`` that are not well-formed XML."""
    return quarantine_of(parse_chosen(files, kind))


def name_stamp_date(name: Column) -> Column:
    """The yyyyMMdd date stamped in a report file name."""
    return F.try_to_timestamp(F.regexp_extract(name, r"_(\d{8})(\d{4})?\.xml$", 1), F.lit("yyyyMMdd")).cast("date")


def by_report_date(files: DataFrame) -> DataFrame:
    """``files`` with ``report_date``, the day stamped in the name, or the day of the download for other names."""
    return files.withColumn("report_date", F.coalesce(name_stamp_date(F.col("name")), F.to_date("fetched_at")))


def stamped_between(files: DataFrame, start: date, end: date) -> DataFrame:
    """Files stamped with a day from ``start`` to ``end``. A table stored by ``report_date`` is read for these days only."""
    wanted = name_stamp_date(F.col("name")).between(F.lit(start), F.lit(end))
    if "report_date" in files.columns:
        wanted &= F.col("report_date").between(F.lit(start), F.lit(end))
    return files.where(wanted)
