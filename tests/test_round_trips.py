"""Round trips: rows rendered as landed documents by Spark parse back to the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from powerlens.sources import reports, tables
from powerlens.sources.grid_feeds import parse_grid_feeds
from tests.support import assert_same_rows


def test_imbalance_rows_round_trip_through_report_xml(spark, data_root):
    imb = tables.imbalance(spark, f"{data_root}/sf0.001").where(F.col("price").isNotNull() & F.col("niv").isNotNull())
    fmt = "yyyy-MM-dd'T'HH:mm:ss"
    row = F.format_string(
        '<Row TradeDate="%s" StartTime="%s" EndTime="%s" ImbalancePrice="%s" NetImbalanceVolume="%s"/>',
        F.date_format("trade_date", "yyyy-MM-dd"), F.date_format("start_time", fmt), F.date_format("end_time", fmt),
        F.col("price").cast("string"), F.col("niv").cast("string"),
    )
    # A padding comment keeps each rendered report over the 500-character acceptance limit.
    pad = "<!-- " + "p" * 500 + " -->"
    docs = imb.select(
        F.monotonically_increasing_id().alias("doc_id"), "market", "zone",
        F.lit("imbalance").alias("kind"),
        F.concat_ws("_", F.lit("IMB5"), "zone", F.date_format("start_time", "yyyyMMddHHmm"), F.monotonically_increasing_id().cast("string")).alias("name"),
        F.lit("primary").alias("location"), F.current_timestamp().alias("fetched_at"), F.lit(200).alias("status"),
        F.concat(F.lit("<Report>" + pad), row, F.lit("</Report>")).alias("body"),
    )
    back = reports.ingest_imbalance_reports(docs).drop("doc_id")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in imb.collect()], "report xml")
