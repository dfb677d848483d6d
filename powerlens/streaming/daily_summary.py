"""The daily imbalance summary maintained over a stream of loaded rows.

The rows received so far and the summary are published tables split by day. Each
micro-batch adds its rows to the days that they belong to, where exact copies
count once, and summarises these days again, so late rows revise old days. A batch
reads and writes only the days it touches, however long the history is, and a day
stays one set of files however many batches add to it. A batch replayed after a
failure finds its rows there already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens import SERIES
from powerlens.operators.daily import DAILY_SUMMARY, DAILY_SUMMARY_SCHEMA, daily_summary
from powerlens.operators.prep import with_day
from powerlens.published import among, publish, read_version, version_of
from powerlens.session import checkpoint_root, new_work_path, prepare
from powerlens.sources import tables
from powerlens.sources.schemas import IMBALANCE_PRICES


def process_batch(batch: DataFrame, batch_id: int, dam: DataFrame, out: str) -> None:
    spark = batch.sparkSession
    log, summary = (tables.table_path(out, name) for name in ("received_rows", "daily_summary"))
    checkpoint_root(spark)
    rows = with_day(batch.select(*tables.IMBALANCE_COLUMNS)).distinct().checkpoint(eager=True)
    days = {r["day"] for r in rows.select("day").distinct().collect()}
    if not days:
        return
    known = version_of(spark, log)
    if known:
        rows = rows.unionByName(read_version(spark, known).where(among("day", days))).distinct()
    received = read_version(spark, publish(spark, log, log, rows, days, "day", [*SERIES, "start_time"]))
    publish(spark, summary, summary, daily_summary(received.where(among("day", days)), dam), days, "day", SERIES)


def current_summary(spark: SparkSession, out: str) -> DataFrame:
    version = version_of(spark, tables.table_path(out, "daily_summary"))
    return read_version(spark, version).select(*DAILY_SUMMARY) if version else spark.createDataFrame([], DAILY_SUMMARY_SCHEMA)


def start(spark: SparkSession, source_dir: str, dam: DataFrame, out: str, checkpoint: str, schema,
          glob: str = "*.parquet", files_per_trigger: int | None = None, available_now: bool = True):
    """Start the summary stream over Parquet files of loaded imbalance rows in ``source_dir``."""
    prepare(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, dam, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_summary_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the summary stream over the stored imbalance rows until caught up; return the summary."""
    out = output_path or new_work_path(spark, "stream-daily-summary")
    dam = tables.day_ahead(spark, tables_dir)
    schema = IMBALANCE_PRICES
    q = start(spark, tables.stream_path(tables_dir, "imbalance_prices"), dam, f"{out}/table", f"{out}/checkpoint", schema)
    q.awaitTermination()
    return current_summary(spark, f"{out}/table")
