"""CSV exports with a header row, written as a folder of part files.

Doubles are written with full precision, dates as yyyy-MM-dd, times as
ISO-8601 in UTC, nulls as empty fields. Text keeps leading and trailing spaces,
and quotes are escaped by doubling, so any name reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
#: What an unquoted empty field reads as before it becomes null; no text holds this character.
NULL_MARK = "\u0000"


def export_csv(df: DataFrame, path: str, drop: tuple[str, ...] = ()) -> None:
    """Write ``df`` (minus ``drop`` columns, such as arrays) as CSV with a header to a new folder."""
    df.drop(*drop).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with its schema; empty fields become null, quoted empty text stays empty."""
    return spark.read.options(**CSV_OPTIONS).option("nullValue", NULL_MARK).option("multiLine", "true").schema(schema).csv(path)
