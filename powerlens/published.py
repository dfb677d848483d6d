"""Tables stored by date and published one manifest at a time.

Beside the place of a plain table, ``name.parquet``, a published one has two folders.
``name.data`` holds a folder for each run that changed something, split by date.
``name.manifest`` holds a small file for each version: the run that each date is read from.
To publish means to write the next manifest, a single file, so a reader sees the table
before a run or after it and never a mix. Dates that a run leaves alone keep their files,
and older versions can still be read. Only one job at a time may publish a table.

A plain table can be published, in its place or elsewhere, without being copied: dates that
no run has changed are then read from it. Neither it nor any file of an earlier run is ever
changed. Manifests name full paths, so a table must stay where it was published.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "version bigint, date date, root string, run string, base string, layout string, note string"


def _beside(path: str, kind: str) -> str:
    return f"{path.removesuffix('.parquet')}.{kind}"


def _if_there(read):
    """What ``read`` returns, or None if its path does not exist."""
    try:
        return read()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Version:
    """One published state: the data folder and run of each changed date (None: it has no rows), and the plain table for the rest."""

    number: int
    runs: dict[date, tuple[str, str] | None]
    base: str | None
    layout: StructType
    date_column: str
    note: str


def version_of(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of the table at ``path``, or an older one; None for a plain or missing table."""
    manifests = _if_there(lambda: spark.read.schema(f"{MANIFEST}, part string").parquet(_beside(path, "manifest")))
    if manifests is None:
        return None
    if number is not None:
        manifests = manifests.where(F.col("version") == number)
    rows = manifests.join(manifests.agg(F.max("part").alias("part")), "part").collect()
    if not rows:
        return None
    head = next(r for r in rows if r["layout"])
    runs = {r["date"]: (r["root"], r["run"]) if r["run"] else None for r in rows if r["date"]}
    return Version(head["version"], runs, head["base"], StructType.fromJson(json.loads(head["layout"])), head["root"], head["note"])


def among(column: str, dates) -> Column:
    """Whether a date column is one of ``dates``, in a form that prunes partitions and row groups."""
    return F.col(column).isin(sorted(dates)) if dates else F.lit(False)


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """The rows of one version, columns in their original order."""
    columns, at = version.layout.names, version.date_column
    parts = []
    if version.base:
        base = spark.read.parquet(version.base).select(*columns)
        parts.append(base.where(F.col(at).isNull() | ~among(at, version.runs)) if version.runs else base)
    by_root: dict[str, list[str]] = {}
    for day, run in sorted(version.runs.items()):
        if run:
            by_root.setdefault(run[0], []).append(f"{run[0]}/run={run[1]}/{at}={day}")
    for root, folders in by_root.items():
        parts.append(spark.read.schema(version.layout).option("basePath", root).parquet(*folders).select(*columns))
    if not parts:
        return spark.createDataFrame([], version.layout)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _digests(rows: DataFrame, at: str) -> dict[date, tuple]:
    """Number of rows and sum of row hashes of each date, which tell whether two sets of rows are equal."""
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in rows.columns]).cast("decimal(38,0)")
    return {r[at]: (r["n"], r["digest"]) for r in rows.groupBy(at).agg(F.count("*").alias("n"), F.sum(row).alias("digest")).collect()}


def publish(spark: SparkSession, source: str, target: str, rows: DataFrame, dates, date_column: str, sort_by=(), note: str = "") -> Version:
    """Publish at ``target`` the table at ``source`` with its ``dates`` replaced by ``rows``.

    ``source`` may be a plain Parquet table, a published one, the target itself, or a path
    where nothing is yet. Dates whose rows stay the same keep their files; if that holds
    for all and the note is the same, no new version appears. Rows are clustered by
    ``sort_by`` within each date, so a reader of one key skips most of a date's files.
    """
    own = version_of(spark, target)
    before = own if source == target else version_of(spark, source)
    old = read_version(spark, before) if before else _if_there(lambda: spark.read.parquet(source).select(*rows.columns))
    layout = before.layout if before else rows.schema
    runs, base = (dict(before.runs), before.base) if before else ({}, source if old is not None else None)
    root, run, changed = _beside(target, "data"), uuid.uuid4().hex, {}
    if dates:
        order = [date_column, *sort_by]
        ordered = rows.select(*layout.names).where(among(date_column, dates)).repartitionByRange(*order).sortWithinPartitions(*order)
        ordered.write.partitionBy(date_column).parquet(f"{root}/run={run}")
        written = _digests(spark.read.schema(layout).parquet(f"{root}/run={run}").select(*layout.names), date_column)
        stored = _digests(old.where(among(date_column, dates)).select(*layout.names), date_column) if old is not None else {}
        changed = {d: (root, run) if d in written else None for d in dates if written.get(d) != stored.get(d)}
    if own and source == target and not changed and own.note == note:
        return own
    after = Version((own.number if own else 0) + 1, runs | changed, base, layout, date_column, note)
    entries = [(after.number, d, *(r or (None, None)), None, None, None) for d, r in after.runs.items()]
    entries.append((after.number, None, date_column, None, base, layout.json(), note))
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.parquet(f"{_beside(target, 'manifest')}/part={after.number:012}-{run}")
    return after


def changed_dates(before: Version | None, after: Version) -> set[date] | None:
    """Dates that two versions read from different files; None if that may be any date."""
    if before is None or before.base != after.base:
        return None
    return {d for d in before.runs.keys() | after.runs.keys() if before.runs.get(d, ()) != after.runs.get(d, ())}
