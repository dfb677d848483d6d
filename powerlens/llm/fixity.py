"""Fixity audit of replicated record archives with hash trees.

Records are hashed and grouped by ranges of their byte offset in the primary
copy; ranges of ranges form a tree for each archive. Two replicas are compared from
the roots down, following only branches whose hashes differ, so finding damage costs a
few joins on small tables however large the archives are. A replica's records fall into
the primary's ranges by their position, so a lost, added or shortened record changes one
path of the tree and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerlens.session import new_work_path

LEAF_BYTES = 1 << 20
FANOUT = 16


def to_warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """WARC response records (archive, position, record) of ``pages`` (page_id, url, html).

    Each archive holds a run of ``per_archive`` ids in their order. Null urls and
    bodies count as empty; pages without an id share one archive.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    archive = F.concat(F.lit("pages-"), F.coalesce(F.floor(F.col("page_id") / per_archive).cast("string"), F.lit("none")))
    record = F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")
    return pages.select(archive.alias("archive"), F.col("page_id").alias("position"), record.alias("record"))


def index_records(records: DataFrame) -> DataFrame:
    """(archive, position, offset, length, digest) of ``records`` (archive, position, record).

    Offsets follow from the lengths of the records before, in the order of their
    positions. Only digests and lengths are sorted, never the records. The index is
    written to the shared work folder, so records are hashed once.
    """
    spark = records.sparkSession
    path = new_work_path(spark, "record-index")
    body = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    hashed = records.select(F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"), "position", F.octet_length(body).cast("bigint").alias("length"), F.sha2(body, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy(F.col("position").asc_nulls_last(), "digest").rowsBetween(Window.unboundedPreceding, -1)
    hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("bigint"))).write.parquet(path)
    return spark.read.parquet(path)


def place_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The index rows of both copies with ``copy`` (0: primary) and ``node``, their leaf range.

    A record that only the replica has joins the range of the primary's record before it.
    """
    path = new_work_path(primary.sparkSession, "placed-records")
    rows = primary.withColumn("copy", F.lit(0)).withColumn("node", F.floor(F.col("offset") / LEAF_BYTES))
    rows = rows.unionByName(replica.withColumn("copy", F.lit(1)).withColumn("node", F.lit(None).cast("bigint")))
    so_far = Window.partitionBy("archive").orderBy(F.col("position").asc_nulls_last(), "copy", "offset").rowsBetween(Window.unboundedPreceding, 0)
    rows.withColumn("node", F.coalesce(F.last("node", ignorenulls=True).over(so_far), F.lit(0).cast("bigint"))).write.parquet(path)
    return primary.sparkSession.read.parquet(path)


def _node_hash(order: str):
    children = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), F.col("digest"))))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])), ","), 256).alias("digest")


def build_tree(placed: DataFrame, depth: int) -> list[DataFrame]:
    """Levels (archive, node, digest) from the leaf ranges up to one root an archive."""
    path = new_work_path(placed.sparkSession, "hash-tree")
    placed.groupBy("archive", "node").agg(_node_hash("position")).write.parquet(path)
    levels = [placed.sparkSession.read.parquet(path)]
    for _ in range(depth):
        below = levels[-1].withColumnRenamed("node", "child")
        levels.append(below.withColumn("node", F.floor(F.col("child") / FANOUT)).groupBy("archive", "node").agg(_node_hash("child")))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digest differs or that only one side has."""
    both = a.select(*keys, F.col("digest").alias("da")).join(b.select(*keys, F.col("digest").alias("db")), keys, "full")
    return both.where(~F.col("da").eqNullSafe(F.col("db")))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives (see ``index_records`` for the columns).

    One row per damaged record: archive, offset, length, status, and both digests.
    ``status`` is ``changed``, ``missing`` (only the primary has a record with that
    position) or ``extra``. Offsets and lengths are those in the primary, of extra records
    those in the replica. Null records count as empty, and records that share a position, or
    have none, are compared together. Two empty replicas give no rows.
    """
    placed = place_records(index_records(primary), index_records(replica))
    copies = [placed.where(F.col("copy") == n) for n in (0, 1)]
    end = placed.agg(F.max("node")).first()[0] or 0
    depth = 0
    while end // FANOUT**depth:
        depth += 1
    trees = [build_tree(copy, depth) for copy in copies]
    suspects = _differing(trees[0][depth], trees[1][depth], ["archive", "node"]).select("archive", "node")
    for level in range(depth - 1, -1, -1):
        parents = suspects.withColumnRenamed("node", "parent")
        below = [t[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi") for t in trees]
        suspects = _differing(*below, ["archive", "node"]).select("archive", "node")
    inside = placed.join(suspects, ["archive", "node"], "left_semi")
    of = lambda copy, value: F.when(F.col("copy") == copy, F.col(value))
    digest = lambda copy: F.nullif(F.array_join(F.array_sort(F.collect_list(of(copy, "digest"))), ","), F.lit(""))
    found = inside.groupBy("archive", "position").agg(
        F.coalesce(F.min(of(0, "offset")), F.min(of(1, "offset"))).alias("offset"), F.coalesce(F.max(of(0, "length")), F.max(of(1, "length"))).alias("length"),
        digest(0).alias("primary_digest"), digest(1).alias("replica_digest"),
    )
    status = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("primary_digest").isNull(), "extra").otherwise("changed")
    return found.where(~F.col("primary_digest").eqNullSafe(F.col("replica_digest"))).select("archive", "offset", "length", status.alias("status"), "primary_digest", "replica_digest")
