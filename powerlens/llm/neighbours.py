"""Nearest vectors by inner product with cross-polytope hashing.

Vectors are turned to unit length and rotated by sign flips and fast Hadamard
transforms; the hash is the signed axis nearest to the result. Each query looks
into its nearest axes in several independently rotated tables (multiprobe), and
everything found there is ranked by the exact inner product of the original
vectors. Lengths that differ fall into bands, each with its own tables.

Queries and vectors of a bucket meet in cells of bounded size, and a cell only
returns the best ``k`` of each query, so a crowded bucket is spread over tasks
and no candidate pair is ever a row. Queries for which the probes found fewer
than ``k`` vectors are searched in all buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerlens.session import new_work_path

CELL_ROWS = 1 << 14
PLACE_SCHEMA = "key long, id long, vector binary"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; columns are padded to a power of two."""
    width = 1 << max(1, int(np.ceil(np.log2(x.shape[1]))))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for s in signs:
        x, half = x * s, 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
    return x


def axes(x: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated row, nearest first; all of them for None."""
    turned = rotate(x, table)
    both = np.concatenate([-turned, turned], 1)
    if probes is None:
        return np.tile(np.arange(both.shape[1]), (len(x), 1))
    if probes == 1:
        return both.argmin(1)[:, None]
    near = np.argpartition(both, min(probes, both.shape[1]) - 1, axis=1)[:, :probes]
    return near


def _places(tables: int, probes: int | None, bands: list[int] | None):
    """Rows (bucket key, id, vector): one per table, probe and band."""

    def run(batches):
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            for size in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                x = np.array([vectors[i] for i in at], np.float64)
                top = np.abs(x).max(1, keepdims=True)
                length = np.linalg.norm(x / top, axis=1, keepdims=True)
                own = np.round(2 * (np.log2(length) + np.log2(top))).astype(np.int64)[:, 0]
                unit, raw = x / top / length, [r.tobytes() for r in x]
                for table in range(tables):
                    codes = axes(unit, table, probes)
                    for band in [own] if bands is None else bands:
                        keys = (((size << 14) + band + 8192 << 6) + table << 22) + codes.T
                        for row in np.broadcast_to(keys, codes.T.shape):
                            yield pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(ids[at], pa.int64()), pa.array(raw, pa.binary())], ["key", "id", "vector"])

    return run


def _best(k: int):
    """The ``k`` best vectors of a cell for each of its queries; equal scores go to the smaller id."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            asked, ids = left["id"].to_numpy(), right["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            x = np.frombuffer(b"".join(right["vector"].to_pylist()), np.float64).reshape(len(ids), -1)[order]
            q = np.frombuffer(b"".join(left["vector"].to_pylist()), np.float64).reshape(len(asked), -1)
            for a in range(0, len(q), 256):
                rough = q[a: a + 256] @ x.T
                rough[asked[a: a + 256, None] == ids] = -np.inf
                cut = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
                slack = 1e-12 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
                for i, row in enumerate(rough):
                    near = np.flatnonzero((row > -np.inf) & (row >= cut[i] - slack[i]))
                    exact = (x[near] * q[a + i]).sum(1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    out.append((np.full(len(best), asked[a + i]), ids[near[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None, bands: list[int]) -> DataFrame:
    """The ``k`` best of each query over the buckets it probes."""
    held = vectors.mapInArrow(_places(tables, 1, None), PLACE_SCHEMA)
    asked = queries.mapInArrow(_places(tables, probes, bands), PLACE_SCHEMA)

    def cells(df, name):
        return df.groupBy("key").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))

    grid = cells(held, "across").join(cells(asked, "down"), "key")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    right = held.join(grid, "key").withColumn("c", own("across")).withColumn("r", every("down")).select("key", "r", "c", "id", "vector")
    left = asked.join(grid, "key").withColumn("r", own("down")).withColumn("c", every("across")).select("key", "r", "c", "id", "vector")
    found = left.groupBy("key", "r", "c").cogroup(right.groupBy("key", "r", "c")).applyInArrow(_best(k), FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 10, probes: int = 9) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k`` nearest rows of ``vectors``.

    Both have (vec_id, embedding). Score is the inner product in double precision;
    equal scores rank by vec_id. A vector never finds its own id, and only finds
    vectors of as many components. Rows without an id, and vectors that are null,
    empty, zero or hold a null or non-finite component, take no part. Other columns
    are ignored.
    """
    spark = vectors.sparkSession

    def usable(df):
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
        return df.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("bigint"), v.alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    top = F.array_max(F.transform("embedding", F.abs))
    norm = F.log2(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, c: s + c / top * (c / top)))) + F.log2(top)
    near = F.round(2 * norm).cast("int")
    bands = sorted(b for (b,) in vectors.select(near).distinct().collect())
    path = new_work_path(spark, "neighbours")
    _search(queries, vectors, k, tables, probes, bands).write.parquet(f"{path}/probed")
    probed = spark.read.schema("query_id long, vec_id long, score double, rank int").parquet(f"{path}/probed")
    full = probed.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if not short.isEmpty():
        _search(short, vectors, k, 1, None, bands).write.parquet(f"{path}/searched")
        searched = spark.read.schema("query_id long, vec_id long, score double, rank int").parquet(f"{path}/searched")
        probed = probed.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(searched)
    return probed.select("query_id", "rank", "vec_id", "score")
