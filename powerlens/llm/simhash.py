"""Near-duplicate documents by SimHash, with a covering family of bit masks.

Each bit position gets a random non-zero code of ``radius`` + 1 bits, and each
non-zero vector of that length gives one table: its mask keeps the positions
whose code has an odd product with it. Any ``radius`` differing positions leave
at least one vector orthogonal to all their codes, so every pair within the
radius agrees on the kept bits of some table. Nothing is missed.

Equal fingerprints are merged first. A bucket then links its fingerprints by a
spanning forest, never by all pairs, and connected groups are found by
contracting stars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens.session import new_work_path

NO_ID = np.iinfo(np.int64).max


def fingerprint(text: str | None, shingle: int) -> int:
    """The majority bits of the hashes of all ``shingle``-word runs; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[min(shingle, len(found)) - 1:].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 1 << 16):
        part = hashed[at: at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """2^(radius + 1) - 1 masks over 64 bits of which one is 0 on any ``radius`` given positions."""
    codes = np.resize(np.random.default_rng(seed).permutation(np.arange(1, 2 << radius)), 64)
    np.random.default_rng(seed + 1).shuffle(codes)
    return [sum(1 << i for i, c in enumerate(codes.tolist()) if bin(c & v).count("1") % 2) for v in range(1, 2 << radius)]


def forest(prints: np.ndarray, docs: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect every two fingerprints of a bucket reachable by steps within the radius.

    Only fingerprints not reached yet are compared, so a dense group costs one
    pass over it.
    """
    order = np.argsort(docs, kind="stable")
    rest, edges = order, []
    while len(rest):
        root, rest, frontier = int(docs[rest[0]]), rest[1:], [rest[0]]
        while frontier and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[frontier.pop()]) <= radius
            reached = rest[near]
            edges += [(root, int(d)) for d in docs[reached]]
            frontier += reached.tolist()
            rest = rest[~near]
    return edges


def _link(radius: int):
    def pairs(key, prints, docs):
        edges = []
        cuts = np.flatnonzero(np.diff(key)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(key)]):
            if b - a == 2:
                if int(prints[a] ^ prints[a + 1]).bit_count() <= radius:
                    edges.append((int(min(docs[a:b])), int(max(docs[a:b]))))
            elif b - a > 2:
                edges += forest(prints[a:b], docs[a:b], radius)
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    def several(key, prints, docs):
        """Leaves out buckets of one fingerprint."""
        same = key[1:] == key[:-1]
        keep = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        return key[keep], prints[keep], docs[keep]

    def run(batches):
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()]
            if now[0][-1] == now[0][0] and (not held or held[-1][0][-1] == now[0][0]):
                held.append(now)
                continue
            key, prints, docs = (np.concatenate(x) for x in zip(*held, now))
            cut = int(np.flatnonzero(key != key[-1])[-1]) + 1
            held = [[key[cut:], prints[cut:], docs[cut:]]]
            if cut:
                yield pairs(*several(key[:cut], prints[:cut], docs[:cut]))
        if held:
            yield pairs(*several(*(np.concatenate(x) for x in zip(*held))))

    return run


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it is connected to.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Every round is
    written to the shared work folder, so the plan stays short.
    """
    spark = edges.sparkSession

    def stored(df):
        path = new_work_path(spark, "links")
        df.write.parquet(path)
        return spark.read.schema("a long, b long").parquet(path)

    def state(df):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    seen = state(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a != b").distinct()
        down = large.select(F.col("b").alias("n"), F.col("a").alias("s"))
        lowest = down.groupBy("n").agg(F.min("s").alias("m"))
        small = down.join(lowest, "n").select(F.col("m").alias("a"), F.col("s").alias("b")).where("a != b")
        now = stored(small.unionByName(lowest.select(F.col("m").alias("a"), F.col("n").alias("b"))).distinct())
        if seen == (seen := state(now)):
            break
    return now.select(F.col("b").alias("node"), F.col("a").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id reachable over links. Null and empty texts
    have fingerprint 0, which links like any other. A null doc_id counts as the
    largest; a group of such rows alone has a null component_id. Other columns are
    ignored.
    """
    spark = docs.sparkSession

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    path = new_work_path(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, print long").write.parquet(path)
    prints = spark.read.schema("doc_id long, print long").parquet(path)
    classes = prints.groupBy("print").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("doc"))
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    buckets = classes.select(F.explode(keys).alias("key"), "print", "doc").repartition("key").sortWithinPartitions("key")
    roots = connected(buckets.mapInArrow(_link(radius), "a long, b long"))
    groups = classes.join(roots, classes["doc"] == roots["node"], "left").select("print", F.coalesce("root", "doc").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") != NO_ID, F.col("component_id")).alias("component_id"),
    )
