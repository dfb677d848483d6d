"""Benchmark passages inside training documents, found by winnowing.

Benchmark items and documents are cut into windows of ``length`` words; an item
of fewer words is one shorter window. The fingerprint of a window is its
smallest k-gram hash, so a shared span of a full window always shares a
fingerprint. Documents and items are joined on fingerprints, and each hit is
extended to the whole window before it counts.

Before the join, a bit table of the benchmark's fingerprints drops document
windows that cannot match. Its size is fixed, so it can be sent to every task
however large the benchmark is; a full table only lets more rows into the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens.llm.repeats import gram_hashes, window_anchors
from powerlens.session import new_work_path

BITS = 1 << 22
#: Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
ITEM_SCHEMA = "item_id string, size int, anchor long, window long"
DOC_SCHEMA = "row long, n_words long, found array<struct<start:int,size:int,anchor:bigint,window:bigint>>"


def word_hashes(text: str | None) -> np.ndarray:
    found = (text or "").encode().translate(FOLD).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def windows(hashed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``size`` words, and the k-gram hashes they were chosen from."""
    k = (size + 1) // 2
    return window_anchors(gram_hashes(hashed, k), size - k + 1)


def benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of the items: (size, anchor, window, items), items being the ids that hold the window."""

    def run(batches):
        for batch in batches:
            out = []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashed = word_hashes(text)
                if size := min(len(hashed), length):
                    anchors, whole = windows(hashed, size), gram_hashes(hashed, size)
                    out += [(item_id, size, a, w) for a, w in zip(anchors.view(np.int64).tolist(), whole.view(np.int64).tolist())]
            yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "size", "anchor", "window"), r)) for r in out], pa.schema([("item_id", pa.string()), ("size", pa.int32()), ("anchor", pa.int64()), ("window", pa.int64())]))

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(run, ITEM_SCHEMA)
    return rows.groupBy("size", "anchor", "window").agg(F.collect_set("item_id").alias("items"))


def find_benchmark_text(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` (doc_id, text, ...) with n_words, n_hit (words inside any benchmark window) and items.

    ``items`` (item_id, text) is the benchmark; ``items`` in the result lists the
    ids, as sorted strings, of those with a window in the document. Every input row
    is kept once, with its doc_id only. Null and empty texts have no words and no
    hits; items without words never match; an item without an id still marks words.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "benchmark-windows")
    benchmark_windows(items, length).write.parquet(path)
    wanted = spark.read.parquet(path)
    sizes = sorted(r[0] for r in wanted.select("size").distinct().collect())
    table = np.zeros(BITS, bool)
    places = wanted.select(F.pmod("anchor", F.lit(BITS)).cast("int").alias("bit")).distinct().toArrow()
    table[places["bit"].to_numpy()] = True
    bits = spark.sparkContext.broadcast(np.packbits(table))

    def scan(batches):
        seen = np.unpackbits(bits.value).view(bool)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                hashed = word_hashes(text)
                hits = []
                for size in sizes:
                    if len(hashed) < size:
                        continue
                    anchors = windows(hashed, size)
                    at = np.flatnonzero(seen[(anchors & np.uint64(BITS - 1)).astype(np.int64)])
                    if len(at):
                        whole = gram_hashes(hashed, size)[at]
                        hits += [{"start": s, "size": size, "anchor": a, "window": w} for s, a, w in zip(at.tolist(), anchors[at].view(np.int64).tolist(), whole.view(np.int64).tolist())]
                counts.append(len(hashed))
                found.append(hits)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("anchor", pa.int64()), ("window", pa.int64())]))
            yield pa.RecordBatch.from_pydict({"row": batch.column(0), "n_words": pa.array(counts, pa.int64()), "found": pa.array(found, kind)})

    scanned = new_work_path(spark, "document-windows")
    numbered = docs.select(F.col("doc_id").cast("bigint").alias("row"), F.col("text").cast("string"))
    numbered.mapInArrow(scan, DOC_SCHEMA).withColumn("key", F.monotonically_increasing_id()).write.parquet(scanned)
    rows = spark.read.parquet(scanned)
    hits = (
        rows.select("key", F.explode("found").alias("f")).select("key", "f.*")
        .join(wanted, ["size", "anchor", "window"])
        .groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["size"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        ),
        lambda acc: acc["n"].cast("bigint"),
    )
    marked = hits.select("key", covered.alias("n_hit"), F.sort_array("items").alias("items"))
    return rows.drop("found").join(marked, "key", "left").select(
        F.col("row").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(n_hit, n_words):
    """True where at least a twentieth of the words lies inside benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
