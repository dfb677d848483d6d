"""Removal of long passages that already occur in an earlier document.

Seed and extend: every window of ``length`` consecutive words has one anchor,
its smallest hashed k-gram (winnowing), so equal windows always share their
anchor. Documents first meet on anchors; anchors of a single document end
there. Each shared anchor is then extended both ways to the windows around it,
which meet again on all their words. Runs of matched windows merge into maximal
repeats. Groups of copies never form pairs: a shared key is compared with the
smallest doc_id that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens.llm import blocks as B

NO_ID = np.iinfo(np.int64).max
HOLDERS = np.dtype([("first", "<i8"), ("several", "u1")])
RESULT_SCHEMA = "doc_id bigint, n_words bigint, repeats array<struct<start:int,end:int>>, kept_text string"


def gram_hashes(hashed: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive word hashes."""
    out = hashed[: len(hashed) - n + 1].copy()
    for i in range(1, n):
        out = B.mix(out, hashed[i: len(hashed) - n + 1 + i])
    return out


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest k-gram hash in every run of ``width`` consecutive ones."""
    out = grams[: len(grams) - width + 1].copy()
    for i in range(1, width):
        np.minimum(out, grams[i: len(grams) - width + 1 + i], out=out)
    return out


class Windows:
    """Start, document, anchor and hash of every window that lies within one document of a block."""

    def __init__(self, block: B.Block, length: int):
        hashed = block.hashes()[block.words] if len(block.words) else np.zeros(0, np.uint64)
        k = (length + 1) // 2
        if len(hashed) < length:
            self.start, self.doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
            self.anchor = self.hash = np.zeros(0, np.uint64)
            return
        owner = np.repeat(np.arange(len(block.lengths)), block.lengths)
        self.start = np.flatnonzero(owner[: len(owner) - length + 1] == owner[length - 1:])
        ids = np.array([NO_ID if d is None else d for d in block.doc_ids], np.int64)
        self.doc = ids[owner[self.start]]
        self.anchor = window_anchors(gram_hashes(hashed, k), length - k + 1)[self.start]
        self.hash = gram_hashes(hashed, length)[self.start]


def smallest_by_key(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, each one's smallest and largest doc_id, and the place of every input key."""
    distinct, where = np.unique(keys, return_inverse=True)
    low = np.full(len(distinct), NO_ID)
    high = np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(low, where, docs)
    np.maximum.at(high, where, docs)
    return distinct, low, high, where


def holders(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """What a block tells of a key: the smallest doc_id that has it, and whether others have it too."""
    out = np.empty(len(low), HOLDERS)
    out["first"], out["several"] = low, low < high
    return out


def _merge(keys, vals, origin, roles):
    held = np.frombuffer(vals, HOLDERS)
    distinct, low, high, where = smallest_by_key(keys, held["first"])
    shared = (low < high) | (np.bincount(where, held["several"], len(distinct)) > 0)
    return np.stack([low[where] < held["first"], shared[where]], 1).astype(np.uint8), 0


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its maximal repeats and the text left without them.

    A word goes if a window of ``length`` words around it also starts in a
    document with a smaller doc_id; windows are judged on the input. ``start`` and
    ``end`` count words. Kept words are joined by one space. Null, empty and short
    texts keep all their words. A null doc_id counts as the largest. Rows that
    repeat a doc_id do not remove each other's words. Other columns are ignored.
    """
    blocks = B.encode(docs.select("doc_id", "text", F.lit(0).alias("role")))
    parts = B.part_count(blocks, 0.5)

    def seeds(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = B.Block(row)
                w = Windows(block, length)
                keys, low, high, _ = smallest_by_key(w.anchor, w.doc)
                if (sent := B.requests(block, keys, holders(low, high), parts)) is not None:
                    yield sent

    shared = B.merged(blocks.mapInArrow(seeds, B.REQUEST_SCHEMA), parts, _merge)

    def seeded(block: B.Block, answers: pa.Table):
        """The windows whose anchor more than one document has."""
        w = Windows(block, length)
        _, where = np.unique(w.anchor, return_inverse=True)
        flags = B.joined_answer(answers, np.uint8).reshape(-1, 2)
        keep = flags[where, 1] > 0 if len(where) else np.zeros(0, bool)
        return w.start[keep], w.doc[keep], w.hash[keep]

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        sent = []
        for row in left.to_pylist():
            block = B.Block(row)
            start, doc, hashed = seeded(block, right)
            keys, low, high, where = smallest_by_key(hashed, doc)
            if (rows := B.requests(block, keys, holders(low, high), parts)) is not None:
                sent.append(rows)
        return pa.Table.from_batches(sent) if sent else pa.table({"block": pa.array([], pa.string()), "role": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "keys": pa.array([], pa.binary()), "vals": pa.array([], pa.binary())})

    extended = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(extend, B.REQUEST_SCHEMA)
    matched = B.merged(extended, parts, _merge)
    both = shared.withColumn("step", F.lit(0)).unionByName(matched.withColumn("step", F.lit(1)))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"doc_id": [], "n_words": [], "repeats": [], "kept_text": []}
        step = np.asarray(right["step"].to_pylist())
        for row in left.to_pylist():
            block = B.Block(row)
            start, doc, hashed = seeded(block, right.filter(pa.array(step == 0)))
            _, low, _, where = smallest_by_key(hashed, doc)
            earlier = B.joined_answer(right.filter(pa.array(step == 1)), np.uint8).reshape(-1, 2)
            hit = start[(low[where] < doc) | (earlier[where, 0] > 0)] if len(where) else start
            change = np.zeros(len(block.words) + 1, np.int64)
            np.add.at(change, hit, 1)
            np.add.at(change, hit + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            for doc_id, a, b in zip(block.doc_ids, block.starts, block.starts[1:]):
                inside = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
                out["doc_id"].append(doc_id)
                out["n_words"].append(int(b - a))
                out["repeats"].append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
                out["kept_text"].append(b" ".join([block.vocabulary[i] for i in block.words[a:b][~inside]]).decode())
        return pa.table({
            "doc_id": pa.array(out["doc_id"], pa.int64()), "n_words": pa.array(out["n_words"], pa.int64()),
            "repeats": pa.array(out["repeats"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), "kept_text": pa.array(out["kept_text"], pa.string()),
        })

    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(cut, RESULT_SCHEMA)
