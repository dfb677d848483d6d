"""Word-encoded corpus blocks, and a packed shuffle of per-block statistics.

Corpus-wide statistics of n-grams are too many to send as one row each. Here
documents are encoded once into *blocks* of about a million words: a vocabulary
and one int32 per word. A block sends each distinct 64-bit key once, packed by
key range; the task of a range sees every block's keys, merges them, and sends
one packed answer back to each block. A very frequent key therefore costs one
entry per block, never one row per occurrence, and memory is bounded by the
block and range sizes rather than by the corpus.

Blocks are written to the shared work folder, so a lost executor only repeats
its own tasks and every pass sees the same blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens.session import new_work_path

BLOCK_WORDS = 1 << 20
KEYS_PER_RANGE = 1 << 21
BLOCK_SCHEMA = "block string, role int, n_words long, doc_ids array<bigint>, lengths array<int>, words binary, vocabulary binary"
REQUEST_SCHEMA = "block string, role int, part int, keys binary, vals binary"
ANSWER_SCHEMA = "block string, role int, part int, answer binary, fresh long"
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(31)


def _pack(role: int, docs: list, vocabulary: dict) -> pa.RecordBatch:
    ids, arrays = [d for d, _ in docs], [a for _, a in docs]
    words = np.concatenate(arrays)
    return pa.RecordBatch.from_pydict({
        "block": [uuid.uuid4().hex], "role": pa.array([role], pa.int32()), "n_words": [len(words)],
        "doc_ids": pa.array([ids], pa.list_(pa.int64())), "lengths": pa.array([[len(a) for a in arrays]], pa.list_(pa.int32())),
        "words": pa.array([words.tobytes()], pa.binary()), "vocabulary": pa.array([b" ".join(vocabulary)], pa.binary()),
    })


def encode(docs: DataFrame, fold_case: bool = False, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Write ``docs`` (doc_id, text, role) as blocks and return them read back.

    A word is a run of characters other than space and the controls tab to
    carriage return. ``role`` keeps kinds of documents in separate blocks. A null
    text has no words. ``fold_case`` lower-cases A-Z.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[list, dict, list]] = {}
        for batch in batches:
            for doc_id, text, role in zip(*(c.to_pylist() for c in batch.columns)):
                if role not in open_blocks:
                    vocabulary = {}
                    open_blocks[role] = ([], vocabulary, [0])
                listed, vocabulary, size = open_blocks[role]
                data = (text or "").encode()
                found = (data.lower() if fold_case else data).split()
                index = vocabulary.setdefault
                listed.append((doc_id, np.array([index(w, len(vocabulary)) for w in found], np.int32)))
                size[0] += len(found) + 1
                if size[0] >= block_words:
                    yield _pack(role, listed, vocabulary)
                    del open_blocks[role]
        for role, (listed, vocabulary, _) in open_blocks.items():
            yield _pack(role, listed, vocabulary)

    spark = docs.sparkSession
    path = new_work_path(spark, "corpus-blocks")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("role").cast("int")).mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


class Block:
    """One decoded block: word indexes, their 64-bit hashes and document borders."""

    def __init__(self, row: dict):
        self.id, self.role, self.doc_ids = row["block"], row["role"], row["doc_ids"]
        self.words = np.frombuffer(row["words"], np.int32)
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.vocabulary = row["vocabulary"].split(b" ") if row["vocabulary"] else []
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash two aligned arrays of 64-bit keys into one; the order matters."""
    x = (left ^ (left >> SHIFT)) * ODD + right
    x = (x ^ (x >> SHIFT)) * ODD
    return x ^ (x >> SHIFT)


def part_count(blocks: DataFrame, keys_per_word: float = 1.0, keys_per_range: int = KEYS_PER_RANGE) -> int:
    """Ranges (a power of two) so that each holds about ``keys_per_range`` keys."""
    total = (blocks.agg(F.sum("n_words")).first()[0] or 0) * keys_per_word
    return 1 << max(0, int(np.ceil(np.log2(max(1.0, total / keys_per_range)))))


def requests(block: Block, keys: np.ndarray, vals: np.ndarray, parts: int) -> pa.RecordBatch | None:
    """Rows that send sorted distinct ``keys`` with their values, one row per non-empty range."""
    top = (keys >> np.uint64(40)).astype(np.int64) * parts >> 24
    cuts = np.searchsorted(top, np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    if not len(used):
        return None
    return pa.RecordBatch.from_pydict({
        "block": [block.id] * len(used), "role": pa.array([block.role] * len(used), pa.int32()), "part": pa.array(used, pa.int32()),
        "keys": pa.array([keys[cuts[p]:cuts[p + 1]].tobytes() for p in used], pa.binary()),
        "vals": pa.array([vals[cuts[p]:cuts[p + 1]].tobytes() for p in used], pa.binary()),
    })


def merged(sent: DataFrame, parts: int, merge: Callable) -> DataFrame:
    """Merge each range over all blocks and write the packed answers.

    ``merge(keys, vals, origin, roles)`` gets the rows' concatenated keys and
    value bytes, each key's row number and the rows' roles. It returns one answer
    array per key and a count that is summed over the ranges.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        sizes = [len(k) for k in keys]
        origin = np.repeat(np.arange(len(keys)), sizes)
        answer, fresh = merge(np.concatenate(keys), b"".join(table["vals"].to_pylist()), origin, np.asarray(table["role"].to_pylist()))
        cuts = np.cumsum([0, *sizes])
        return pa.table({
            "block": table["block"], "role": table["role"], "part": table["part"],
            "answer": pa.array([answer[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "fresh": pa.array([fresh] + [0] * (len(keys) - 1), pa.int64()),
        })

    spark = sent.sparkSession
    path = new_work_path(spark, "corpus-answers")
    sent.groupBy("part").applyInArrow(run, ANSWER_SCHEMA).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(ANSWER_SCHEMA).parquet(path)


def joined_answer(answers: pa.Table, dtype) -> np.ndarray:
    """One block's answers in the order of the keys it sent."""
    rows = sorted(zip(answers["part"].to_pylist(), answers["answer"].to_pylist()))
    return np.frombuffer(b"".join(a for _, a in rows), dtype)
