"""Interleaving of sources to target weights with Pfair scheduling.

Each source is cut into blocks, one block a slot. The target is the even flow in
which all sources that still have rows advance in proportion to their weights, and
share the weight of those used up. A block may not start before the flow reaches
it, and of the blocks that may start the one that the flow finishes first goes
first. Every source is then less than one block away from its target after every
slot, however long the mix is.

Sources with the same weight and number of blocks take turns, so the schedule
keeps one entry for all of them. It is worked out in one task, one step a block, and
written down; rows find their slot by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powerlens.session import new_work_path

ROWS_PER_SLICE = 50_000
SLOTS_PER_BATCH = 1 << 16
#: Blocks that the flow reaches within this share of the time wait a slot, so that rounding starts none too early.
ROUNDING = 1e-12


def schedule(groups: list[tuple[int, float, int]]) -> Iterator[tuple[int, int]]:
    """For each slot the group that fills it and the turn within the group.

    A group (blocks, weight, members) stands for ``members`` equal sources; turn
    ``k * members + i`` is block k of member i.
    """
    ends = sorted((blocks / weight, blocks * members, weight * members) for blocks, weight, members in groups)
    flowing = list(accumulate(e[2] for e in reversed(ends)))[::-1]
    waiting = [(0.0, g, 0) for g in range(len(groups))]
    ready: list[list] = []
    ended = gone = 0
    for slot in range(sum(e[1] for e in ends)):
        while ended < len(ends) - 1 and gone + ends[ended][0] * flowing[ended] <= slot + 1:
            gone += ends[ended][1]
            ended += 1
        reached = (slot + 1 - gone) / flowing[ended] * (1 - ROUNDING)
        while waiting and (waiting[0][0] < reached or not ready):
            _, g, k = heapq.heappop(waiting)
            blocks, weight, members = groups[g]
            heapq.heappush(ready, [(k + 1) / weight, g, k, 0])
            if k + 1 < blocks:
                heapq.heappush(waiting, ((k + 1) / weight, g, k + 1))
        first = ready[0]
        _, g, k, member = first
        yield g, k * groups[g][2] + member
        first[3] += 1
        if first[3] == groups[g][2]:
            heapq.heappop(ready)


def _slots(batches):
    groups = sorted(g for batch in batches for g in zip(*(c.to_pylist() for c in batch.columns)))
    filled, first = schedule(groups), 0
    while part := list(islice(filled, SLOTS_PER_BATCH)):
        columns = [[groups[g][0] for g, _ in part], [groups[g][1] for g, _ in part], [turn for _, turn in part], range(first, first + len(part))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64(), pa.int64()))], ["blocks", "weight", "turn", "slot"])
        first += len(part)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(rows: DataFrame, group: list[str], mixed: Column, last: str, slices: int, details: DataFrame | None = None) -> DataFrame:
    """``rows`` with _number, from 0 within each group in the order of ``mixed`` and ``last``, and the group's ``details``.

    Groups are sorted in slices, so a large one is shared between tasks.
    """
    cut = rows.withColumn("_slice", F.pmod(mixed, F.lit(slices)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*group, "_slice").count().select(*group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    if details is not None:
        starts = starts.join(details, group)
    within = Window.partitionBy(*group, "_slice").orderBy(mixed, last)
    placed = cut.withColumn("_place", F.row_number().over(within)).join(starts, [*group, "_slice"])
    return placed.withColumn("_number", F.col("_start") + F.col("_place") - 1).drop("_slice", "_start", "_place")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16) -> DataFrame:
    """``docs`` (doc_id, source, ...) with stream, slot and position, the place of each row in the mix.

    Reading by ``position`` gives the sources in their target ``weights`` (default:
    the square root of their sizes, which lifts small sources), one block of
    ``block_rows`` rows a slot. Within a source, rows are shuffled by a hash of doc_id.
    Every source with a weight is a stream of its own. Sources that ``weights`` leaves
    out share one stream, the empty name, which also holds rows without a source; its
    default weight is the smallest given one. Each row is returned once. Columns named
    stream, slot or position are replaced.
    """
    docs = docs.drop("stream", "slot", "position")
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    if weights is None:
        placed, weight = docs.withColumn("stream", source), F.sqrt(F.count("*"))
    else:
        given = {s: float(w) for s, w in weights.items() if w > 0}
        named = docs.sparkSession.createDataFrame(list(given.items()), "_named string, _given double")
        placed = docs.join(F.broadcast(named), source == F.col("_named"), "left").withColumn("stream", F.coalesce("_named", F.lit("")))
        weight = F.coalesce(F.max("_given"), F.lit(min(given.values(), default=1.0)))
    sizes = placed.groupBy("stream").agg(F.count("*").alias("rows"), weight.alias("weight"))
    streams = _stored(sizes.withColumn("blocks", F.ceil(F.col("rows") / block_rows)), "streams")
    rows, count = streams.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).first()
    groups = streams.groupBy("blocks", "weight").agg(F.count("*").alias("members"))
    slots = _stored(groups.repartition(1).mapInArrow(_slots, "blocks long, weight double, turn long, slot long"), "slots")
    members = _numbered(streams, ["blocks", "weight"], F.xxhash64("stream"), "stream", 1 + count // ROWS_PER_SLICE, groups)
    turns = members.select("stream", F.col("blocks").alias("_blocks"), F.col("weight").alias("_weight"), F.col("members").alias("_members"), F.col("_number").alias("_member"))
    numbered = _numbered(placed, ["stream"], F.xxhash64("doc_id"), "doc_id", max(1, rows // ROWS_PER_SLICE), turns)
    filled = slots.select(F.col("blocks").alias("_blocks"), F.col("weight").alias("_weight"), F.col("turn").alias("_turn"), F.col("slot").alias("_slot"))
    turn = F.floor(F.col("_number") / block_rows) * F.col("_members") + F.col("_member")
    position = F.col("_slot") * block_rows + F.pmod("_number", F.lit(block_rows))
    mixed = numbered.withColumn("_turn", turn).join(filled, ["_blocks", "_weight", "_turn"])
    return mixed.select(*docs.columns, "stream", F.col("_slot").alias("slot"), position.alias("position"))
