"""Repair of the turn structure of conversations with the fewest edits.

A repaired conversation has at most one system turn, first, and then user and assistant
turns in pairs. Each turn can be kept, given another role or deleted, and empty turns
can be inserted. The edits of a conversation are a path through a lattice: one axis is
the number of turns read, the other what the repaired conversation ends with. A
bidirectional Dijkstra search finds the cheapest path: two heaps work from both ends
until they meet, all crossings of equal cost are finished, and the least string of
edits wins.

Turns are sorted over all tasks and cut into pieces of a bounded number of turns, so the
search through a very long conversation spreads over many tasks. Such a piece is searched
for every way in which it can be entered and left, and the ways of all pieces are then
joined. Only its result, one row with all repaired turns, has to fit in a task.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from powerlens.session import new_work_path

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: What a repaired conversation can end with: nothing yet, the system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
#: The state after a turn of a role's initial, for each state in which such a turn may follow.
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
PIECE = 200
SPACE = "\x20\x09-\x0d"
SAID = [("role", pa.string()), ("text", pa.string())]
RESULT = [
    *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct(SAID))),
]
#: A piece that is not a whole conversation has its turns and the ways through them instead of a result.
SEARCHED = [
    ("piece", pa.int64()), ("turns", pa.list_(pa.struct([("turn", pa.int64()), *SAID, ("fault", pa.string())]))),
    ("ways", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))), *RESULT,
]
#: Pieces are numbered by task above this many bits and by place in the task below.
PARTITION_BITS = 32


def edits_from(state: int, turn: tuple[str, str | None]):
    """The edits that read a turn (role initial, fault): letter, cost and the state after it."""
    initial, fault = turn
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, initial) in NEXT:
            yield KEEP, more, NEXT[state, initial]
        yield REROLE, REROLE_COST + more, ASSISTANT if state == USER else USER
    yield DELETE, DELETE_COST, state


def cheapest_edits(turns: list[tuple[str, str | None]], start: int = NOTHING, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """(cost, edits) of the cheapest, then ASCII-least way through ``turns`` from ``start`` to one of ``ends``."""
    size = len(turns)

    def onward(node):
        at, state = node
        if at < size:
            for letter, cost, after in edits_from(state, turns[at]):
                yield letter, cost, (at + 1, after)
        yield INSERT, INSERT_COST, (at, ASSISTANT if state == USER else USER)

    def back(node):
        at, state = node
        if at:
            for before in range(4):
                for letter, cost, after in edits_from(before, turns[at - 1]):
                    if after == state:
                        yield letter, cost, (at - 1, before)
        for before in range(4):
            if state == (ASSISTANT if before == USER else USER):
                yield INSERT, INSERT_COST, (at, before)

    # Only keeping a turn is free, so among equal costs the turns read put every node after those it depends on.
    forward, reverse = [(0, 0, "", (0, start))], []
    for end in ends:
        heappush(reverse, (0, 0, "", (size, end)))
    settled: tuple[dict, dict] = ({}, {})
    best: tuple[int, str] | None = None
    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best[0]):
        side = int(reverse[0][0] < forward[0][0])
        heap, (mine, other) = (reverse, settled[::-1]) if side else (forward, settled)
        cost, steps, audit, node = heappop(heap)
        if node in mine:
            continue
        mine[node] = cost, audit
        crossings = [(0, "", node)] if node in other else []
        for letter, more, following in (back if side else onward)(node):
            if following not in mine:
                heappush(heap, (cost + more, abs(following[0] - (size if side else 0)), letter + audit if side else audit + letter, following))
            if following in other:
                crossings.append((more, letter, following))
        for more, letter, met in crossings:
            rest_cost, rest = other[met]
            whole = cost + more + rest_cost, rest + letter + audit if side else audit + letter + rest
            best = whole if best is None else min(best, whole)
    return best


def repaired(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns (role, text) after the edits ``audit``."""
    out, unread, state = [], iter(turns), NOTHING
    for letter in audit:
        role, text = next(unread) if letter != INSERT else ("", "")
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if state == USER else "user"
        state = NEXT[state, role[:1]]
        out.append({"role": role, "text": text})
    return out


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` as (conv_id, turn, role, text, digest, fault); a null role or text becomes one space.

    A turn is a duplicate if its role and text occur earlier in the conversation. The
    first places are counted before they are joined, so copies are merged where they lie.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.md5(F.to_json(F.struct("role", "text")).cast("binary")))
    place = F.struct(F.col("turn").isNotNull().alias("timed"), "turn")
    seen = rows.groupBy(F.col("conv_id").alias("c"), F.col("digest").alias("d")).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    joined = rows.join(seen, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")), "left")
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    fault = (
        F.when(blank, BLANK)
        .when(F.col("first").isNotNull() & (place > F.col("first")), DUPLICATE)
        .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), TRUNCATED)
    )
    return joined.select("conv_id", "turn", "role", "text", "digest", fault.alias("fault"))


def described(turns: list[dict], cost: int, audit: str) -> dict:
    """The faults, the edits and the repaired turns of one conversation."""
    times = [t["turn"] for t in turns if t["turn"] is not None]
    initials = [t["role"][:1] for t in turns]
    count = lambda fault: sum(t["fault"] == fault for t in turns)
    return {
        "gaps": max(times) - min(times) + 1 - len(set(times)) if times else 0,
        BLANK: count(BLANK), DUPLICATE: count(DUPLICATE), TRUNCATED: count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": repaired([(t["role"], t["text"]) for t in turns], audit),
    }


def _table(rows: list[dict], key: pa.DataType, columns: list) -> pa.Table:
    """Arrow rows of ``conv_id`` and the given columns."""
    return pa.Table.from_pylist(rows, pa.schema([("conv_id", key), *columns]))


def _search(batches):
    """Cut sorted turns into pieces and search them. Conversations seen from end to end are finished at once."""
    held: list[dict] = []
    number, conversation, last, opened = TaskContext.get().partitionId() << PARTITION_BITS, None, None, False

    def piece(closed: bool) -> dict:
        """The result of the held turns, or the ways through them; ``closed`` tells that the conversation ends here."""
        turns = [(t["role"][:1], t["fault"]) for t in held]
        if opened and closed:
            return {"conv_id": conversation, **described(held, *cheapest_edits(turns))}
        ways = ((b, e, cheapest_edits(turns, b, (e,))) for b in ((NOTHING,) if opened else range(4)) for e in (ENDS if closed else range(4)))
        return {"conv_id": conversation, "piece": number, "turns": held, "ways": [{"begin": b, "end": e, "cost": w[0], "audit": w[1]} for b, e, w in ways if w]}

    key = None
    for batch in batches:
        rows, key = [], batch.schema.field("conv_id").type
        for row in batch.to_pylist():
            ends = row["conv_id"] != conversation
            if held and (ends or len(held) >= PIECE):
                rows.append(piece(ends))
                held, number, opened = [], number + 1, ends
            same = row["conv_id"], row["turn"], row["digest"]
            if same == last and row["fault"] != BLANK:
                row["fault"] = DUPLICATE
            conversation, last = row["conv_id"], same
            held.append({k: row[k] for k in ("turn", "role", "text", "fault")})
        yield from _table(rows, key, SEARCHED).to_batches()
    if held:
        yield from _table([piece(False)], key, SEARCHED).to_batches()


def _join(pieces: pa.Table) -> pa.Table:
    """Join the ways through the pieces of one conversation and finish it."""
    rows = sorted(pieces.to_pylist(), key=lambda r: r["piece"])
    reached = {NOTHING: (0, "")}
    for row in rows:
        found: dict[int, tuple[int, str]] = {}
        for way in row["ways"]:
            if way["begin"] in reached:
                cost, audit = reached[way["begin"]]
                whole = cost + way["cost"], audit + way["audit"]
                found[way["end"]] = min(whole, found.get(way["end"], whole))
        reached = found
    best = min(reached[end] for end in ENDS if end in reached)
    turns = [t for row in rows for t in row["turns"]]
    return _table([{"conv_id": rows[0]["conv_id"], **described(turns, *best)}], pieces.schema.field("conv_id").type, RESULT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text), one row for each.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of role and text.
    ``blank``, ``duplicate`` and ``truncated`` count the first fault of each turn: no
    visible text, role and text seen earlier, or no full stop, question or exclamation mark
    at the end. ``gaps`` counts missing turn numbers and ``illegal`` neighbours that may not
    follow each other. ``audit`` has one letter for each edit, ``cost`` is their price with
    that of truncated turns that stay, and ``repaired`` holds the turns that result. A null
    role or text counts as one space, turns with a null conv_id as one conversation.
    """
    spark = turns.sparkSession
    schema = lambda columns: StructType([turns.schema["conv_id"], *from_arrow_schema(pa.schema(columns))])
    order = ["conv_id", "turn", "digest"]
    path = new_work_path(spark, "conversation-pieces")
    with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_search, schema(SEARCHED)).write.parquet(path)
    found = spark.read.schema(schema(SEARCHED)).parquet(path)
    names = schema(RESULT).names
    joined = found.where("piece is not null").select("conv_id", "piece", "turns", "ways").groupBy("conv_id").applyInArrow(_join, schema(RESULT))
    return found.where("piece is null").select(*names).unionByName(joined)
