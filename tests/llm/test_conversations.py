"""Conversation repair against an exhaustive search; all turns are made up for the test."""

from __future__ import annotations

import random
from functools import cache

import pytest

from powerlens.llm import conversations
from powerlens.llm.conversations import ASSISTANT, BLANK, DUPLICATE, NOTHING, SYSTEM, TRUNCATED, USER


def plain_edits(turns):
    """The cheapest, then least edits, by trying all of them turn by turn; ``done`` is the pattern so far."""

    @cache
    def rest(at, ends_with, inserted):
        found = []
        if at == len(turns) and ends_with in ("", "a"):
            found.append((0, ""))
        following = "a" if ends_with == "u" else "u"
        if inserted < 2:
            cost, audit = rest(at, following, inserted + 1)
            found.append((cost + 3, "I" + audit))
        if at < len(turns):
            initial, fault = turns[at]
            steps = [("D", 4, ends_with)]
            if fault not in (BLANK, DUPLICATE):
                unfinished = 3 * (fault == TRUNCATED)
                steps.append(("R", 3 + unfinished, following))
                if initial == following or initial == "s" and ends_with == "":
                    steps.append(("K", unfinished, initial))
            for letter, price, after in steps:
                cost, audit = rest(at + 1, after, 0)
                found.append((cost + price, letter + audit))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def some_turns(rnd, size):
    return [(rnd.choice("ssuuuaaax "), rnd.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(size)]


def test_search_finds_least_of_cheapest_edits():
    rnd = random.Random(1)
    for size in [*range(9)] * 60:
        turns = some_turns(rnd, size)
        assert conversations.cheapest_edits(turns) == plain_edits(tuple(turns))


def test_unreachable_end_has_no_edits():
    assert conversations.cheapest_edits([("u", None)], USER, (SYSTEM,)) is None
    assert conversations.cheapest_edits([], NOTHING, (ASSISTANT,)) == (6, "II")


def plain_repair(rows):
    """One conversation, read in order as the operator sorts it."""
    seen, turns = set(), []
    for _, role, text in rows:
        fault = BLANK if not text.strip(" \t\n\r\v\f") else DUPLICATE if (role, text) in seen else None if text.rstrip(" \t\n\r\v\f")[-1] in ".!?" else TRUNCATED
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = plain_edits(tuple(turns))
    out, at = [], 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else rows[at][1:]
        at += letter != "I"
        if letter != "D":
            out.append((role if letter == "K" else "assistant" if out and out[-1][0][0] == "u" else "user", text))
    times = {t for t, _, _ in rows if t is not None}
    faults = [f for _, f in turns]
    return (
        max(times) - min(times) + 1 - len(times) if times else 0, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
        sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit, out,
    )


@pytest.mark.parametrize("piece", [3, 200])
def test_repair_of_short_and_long_conversations(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rnd = random.Random(piece)
    texts = ["One.", "Two!", "Three?", "no end", "", " \n", "Ünïcode.  ", "a:b\nc."]
    talks = {}
    for c in [None, *range(60)]:
        size = 150 if c == 7 else rnd.randrange(1, 9)
        talks[c] = [(t + t // 3, rnd.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rnd.choice(texts) + (f"{t}." if rnd.random() < 0.7 else "")) for t in range(size)]
    talks[3] = [(None, "user", "One."), *((t, r, x) for t, r, x in talks[3])]
    rows = [(c, t, r, x, 1.5) for c, talk in talks.items() for t, r, x in talk]
    rnd.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost double")
    got = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.keys() == talks.keys()
    for c, talk in talks.items():
        r = got[c]
        ordered = sorted(talk, key=lambda t: (t[0] is not None, t[0]))
        assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"], [tuple(t) for t in r["repaired"]]) == plain_repair(ordered)


def test_copies_nulls_and_no_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 1, None, "Good."), (1, 2, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    r = conversations.repair_conversations(table).first()
    assert (r["duplicate"], r["blank"], r["audit"], r["cost"]) == (1, 1, "DKRD" if r["audit"][0] == "D" else "KDRD", 11)
    assert [tuple(t) for t in r["repaired"]] == [("user", "Hello."), ("assistant", "Good.")]
    assert conversations.repair_conversations(table.limit(0)).count() == 0
