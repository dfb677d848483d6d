"""Secrets in texts against Python's pattern matching. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from powerlens.llm import secrets

RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PARTS = [
    "password", "Token", "API_KEY", "apikey", "secret", "'", '"', " ", ":", "=", "  ", "abc", "hunter2hunter2", "AKIA", "AKIAABCDEFGHIJKL", "0123456789ABCDEF",
    "deadbeef" * 4, "ff", "é", "\U0001f600", "\n", "ſecret", "x.y/z+", "passwd=short", "token=secret:longenough1",
]
WORDS = "reader writer account customer buffer market window partition number stream total value index column report price".split()


def by_rules(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (rule, keep)) in enumerate(RULES.items()) for m in re.finditer(rule, text or "", re.ASCII) if keep(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def samples(spark):
    rnd = random.Random(2)
    docs = [(i, " ".join(rnd.choice(WORDS) for _ in range(30))) for i in range(200)] + [(None, "word"), (900, None)]
    return secrets.labelled_strings(spark.createDataFrame(docs, "doc_id long, text string"))


def test_spans_of_rules(spark):
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(PARTS) for _ in range(rnd.randrange(25))) for _ in range(400)]
    texts += [None, "", "AKIAAKIA12345678", "token = " + "z" * 100_000, "x " * 50_000 + "secret='abcdefgh'", texts[0]]
    docs = spark.createDataFrame([(i, t, i, "old") for i, t in enumerate(texts)], "doc_id int, text string, hex int, spans string")
    got = secrets.find_secrets(docs, secrets.StringModel([-1.0] * secrets.CODES**2)).collect()
    assert [r["hex"] for r in got] == list(range(len(texts)))
    for r in got:
        assert [tuple(s) for s in r["spans"]] == by_rules(texts[r["doc_id"]])


def test_random_strings_are_told_from_identifiers(spark):
    model = secrets.learn_strings(samples(spark))
    rnd = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["".join(rnd.choice(letters) for _ in range(24)) for _ in range(200)] + [hashlib.md5(bytes([i])).hexdigest()[:24] for i in range(100)]
    keys = [k for k in keys if re.search("[0-9]", k) and re.search("[A-Za-z]", k)]
    names = [rnd.choice(["{}_{}_{}", "{}{}Of{}", "{}-{}-{}"]).format(rnd.choice(WORDS), rnd.choice(WORDS).title(), rnd.randrange(100)) + rnd.choice(WORDS) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"see <{t}> here") for i, t in enumerate(keys + names)], "doc_id int, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs, model).collect()}
    found = [got[i] == [("random", 5, 5 + len(k))] for i, k in enumerate(keys)]
    wrong = [bool(got[len(keys) + i]) for i in range(len(names))]
    assert sum(found) >= 0.97 * len(keys) and sum(wrong) <= 0.03 * len(names)


def test_score_is_the_sum_of_learned_ratios(spark):
    rows = [("ab1", True), ("a1", True), ("abab", False), ("é", False), (None, True), ("zz", None)]
    model = secrets.learn_strings(spark.createDataFrame(rows, "text string, is_random boolean"))
    before = {True: {"": "aa", "a": "b1", "b": "1", "1": ""}, False: {"": "a", "a": "bb", "b": "a", "1": ""}}
    chance = lambda kind, a, b: (before[kind][a].count(b) + 0.5) / (len(before[kind][a]) + 64)
    want = 1.0
    for a, b in [("", "a"), ("a", "b"), ("b", "1"), ("1", "a")]:
        want *= chance(True, a, b) / chance(False, a, b)
    from math import exp
    got = spark.createDataFrame([("ab1a",)], "t string").select(model.score("t")).first()[0]
    assert abs(exp(got) / want - 1) < 1e-3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs, secrets.learn_strings(secrets.labelled_strings(docs))).count() == 0
