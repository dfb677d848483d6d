"""Passwords, keys and tokens in texts, found by fixed rules and by how random a string looks.

Rules find values assigned to telling names, cloud access keys and long hexadecimal
numbers. Secrets without such a mark are told from ordinary identifiers by two Markov
models of characters, one of random strings and one of identifiers: a long string of
letters and digits counts as a secret if its log-likelihood ratio is high enough. Both
models are trained on labelled strings.

Everything is made of built-in functions over one text at a time, so texts are read
where they lie and nothing is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans found by rule, in the order that ties of place follow.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
LEAST_VALUE = 8
PATTERNS = {
    ASSIGN: r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: "AKIA[A-Z0-9]{12,}",
    HEX: "[0-9a-f]{32,}",
    # at least one letter and one digit: words and plain numbers are no keys
    RANDOM: r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}",
}
#: Characters are told apart up to this code; the strings compared hold no others.
CODES = 128
SPAN = "struct<kind:string,start:bigint,end:bigint>"
DOCUMENTS = 5000
#: A string counts as random if that is this many times likelier, as a natural logarithm.
LEAST_RATIO = 12.0


@dataclass
class StringModel:
    """Log-likelihood ratio, random against ordinary, of each character after another (0: at the start)."""

    ratios: list[float]

    def score(self, text: Column) -> Column:
        """The log-likelihood ratio of a string of letters, digits and ``+/_=-``."""
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("ratio"))

        def add(seen, letter):
            code = F.ascii(letter)
            return F.struct(code.alias("before"), (seen["ratio"] + F.get(table, seen["before"] * CODES + code)).alias("ratio"))

        return F.aggregate(F.split(text, ""), start, add, lambda seen: seen["ratio"])


def learn_strings(samples: DataFrame) -> StringModel:
    """Train on ``samples`` (text, is_random).

    Every character outside ASCII is left out, as are null texts and labels. Without samples
    of a kind its model takes all characters for equally likely.
    """
    letters = F.filter(F.split("text", ""), lambda c: (F.ascii(c) > 0) & (F.ascii(c) < CODES))
    codes = samples.where("text is not null and is_random is not null").select("is_random", F.transform(letters, lambda c: F.ascii(c)).alias("codes"))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0)), "codes").alias("before"), F.col("codes").alias("code"))
    rows = codes.select("is_random", F.explode(pairs).alias("p")).where("p.code is not null").groupBy("is_random", "p.before", "p.code").count().collect()
    counts, totals = {}, {}
    for r in rows:
        counts[r["is_random"], r["before"], r["code"]] = r["count"]
        totals[r["is_random"], r["before"]] = totals.get((r["is_random"], r["before"]), 0) + r["count"]
    chance = lambda kind, before, code: math.log((counts.get((kind, before, code), 0) + 0.5) / (totals.get((kind, before), 0) + 0.5 * CODES))
    return StringModel([chance(True, b, c) - chance(False, b, c) for b in range(CODES) for c in range(CODES)])


def labelled_strings(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Samples for ``learn_strings`` from at most ``documents`` rows of ``docs`` (doc_id, text), chosen by a hash of the id.

    Ordinary strings are the different words of these documents, and identifiers put
    together from neighbouring words and small numbers in the usual notations. Random ones
    are the values that the rules find there, and checksums of the ids in several notations.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = docs.join(ids, "doc_id", "left_semi")
    digest = F.sha2(F.col("doc_id").cast("string").cast("binary"), 256)
    made = F.array(digest, F.upper(F.substring(digest, 1, 40)), F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(F.reverse(digest))), "+/=", "-_"))
    found = F.flatten(F.array(F.regexp_extract_all("text", F.lit(PATTERNS[ASSIGN]), F.lit(2)), *(F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0)) for k in (ACCESS, HEX))))
    values = F.filter(found, lambda v: (F.length(v) >= 2 * LEAST_VALUE) & v.rlike("[0-9]"))
    words = F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]{5,}(?![0-9])"), F.lit(0))
    number = lambda word: F.pmod(F.xxhash64(word), F.lit(2100)).cast("string")
    joined = lambda a, b: F.array(F.concat_ws("_", a, b), F.concat(a, F.initcap(b), number(b)), F.concat_ws("-", a, number(a), b), F.concat_ws("_", F.upper(a), number(b)))
    names = rows.select(F.array_distinct(words).alias("w")).select("w", F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), joined).alias("names"))
    ordinary = names.select(F.explode(F.concat("w", F.flatten(F.filter("names", lambda n: n[0].isNotNull())))).alias("text"), F.lit(False).alias("is_random"))
    strings = ordinary.where("text is not null").union(rows.select(F.explode(values), F.lit(True)))
    return strings.distinct().unionByName(ids.select(F.explode(made).alias("text"), F.lit(True).alias("is_random")))


def _spans(text: str, kind: str, found: str, keep) -> Column:
    """The places of the strings in column ``found``, all matches of a kind, that pass ``keep``."""
    between = F.split(text, PATTERNS[kind], -1)
    steps = F.arrays_zip(between.alias("gap"), F.col(found).alias("match"))
    none = F.array().cast(f"array<{SPAN}>")

    def add(seen, step):
        start = seen["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(step["match"].isNotNull() & keep(step["match"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, start, add, lambda seen: seen["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, model: StringModel, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (exclusive) of each secret in ``text``, counted in characters.

    Spans are ordered by start, then as in ``KINDS``. Matches of one rule do not overlap,
    those of different rules may; random strings that overlap a match of a rule are left
    out. A null text has no spans. An existing column ``spans`` is replaced, all others stay.
    """
    keep = {
        ASSIGN: lambda m: F.length(F.regexp_extract(m, PATTERNS[ASSIGN], 2)) >= LEAST_VALUE,
        ACCESS: lambda m: F.lit(True),
        HEX: lambda m: F.lit(True),
        RANDOM: lambda m: model.score(m) >= least_ratio,
    }
    columns = [c for c in docs.columns if c != "spans"]
    rows = docs.select(F.struct(*columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    matched = rows.select("doc", "text", *(F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0)).alias(k) for k in KINDS))
    placed = matched.select("doc", *(_spans("text", k, k, keep[k]).alias(k) for k in KINDS))
    ruled = placed.select("doc", RANDOM, F.concat(ASSIGN, ACCESS, HEX).alias("ruled"))
    alone = F.filter(RANDOM, lambda r: ~F.exists("ruled", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(F.concat("ruled", alone), lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return ruled.select("doc.*", F.transform(F.array_sort(keyed), lambda k: k["span"]).alias("spans"))
