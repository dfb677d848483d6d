"""Language identification with words first and shorter character n-grams after.

A word that the model knows counts with its log frequency in each language. For
any other word the longest n-grams that the model knows, from six letters down
to one, stand in. The model is learned from a bounded sample of labelled
documents, so it can be sent to every task; prediction reads every text in full.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the longest and shortest n-grams; words are marked with a blank at either end.
LONGEST = 6
CACHED_WORDS = 200_000


def grams(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _count(batches):
    """Words (kind 0) and n-grams (kind n) of each language with their counts."""
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.update((lang, w) for w in WORD.findall((text or "").lower()))
        counts = Counter({(lang, 0, w): n for (lang, w), n in words.items()})
        for (lang, w), n in words.items():
            for size in range(1, LONGEST + 1):
                for g in grams(w, size):
                    counts[lang, size, g] += n
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()), pa.array([k[2] for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["lang", "kind", "entry", "n"])


class Model:
    """Log frequencies of words and n-grams: one row an entry, one column a language."""

    def __init__(self, languages: list[str], entries: list[str], kinds: np.ndarray, counts: np.ndarray):
        """``counts`` has a row for each entry; n-grams are entered with their length in front, words as they are."""
        spoken = counts.sum(0) > 0
        counts = counts[:, spoken]
        self.languages = [lang for lang, known in zip(languages, spoken) if known]
        self.entries = dict(zip(entries, range(len(entries))))
        size = np.array([counts[kinds == kind].sum(0) + 1.0 for kind in range(LONGEST + 1)])
        self.logs = np.log((counts + 0.5) / size[kinds]).astype(np.float32)
        self.cache: dict[str, tuple[int, ...]] = {}

    def __getstate__(self):
        return self.__dict__ | {"cache": {}}

    def evidence(self, word: str) -> tuple[int, ...]:
        """The entries that speak for a word."""
        if (at := self.entries.get(word)) is not None:
            return (at,)
        for n in range(min(LONGEST, len(word) + 2), 0, -1):
            if found := [at for g in grams(word, n) if (at := self.entries.get(f"{n}{g}")) is not None]:
                return tuple(found)
        return ()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its share of the posterior; ``und`` and 0 without letters or languages."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0
        rows: list[int] = []
        weights: list[float] = []
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for w in words:
            if (found := cache.get(w)) is None:
                found = cache[w] = self.evidence(w)
            rows += found
            weights += [1 / len(found)] * len(found) if len(found) != 1 else [1.0]
        if not rows:
            return self.languages[0], 1 / len(self.languages)
        score = np.array(weights) @ self.logs[rows]
        share = np.exp(score - score.max())
        return self.languages[int(score.argmax())], float(1 / share.sum())


def learn_languages(labelled: DataFrame, docs_per_language: int = 1500) -> Model:
    """A model from ``labelled`` (doc_id, lang, text).

    About ``docs_per_language`` documents of each language are read, chosen by a
    hash of their id, and all their words and n-grams are counted. Rows without a
    language are left out.
    """
    known = labelled.where("lang is not null")
    sizes = known.groupBy("lang").count()
    at_random = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < F.lit(1_000_000.0 * docs_per_language) / F.col("count")
    sample = known.join(F.broadcast(sizes), "lang").where(at_random).select("lang", F.col("text").cast("string"))
    counted = sample.mapInArrow(_count, "lang string, kind int, entry string, n long").groupBy("lang", "kind", "entry").agg(F.sum("n").alias("n"))
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    by_language = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    key = F.when(F.col("kind") > 0, F.concat(F.col("kind").cast("string"), "entry")).otherwise(F.col("entry"))
    rows = counted.groupBy("kind", "entry").agg(F.count("*").alias("rows"), *by_language).select(key.alias("entry"), "kind", *(f"n{i}" for i in range(len(languages)))).toArrow()
    counts = np.stack([rows[f"n{i}"].to_numpy() for i in range(len(languages))], 1) if languages else np.zeros((0, 0))
    return Model(languages, rows["entry"].to_pylist(), rows["kind"].to_numpy(), counts)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1); ``text`` is the only column read.

    Null texts and texts without a letter give ``und`` and 0, as does an empty model.
    Texts whose letters the model has never seen give its first language with an
    even score. All columns of ``docs`` are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang_pred", "score"])

    return docs.select(*kept, predict(F.col("text").cast("string")).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
