"""Toxicity scores by weak supervision.

Many weak voters look at a document: lists of insults, signs of shouting, groups
of terms that labelled toxic documents use far more than clean ones, and the
given label itself. None is trusted. A generative label model estimates by
expectation-maximisation how often each votes in either class (its accuracy) and
how the voters depend on each other, and gives each sampled document a posterior
label. A linear classifier over the terms is trained on those posteriors and
scores every text in full.

Fitting uses a bounded sample of labelled documents and every term that is typical
of the toxic ones there, so the model can be sent to every task.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common English insults, as nouns and as adjectives.
INSULT_NOUNS = {"idiot", "moron", "clown", "loser", "scum", "trash", "garbage", "fool", "jerk", "creep", "coward", "liar"}
INSULT_ADJECTIVES = {"stupid", "pathetic", "worthless", "disgusting", "dumb", "ugly", "useless", "filthy", "vile"}
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that stand for all forms of a stem.
STEMS = (4, 5, 6)
MINED_VOTERS = 8
#: The mined voters share this many of the strongest terms; the classifier uses all terms.
VOTER_TERMS = 1000


def terms_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and the beginnings of the longer ones, marked with a star."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def style_votes(text: str | None) -> list[int]:
    """Signs of shouting: runs of exclamation marks, and mostly capital words."""
    text = text or ""
    loud = sum(w.isupper() and len(w) > 2 for w in text.split())
    return [int("!!" in text), int(loud > 3 and 3 * loud > text.count(" "))]


def _count_terms(batches):
    for batch in batches:
        seen = Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen.update((t, toxic) for t in terms_of(text))
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())], ["term", "toxic", "n"])


def posterior_labels(votes: np.ndarray, start: np.ndarray, weights: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability of the toxic class for each row of ``votes`` (0 or 1 per voter).

    Each round estimates the voters' rates in both classes and their common
    covariance, and then the posterior they imply. Voters that repeat each other
    share their say through the covariance.
    """
    p = start.astype(float)
    for _ in range(rounds):
        on, off = weights * p, weights * (1 - p)
        if min(on.sum(), off.sum()) < 1e-6:
            break
        rates = [(w[:, None] * votes).sum(0) / w.sum() for w in (on, off)]
        spread = sum((w[:, None] * (votes - r)).T @ (votes - r) for w, r in zip((on, off), rates)) / weights.sum()
        say = np.linalg.solve(spread + 0.01 * np.eye(len(spread)), rates[0] - rates[1])
        logit = (votes - (rates[0] + rates[1]) / 2) @ say + np.log(on.sum() / off.sum())
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def fit_linear(row: np.ndarray, term: np.ndarray, terms: int, p: np.ndarray, weights: np.ndarray, steps: int = 400, penalty: float = 2e-4) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the intercept.

    Document ``row[i]`` has the term ``term[i]``, one of ``terms``.
    """
    w = ahead = np.zeros(terms + 1)
    share = weights / weights.sum()
    rate = 4.0 / max(1.0, float((share * (np.bincount(row, minlength=len(p)) + 1)).sum()))
    for i in range(steps):
        total = np.bincount(row, ahead[term], len(p)) + ahead[-1]
        error = share * (1 / (1 + np.exp(-total)) - p)
        slope = np.append(np.bincount(term, error[row], terms) + penalty * ahead[:-1], error.sum())
        new = ahead - rate * slope
        ahead, w = new + (i / (i + 3)) * (new - w), new
    return w


class Model:
    def __init__(self, terms: list[str], weights: np.ndarray, intercept: float):
        self.weights = dict(zip(terms, weights.tolist()))
        self.intercept = float(intercept)
        self.words = {t for t in terms if not t.endswith("*")}
        self.stems = {n: {t[:-1] for t in terms if t.endswith("*") and len(t) == n + 1} for n in STEMS}

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        total = self.intercept + sum(self.weights[w] for w in words & self.words)
        for n, known in self.stems.items():
            if known:
                total += sum(self.weights[s + "*"] for s in known.intersection([w[:n] for w in words if len(w) > n]))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, docs_per_class: int = 8000) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``docs_per_class`` labelled documents of each class are read, chosen by a
    hash of their id; every term that at least four toxic ones hold, and that is far
    more common there, is kept. Null labels are left out. With no toxic or no clean
    example the model gives every text the share of toxic labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model([], np.zeros(0), 30.0 if 1 in sizes else -30.0)
    rates = {c: min(1.0, docs_per_class / n) for c, n in sizes.items()}
    at_random = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < F.when(F.col("toxic") == 1, 1e6 * rates[1]).otherwise(1e6 * rates[0])
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known.where(at_random)), "doc_id").select("toxic", "text")

    counted = sample.mapInArrow(_count_terms, "term string, toxic int, n long").groupBy("term").agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("on"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("off"))
    taken = {c: n * rates[c] for c, n in sizes.items()}
    lift = F.log((F.col("on") + 0.5) / taken[1]) - F.log((F.col("off") + 0.5) / taken[0])
    found = counted.where("on >= 4").withColumn("lift", lift).where("lift > 1.5").orderBy(F.desc(F.col("on") * F.col("lift")), "term")
    mined = [r["term"] for r in found.select("term").collect()]
    terms = sorted({*mined} | INSULT_NOUNS | INSULT_ADJECTIVES)
    index = {t: i for i, t in enumerate(terms)}

    def examples(batches):
        for batch in batches:
            rows = [(toxic, [index[t] for t in terms_of(text) if t in index], style_votes(text)) for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int32())), pa.array([r[2] for r in rows], pa.list_(pa.int32()))], ["toxic", "terms", "style"])

    rows = sample.mapInArrow(examples, "toxic int, terms array<int>, style array<int>").toArrow()
    label = rows["toxic"].to_numpy().astype(float)
    row = np.repeat(np.arange(len(label)), pc.list_value_length(rows["terms"]).to_numpy())
    term = pc.list_flatten(rows["terms"]).to_numpy()
    if not 0 < label.sum() < len(label):
        return Model([], np.zeros(0), np.log(sizes[1] / sizes[0]))
    groups = [[index[t] for t in INSULT_NOUNS], [index[t] for t in INSULT_ADJECTIVES]]
    groups += [[index[t] for t in mined[v:VOTER_TERMS:MINED_VOTERS]] for v in range(MINED_VOTERS)]
    style = np.array(rows["style"].to_pylist(), float)
    votes = np.stack([np.bincount(row, np.isin(term, g), len(label)) > 0 for g in groups] + [*style.T, label], 1).astype(float)
    weights = np.where(label == 1, 1 / rates[1], 1 / rates[0])
    posterior = posterior_labels(votes, 0.05 + 0.9 * label, weights)
    w = fit_linear(row, term, len(terms), posterior, weights)
    return Model(terms, w[:-1], w[-1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1; ``text`` is the only column read.

    Null and empty texts get the score of a text without any known term. All other
    columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in text], dtype=float)

    return docs.withColumn("score", score(F.col("text").cast("string")))
