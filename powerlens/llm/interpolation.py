"""Language-model scores by deleted interpolation.

The probability of a word after its predecessor mixes three estimates: the
maximum-likelihood bigram, the maximum-likelihood unigram and a uniform share
for unseen words. The mixture weights depend on how often the predecessor was
seen (buckets by powers of two) and are learned by expectation-maximisation on
a tuning part of the training documents, whose own counts are held out while
the weights are learned. Scores then use the counts of all training documents.

All n-grams of all training documents are counted; nothing is pruned. The
weight estimation needs only a histogram of estimate ratios, whose size is
bounded by its grid, so only that histogram reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerlens.llm import blocks as B

TRAIN, TUNE, UNSEEN = 0, 1, 2
BUCKETS = 48
END = np.uint64(0x5851F42D4C957F2C)
LOW = np.uint64(1)
STEP = 4.0
SCORE_SCHEMA = (
    "doc_id bigint, role int, n_tokens bigint, n_known bigint, train_tokens bigint, vocabulary bigint, "
    "base_score double, score double"
)


class Ngrams:
    """The distinct unigrams and bigrams of a block; each text ends with an end token and starts after one."""

    def __init__(self, block: B.Block):
        n = len(block.vocabulary)
        ends = block.starts[1:] + np.arange(len(block.lengths))
        self.borders = np.concatenate([[0], ends + 1])
        tokens = np.full(len(block.words) + len(ends), n, np.int64)
        inside = np.ones(len(tokens), bool)
        inside[ends] = False
        tokens[inside] = block.words
        before = np.concatenate([[n], tokens[:-1]])
        pairs, self.pair_of, pair_counts = np.unique(before * (n + 1) + tokens, return_inverse=True, return_counts=True)
        hashed = np.append(block.hashes(), END)
        single = hashed & ~LOW
        double = B.mix(hashed[pairs // (n + 1)], hashed[pairs % (n + 1)]) | LOW
        self.tokens, self.before = tokens, before
        every = np.concatenate([single, double])
        counts = np.concatenate([np.bincount(tokens, minlength=n + 1), pair_counts])
        self.keys, where = np.unique(every, return_inverse=True)
        self.counts = np.bincount(where, counts, len(self.keys)).astype(np.uint32)
        self.at_single, self.at_double = where[: n + 1], where[n + 1:]

    def split(self, per_key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: the count of the word, of its predecessor and of the pair."""
        single = per_key[self.at_single].astype(np.float64)
        return single[self.tokens], single[self.before], per_key[self.at_double].astype(np.float64)[self.pair_of]


def _merge(keys, vals, origin, roles):
    counts = np.frombuffer(vals, np.uint32).astype(np.float64)
    _, where = np.unique(keys, return_inverse=True)
    role = roles[origin]
    train = np.bincount(where, counts * (role == TRAIN))
    total = train + np.bincount(where, counts * (role == TUNE))
    first = np.zeros(len(total), bool)
    first[where[(keys & LOW) == 0]] = True
    answer = np.stack([total, train], 1).astype(np.uint32)[where]
    return answer, int((first & (total > 0)).sum())


def bucket_of(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one bucket per doubling of its count."""
    return np.minimum(np.frexp(context)[1], BUCKETS - 1)


def estimates(word, context, pair, total: float, vocabulary: int) -> np.ndarray:
    """The bigram, unigram and uniform estimates of each token, as three columns."""
    return np.stack([pair / np.maximum(context, 1), word / max(total, 1), np.full(len(word), 1 / (vocabulary + 1))], 1)


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation per bucket over rows (bucket, log2 bigram/uniform, log2 unigram/uniform, count)."""
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    weights[0] = [0, 0.9, 0.1]
    for b in range(BUCKETS):
        c = cells[cells[:, 0] == b]
        if len(c):
            ratios = np.concatenate([np.where(c[:, 1:3] <= -999, 0, 2.0 ** (c[:, 1:3] / STEP)), np.ones((len(c), 1))], 1)
            for _ in range(rounds):
                share = ratios * weights[b]
                share /= share.sum(1, keepdims=True)
                weights[b] = (share * c[:, 3:]).sum(0) / c[:, 3].sum()
        weights[b] = weights[b] * (1 - 1e-6) + 1e-6 * np.array([b > 0, 1, 1]) / (2 + (b > 0))
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text, role) with a model learned from roles TRAIN and TUNE.

    One row per input row: token counts, the add-one unigram ``base_score`` and
    the interpolated ``score``, both log10 probabilities of the text with its end
    token. Null and empty texts have the end token only. Without training
    documents every word gets the uniform share of an empty vocabulary, so both
    scores are 0. A null doc_id is kept as null. Other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = B.encode(docs, fold_case=True)
    parts = B.part_count(blocks, 1.2)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = B.Block(row)
                grams = Ngrams(block)
                if (sent := B.requests(block, grams.keys, grams.counts, parts)) is not None:
                    yield sent

    answers = B.merged(blocks.mapInArrow(ask, B.REQUEST_SCHEMA), parts, _merge)
    size = F.col("n_words") + F.size("doc_ids")
    sizes = blocks.agg(F.sum(F.when(F.col("role") != UNSEEN, size)), F.sum(F.when(F.col("role") == TRAIN, size))).first()
    total, kept = (int(x or 0) for x in sizes)
    vocabulary = int(answers.agg(F.sum("fresh")).first()[0] or 0)

    def tune(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for row in left.to_pylist():
            grams = Ngrams(B.Block(row))
            word, context, pair = grams.split(B.joined_answer(right, np.uint32).reshape(-1, 2)[:, 1])
            parts3 = estimates(word, context, pair, kept, vocabulary)
            with np.errstate(divide="ignore"):
                logs = np.log2(parts3[:, :2] / parts3[:, 2:]) * STEP
            grid = np.where(np.isfinite(logs), np.round(logs), -999).astype(np.int64)
            found.append(np.concatenate([bucket_of(context)[:, None], grid], 1))
        cells, counts = np.unique(np.concatenate(found), axis=0, return_counts=True) if found else (np.zeros((0, 3), np.int64), np.zeros(0, np.int64))
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": counts})

    def of_role(df):
        return df.where(F.col("role") == TUNE).groupBy("block")

    histogram = of_role(blocks).cogroup(of_role(answers)).applyInArrow(tune, "bucket long, pair long, word long, n long")
    cells = histogram.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.float64)
    weights = learn_weights(cells.reshape(-1, 4))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            block = B.Block(row)
            grams = Ngrams(block)
            word, context, pair = grams.split(B.joined_answer(right, np.uint32).reshape(-1, 2)[:, 0])
            p = (estimates(word, context, pair, total, vocabulary) * weights[bucket_of(context)]).sum(1)
            if not total:
                p[:] = 1.0
            sums = [np.add.reduceat(x, grams.borders[:-1]) for x in (np.log10((word + 1) / (total + vocabulary + 1)), np.log10(p), (word > 0).astype(np.int64))]
            n = len(block.doc_ids)
            out.append(pa.table({
                "doc_id": pa.array(block.doc_ids, pa.int64()), "role": pa.array([block.role] * n, pa.int32()),
                "n_tokens": np.diff(grams.borders), "n_known": sums[2], "train_tokens": np.full(n, total),
                "vocabulary": np.full(n, vocabulary), "base_score": sums[0], "score": sums[1],
            }))
        return pa.concat_tables(out) if out else pa.table({c: [] for c in ("doc_id", "role", "n_tokens", "n_known", "train_tokens", "vocabulary", "base_score", "score")})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORE_SCHEMA)
