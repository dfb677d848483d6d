"""Corpus jobs over stored tables: each applies one operator to a whole table.

Every function takes a session and the folder of the tables and returns a
DataFrame. Training and held-out documents are told apart by a checksum of
their id, so a document stays on its side however the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerlens.llm import contamination, interpolation, language, mixing, neighbours, repeats, secrets, simhash, toxicity, whitening
from powerlens.sources.tables import read_table


def _checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.pmod(_checksum(), F.lit(folds)) == fold, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    tuning = F.pmod(F.floor(_checksum() / 7), F.lit(10)) == 0
    role = F.when(_held_out(7, 2), interpolation.UNSEEN).when(tuning, interpolation.TUNE).otherwise(interpolation.TRAIN)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", role.alias("role"))
    return interpolation.score_texts(docs).select(
        "doc_id", (F.col("role") == interpolation.UNSEEN).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), F.size("repeats").alias("n_repeats"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and whether it is contaminated."""
    found = contamination.find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model of four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~_held_out(5, 0)))
    return language.identify_languages(docs.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model).drop("text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~_held_out(5, 0)))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", _held_out(5, 0)), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources by the square root of their sizes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components of all of them, at equal variance."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    shares = [float(e / model.total_variance) for e in model.eigenvalues] if model else []
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("i")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many each rule finds, a digest of their places, and all places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_strings(secrets.labelled_strings(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    ruled = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(listed(ruled).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count(secrets.RANDOM))
