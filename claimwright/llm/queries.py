"""Named jobs over the stored text tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm import decontaminate, filter_audit, language_model, neighbours, packing, quality, secret_scan, shuffled_shards, simhash, token_files, toxicity
from claimwright.llm.common import read
from claimwright.session import shared_dir


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read(spark, tables, "documents")
    return _predicted(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, tables, "labels"))), 0.5)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under the attention model and under word frequencies."""
    return language_model.score_texts(read(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.nearest_neighbours(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read(spark, tables, "documents")
    return _predicted(quality.score_quality(docs, quality.fit_quality(docs, read(spark, tables, "labels"))), quality.KEPT_SCORE)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds a copy or a light edit of, with its place."""
    return decontaminate.find_benchmark_passages(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def packed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document in windows of 2,048 tokens beside similar documents."""
    pieces = packing.pack(read(spark, tables, "documents"), window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents and check each document's ids as read back."""
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(read(spark, tables, "documents"), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts and places by pattern, and all places with those the randomness tests add."""
    found = secret_scan.scan_secrets(read(spark, tables, "documents"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def of_kind(kind: int):
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    counts = [F.size(of_kind(i)).cast("bigint").alias(f"n_{name}") for i, (name, *_) in enumerate(secret_scan.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents in a random order into 40 shards and tell from the files where each one lies."""
    path = shared_dir(spark, "shards")
    shuffled_shards.write_shards(read(spark, tables, "documents"), path, shards=40)
    return shuffled_shards.read_shards(spark, path).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five text filters removes, by language, at every place in every order of them."""
    return filter_audit.audit_filters(read(spark, tables, "documents"), read(spark, tables, "labels"))
