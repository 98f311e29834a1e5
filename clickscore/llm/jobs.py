"""Named jobs over a folder of tables, ``(spark, tables_dir) -> DataFrame``.

``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url) are Parquet files or folders in it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm import (centroids, decontamination, language_scores, near_duplicates, nearest_vectors, quality_votes,
                            repeated_lines, repeated_passages, source_mixing, token_counts, toxicity)
from clickscore.llm.labelled import id_remainder
from clickscore.llm.url_rules import Rule, judge_urls
from clickscore.sources.tables import read_table

#: Which pages may be used: hosts with their subdomains, and how the path begins.
PAGE_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
              Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to every fiftieth of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host and path, the rule that fits and its verdict."""
    return judge_urls(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, most: int = 512) -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than ``most`` tokens. The
    tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, if no file is given."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.token_counts(
        read_table(spark, tables_dir, "documents")
        .select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > most).alias("over_limit"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mixed = source_mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document holds a passage of the benchmark."""
    return decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose text has lost the runs of lines that were seen before."""
    return repeated_lines.without_repeated_runs(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str, cut: float = 0.3) -> DataFrame:
    """Each document's quality. A fifth of the labels is held out for evaluation."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    scored = quality_votes.quality(docs.select("doc_id", "text"), quality_votes.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= cut).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity. A quarter of the labels is held out for evaluation."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"))


def document_language_scores(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's probability for a language model that a seventh of the documents is held out from.
    The tokenizer is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, if no file is given."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    scored = language_scores.language_scores(read_table(spark, tables_dir, "documents"), ~held_out, file)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur more than
    once: its words, how many of them go, and the SHA-256 of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_passages.without_repeated_passages(docs)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster of 16 after 3 rounds, with the spread of the clusters and a digest of their centroids."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
