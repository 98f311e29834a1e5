"""From raw documents to a training mix, one stage after the other.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm import decontamination, near_duplicates, repeated_lines, source_mixing, toxicity
from clickscore.session import new_work_dir
from clickscore.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the classifier finds toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.toxicity(docs, model).where(F.col("toxicity") < toxicity.CUT).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes runs of words that an earlier document has. Documents of which
    nothing is left go; n_chars is that of the remaining text."""
    left = repeated_lines.without_repeated_runs(docs).where(
        (F.col("deleted_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("deleted_words") > 0, size).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, which share 80 % of their shingles or more."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds to each document how many copies of it the training mix has."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeats),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, with files in the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
