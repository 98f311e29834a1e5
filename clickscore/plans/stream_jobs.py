"""Streaming jobs run to completion over a folder of tables.

Each function streams one table of ``tables_dir`` (a file source filtered to
that table's file) with an available-now trigger into folders under a new
working folder, waits, and returns what the sinks hold, read back as a batch
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import codec, scoring
from clickscore.plans.publish_jobs import SCORE_SCHEMA, current_scores
from clickscore.session import new_work_dir
from clickscore.sources import streams, tables
from clickscore.sources.versioned import batch_committed, commit_new_version, read_current_version
from clickscore.streaming import jobs

# Expected result as DuckDB SQL: the stream's copy holds every stored record unchanged.
CLICK_STREAM_SOURCE_SQL = """
SELECT topic, "partition", "offset", "timestamp", timestampType, key, value FROM click_records
"""

# Expected result as DuckDB SQL: final all-time counts of every campaign.
RUNNING_CLICK_COUNTS_SQL = """
SELECT campId AS campaign, count(*) AS total_clicks, count(*) FILTER (WHERE isFake) AS fake_clicks
FROM click_log WHERE campId IS NOT NULL GROUP BY campId
"""


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files, in any store that Spark reads."""
    name = os.path.basename(path)
    return all(os.path.basename(file) != name for file in spark.read.parquet(path).inputFiles())


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw input table as a stream: its folder, or its single file picked
    out of ``tables_dir`` by name."""
    path = tables.table_path(tables_dir, tables.CLICK_RECORDS)
    if _is_folder(spark, path):
        return streams.records_stream(spark, path)
    return streams.records_stream(spark, tables_dir, glob=os.path.basename(path))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed click table as a stream, as for ``_records``."""
    path = tables.table_path(tables_dir, tables.CLICK_LOG)
    if _is_folder(spark, path):
        return streams.clicks_stream(spark, path)
    return streams.clicks_stream(spark, tables_dir, glob=os.path.basename(path))


def click_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw input topic from its start into a copy; return the copy."""
    work = new_work_dir(spark, "click_stream_source")
    records = _records(spark, tables_dir)
    folder = os.path.join(work, "records")
    jobs.await_all(jobs.start_record_copy(records, os.path.join(work, "checkpoint"), folder))
    return spark.read.schema(streams.RECORD_SCHEMA).parquet(folder)


def click_publish_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed clicks as a stream; the records as a reader of the topic finds them."""
    work = new_work_dir(spark, "click_publish_stream")
    folder = os.path.join(work, "topic")
    jobs.await_all(jobs.start_click_publisher(_clicks(spark, tables_dir), os.path.join(work, "checkpoint"), folder))
    written = spark.read.schema("seq long, key binary, value binary").parquet(folder)
    return written.select("seq", F.col("key").cast("string").alias("key"), codec.payload_text("value").alias("value"))


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The last counts written per campaign across batch folders."""
    written = spark.read.parquet(folder)
    last = written.groupBy("campaign").agg(F.max_by(F.struct("total_clicks", "fake_clicks"), "batch_id").alias("c"))
    return last.select("campaign", "c.total_clicks", "c.fake_clicks")


def running_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time counts per campaign kept as streaming state; the final counts."""
    work = new_work_dir(spark, "running_click_counts")
    clicks = _clicks(spark, tables_dir)
    folder = os.path.join(work, "counts")
    jobs.await_all(jobs.start_running_counts(clicks, os.path.join(work, "checkpoint"), folder))
    return latest_counts(spark, folder)


def score_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score updates per trigger; the last update per campaign."""
    work = new_work_dir(spark, "score_updates")
    clicks = _clicks(spark, tables_dir)
    folder = os.path.join(work, "scores")
    jobs.await_all(jobs.start_score_updates(clicks, os.path.join(work, "checkpoint"), folder))
    return current_scores(spark, folder)


def incremental_score_runs(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Scheduled runs on one checkpoint, each reading only files no earlier run
    read and stopping when done; the later runs here find nothing new and
    change nothing."""
    work = new_work_dir(spark, "incremental_score_runs")
    for _ in range(runs):
        run_scores(_clicks(spark, tables_dir), work)
    return spark.read.parquet(read_current_version(spark, os.path.join(work, "scores")))


def run_scores(clicks: DataFrame, work: str) -> None:
    """One run: score the clicks that arrived since the last one, then bring the score table up to date.

    The table, one row per scored campaign, is a committed version that records the last stream batch it
    holds. A run rewrites it if there are later batches, also those of a run that died before it did so.
    """
    spark, folder, table = clicks.sparkSession, os.path.join(work, "updates"), os.path.join(work, "scores")
    jobs.await_all(jobs.start_score_updates(clicks, os.path.join(work, "checkpoint"), folder))
    try:
        last = spark.read.parquet(folder).agg(F.max("batch_id")).first()[0]
        scores = current_scores(spark, folder)
    except AnalysisException as error:  # no click has ever arrived
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last, scores = None, spark.createDataFrame([], SCORE_SCHEMA)
    if last is None and read_current_version(spark, table) is None or last is not None and not batch_committed(spark, table, last):
        commit_new_version(spark, table, scores, last)


def score_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the raw input topic continuously; the last published value per key."""
    work = new_work_dir(spark, "score_topic_stream")
    records = _records(spark, tables_dir)
    topic_folder = os.path.join(work, "topic")
    jobs.await_all(jobs.start_topic_scorer(records, os.path.join(work, "checkpoint"), topic_folder,
                                           os.path.join(work, "quarantine")))
    return current_scores(spark, topic_folder)


def windowed_fraud_stream(spark: SparkSession, tables_dir: str, watermark: str = "2 hours") -> DataFrame:
    """Hourly fraud share per campaign by event time with a watermark; the
    hours closed by the end of the run."""
    work = new_work_dir(spark, "windowed_fraud_stream")
    records = _records(spark, tables_dir)
    folder = os.path.join(work, "hourly")
    jobs.await_all(jobs.start_hourly_share(records, os.path.join(work, "checkpoint"), folder, watermark,
                                           parse_partitions=spark.sparkContext.defaultParallelism))
    return spark.read.parquet(folder)


def score_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score changelog computed as a stream that goes on from stored counts;
    equal to the batch changelog when clicks arrive in seq order."""
    work = new_work_dir(spark, "score_changelog_stream")
    clicks = _clicks(spark, tables_dir)
    folder = os.path.join(work, "changelog")
    jobs.await_all(jobs.start_changelog(clicks, os.path.join(work, "checkpoint"), folder))
    return spark.read.parquet(folder).drop("batch_id")


def replay_safe_score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay-safe scores computed as a stream: each record position counted
    once, counts kept as versioned tables; the scores of the final version."""
    work = new_work_dir(spark, "replay_safe_score_stream")
    records = _records(spark, tables_dir)
    counts_dir = os.path.join(work, "counts")
    jobs.await_all(jobs.start_replay_safe_scorer(records, os.path.join(work, "checkpoint"), counts_dir,
                                                 parse_partitions=spark.sparkContext.defaultParallelism))
    return scoring.with_score(scoring.scored(spark.read.parquet(read_current_version(spark, counts_dir))))
