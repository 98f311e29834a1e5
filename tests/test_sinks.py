"""Record sinks: folders per batch, Kafka option building, console lines."""

import os

from pyspark.sql import functions as F

from clickscore.plans import publish_jobs
from clickscore.session import new_work_dir
from clickscore.sources import sinks, streams


def test_replayed_batch_does_not_change_what_readers_see(spark):
    folder = os.path.join(new_work_dir(spark, "test_sink"), "scores")
    first = spark.createDataFrame([("a", 0.5), ("b", 1.0)], "campaign string, clickFraud double")
    second = spark.createDataFrame([("a", 0.25)], "campaign string, clickFraud double")
    publish_jobs.write_score_batch(first, folder, 0)
    publish_jobs.write_score_batch(second, folder, 1)
    before = {r.campaign: r.clickFraud for r in publish_jobs.current_scores(spark, folder).collect()}
    publish_jobs.write_score_batch(first, folder, 0)
    after = {r.campaign: r.clickFraud for r in publish_jobs.current_scores(spark, folder).collect()}
    assert before == after == {"a": 0.25, "b": 1.0}


def test_kafka_options_and_source_columns():
    opts = sinks.kafka_options("broker:9092", "scores", **{"kafka.acks": "all"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "topic": "scores", "kafka.acks": "all"}
    assert [f.name for f in streams.RECORD_SCHEMA.fields] == [
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def test_published_clicks_are_keyless_json(spark, small):
    target = os.path.join(new_work_dir(spark, "test_clicks"), "records")
    clicks = spark.read.parquet(f"{small}/click_log.parquet")
    publish_jobs.publish_clicks(clicks, target)
    written = spark.read.parquet(target)
    assert written.count() == clicks.count()
    assert written.where(F.col("key").isNotNull()).count() == 0


def test_console_lines_are_printed_from_tasks(spark):
    df = spark.createDataFrame([("k", '{"campaign":"k","clickFraud":0.5}')], "key string, value string")
    # Local mode runs tasks in worker processes, so collect what they print through a file instead.
    out = os.path.join(new_work_dir(spark, "test_console"), "lines.txt")

    def write(line, path=out):
        with open(path, "a") as fh:
            fh.write(line + "\n")

    sinks.print_lines(df, "value", out=write)
    with open(out) as fh:
        lines = fh.read().splitlines()
    assert lines == ['{"campaign":"k","clickFraud":0.5}']
