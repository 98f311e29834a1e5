"""Publishing clicks and scores as keyed JSON records.

Records go to a folder of Parquet ``key``/``value`` files standing in for a
topic, or to Kafka through the same functions with ``fmt="kafka"`` (which
needs Spark's Kafka connector on the classpath). Score updates are written per
batch into ``batch_id=N`` folders that a replay replaces, and readers take the
value from the highest batch per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import codec, scoring
from clickscore.session import new_work_dir
from clickscore.sources import sinks, tables

SCORE_SCHEMA = "campaign string, clickFraud double"

# Expected result as DuckDB SQL: the compact click payload, fields in schema order, nulls left out.
CLICK_PAYLOAD_SQL = """'{' || concat_ws(',',
    CASE WHEN cookie IS NOT NULL THEN '"cookie":' || to_json(cookie) END,
    CASE WHEN campId IS NOT NULL THEN '"campId":' || to_json(campId) END,
    CASE WHEN isFake IS NOT NULL THEN '"isFake":' || CASE WHEN isFake THEN 'true' ELSE 'false' END END,
    CASE WHEN "timestamp" IS NOT NULL THEN '"timestamp":' || to_json("timestamp") END) || '}'"""

CLICK_ENCODE_SQL = f"""
SELECT seq, encode({CLICK_PAYLOAD_SQL}) AS payload FROM click_log
"""

CLICK_SINK_SQL = f"""
SELECT seq, CAST(NULL AS VARCHAR) AS key, {CLICK_PAYLOAD_SQL} AS value FROM click_log
"""

# Expected result as DuckDB SQL: both sinks hold every scored campaign with its score.
SCORE_FANOUT_SQL = """
WITH counts AS (
  SELECT campId AS campaign, count(*) AS total_clicks, count(*) FILTER (WHERE isFake) AS fake_clicks
  FROM click_log WHERE campId IS NOT NULL GROUP BY campId
), scores AS (
  SELECT campaign, CAST(fake_clicks AS DOUBLE) / total_clicks AS clickFraud FROM counts WHERE fake_clicks >= 1
)
SELECT v.sink, s.campaign, s.clickFraud FROM (VALUES ('topic'), ('console')) v(sink) CROSS JOIN scores s
"""


def click_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq and the compact JSON payload (UTF-8 bytes) of every click."""
    return codec.encode_clicks(tables.click_log(spark, tables_dir))


def score_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign scores as keyed JSON records (key and value as text)."""
    return codec.encode_scores(scoring.click_fraud_score(tables.click_log(spark, tables_dir)))


def publish_clicks(clicks: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Append clicks as keyless JSON records to a folder or topic; ``seq`` is
    kept beside the record in folders for checking, never in the payload."""
    records = codec.encode_clicks(clicks, keep=("seq",), as_binary=True).select(
        F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value"),
        *[c for c in ("seq",) if c in clicks.columns])
    sinks.write_records(records, target, fmt=fmt, mode="append", **options)


def click_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every click to a new folder and return the records read back."""
    target = os.path.join(new_work_dir(spark, "click_sink"), "records")
    publish_clicks(tables.click_log(spark, tables_dir), target)
    written = spark.read.parquet(target)
    return written.select("seq", F.col("key").cast("string").alias("key"),
                          codec.payload_text("value").alias("value"))


def score_update_records(scores: DataFrame) -> DataFrame:
    """Score updates as binary keyed records."""
    return codec.encode_scores(scores, as_binary=True)


def write_score_batch(scores: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch of score updates, replacing the batch if it is replayed."""
    sinks.write_batch(score_update_records(scores), folder, batch_id)


def current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The last published value per key, parsed: campaign, clickFraud."""
    latest = sinks.read_latest_per_key(spark, folder)
    parsed = F.from_json(codec.payload_text("value"), SCORE_SCHEMA)
    return latest.select(parsed.alias("s")).select("s.campaign", "s.clickFraud")


def score_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scores as batch 0, replay that batch, and read back the
    current score per campaign."""
    folder = os.path.join(new_work_dir(spark, "score_sink"), "scores")
    scores = scoring.click_fraud_score(tables.click_log(spark, tables_dir))
    write_score_batch(scores, folder, 0)
    write_score_batch(scores, folder, 0)
    return current_scores(spark, folder)


def fan_out(updates: DataFrame, batch_id: int, topic_folder: str | None, console_folder: str | None = None,
            print_updates: bool = True, kafka: dict[str, str] | None = None) -> None:
    """Send one batch of score updates to the keyed topic and to the console.

    The topic is ``topic_folder`` (a ``batch_id=N`` folder per batch, replaced
    on replay) or, with ``kafka`` options (see ``sinks.kafka_options``), a
    Kafka topic. The updates are computed once and cached for both sinks. The
    console prints one JSON line per update from the tasks that hold them; with
    ``console_folder`` the same lines are also kept as the console's log, per
    batch.
    """
    records = score_update_records(updates).persist()
    try:
        if kafka is not None:
            sinks.write_records(records, None, fmt="kafka", **kafka)
        if topic_folder is not None:
            sinks.write_batch(records, topic_folder, batch_id)
        lines = records.select(F.col("key"), F.col("value"))
        if print_updates:
            sinks.print_lines(lines, "value")
        if console_folder is not None:
            sinks.write_batch(lines, console_folder, batch_id)
    finally:
        records.unpersist()


def score_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan the scores out to a topic folder and the console, then report the
    last value each sink holds per campaign."""
    work = new_work_dir(spark, "score_fanout")
    topic_folder, console_folder = os.path.join(work, "topic"), os.path.join(work, "console")
    scores = scoring.click_fraud_score(tables.click_log(spark, tables_dir))
    fan_out(scores, 0, topic_folder, console_folder, print_updates=True)
    topic_rows = current_scores(spark, topic_folder).withColumn("sink", F.lit("topic"))
    console_rows = current_scores(spark, console_folder).withColumn("sink", F.lit("console"))
    return topic_rows.unionByName(console_rows).select("sink", "campaign", "clickFraud")


def console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every score update as one JSON line from the tasks holding it, keep
    the printed lines as the console's log, and return the log parsed."""
    log = os.path.join(new_work_dir(spark, "console_sink"), "console")
    records = score_update_records(scoring.click_fraud_score(tables.click_log(spark, tables_dir)))
    sinks.print_lines(records, "value")
    sinks.write_batch(records, log, 0)
    return current_scores(spark, log)
