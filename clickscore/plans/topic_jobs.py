"""Jobs over the exported input topic (``click_records``).

Payloads are decoded by ``operators.codec.decode_clicks``; the jobs choose
what to do with records it cannot decode. Every function takes
``(spark, tables_dir)`` and reads the whole table. Jobs that must leave output
behind write it under a new folder below ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.functions.flags import flag_from_words
from clickscore.functions.timestamps import format_click_timestamp
from clickscore.operators import codec, event_time, in_force, scoring, topic
from clickscore.operators.once import with_column_once
from clickscore.session import materialize, new_work_dir
from clickscore.sources import sinks, tables

FORMAT_CLICK_TIMESTAMP_SQL = """
SELECT "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS ts_text
FROM click_records
"""

TOPIC_REPLAY_DEDUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType, key, value FROM click_records
"""

PARTITION_OFFSET_REPORT_SQL = """
SELECT "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM click_records GROUP BY "partition"
"""


QUARANTINE_COLUMNS = ["topic", "partition", "offset", "broker_ts", "key", "value", "error"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.click_records(spark, tables_dir)


def decoded_records(spark: SparkSession, tables_dir: str, on_error: str = "keep") -> DataFrame:
    """Every record decoded: position, broker time (``broker_ts``), click fields, error."""
    records = _records(spark, tables_dir).withColumnRenamed("timestamp", "broker_ts")
    return codec.decode_clicks(records.select("topic", "partition", "offset", "broker_ts", "value"),
                               on_error=on_error)


def counted_clicks(decoded: DataFrame) -> DataFrame:
    """Decoded clicks that count: no error and a campaign."""
    return decoded.where(F.col("error").isNull() & F.col("campId").isNotNull())


def click_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded into a click, with a reason when it cannot be used."""
    records = _records(spark, tables_dir).select("partition", "offset", "value")
    return codec.decode_clicks(records)


def validate_records(records: DataFrame, on_error: str = "keep", quarantine: str | None = None) -> DataFrame:
    """Classify every record by decode error: partition, offset, error.

    ``keep`` appends error records with raw value and reason to ``quarantine``
    (when given) and returns every row; the payloads are parsed once, into a
    materialized narrow table (position, reason, and the raw value only where
    there is an error) that feeds both outputs. ``fail`` stops the job on the
    first error, so nothing downstream is published.
    """
    cols = [c for c in ("topic", "partition", "offset", "timestamp", "key", "value") if c in records.columns]
    if on_error == "fail":
        decoded = codec.decode_clicks(records.select(*cols), on_error="fail")
        return decoded.select("partition", "offset", "error")
    decoded = decode_keeping_value(records.select(*cols))
    if quarantine is None:
        return decoded.select("partition", "offset", "error")
    narrow = materialize(decoded.select(
        *[c for c in ("topic", "partition", "offset", "broker_ts") if c in decoded.columns],
        *[F.when(F.col("error").isNotNull(), F.col(c)).alias(c) for c in ("key", "value") if c in decoded.columns],
        "error"))
    sinks.write_quarantine(narrow, quarantine)
    return narrow.select("partition", "offset", "error")


def decode_keeping_value(raw: DataFrame, errors_only: bool = True, flag_words: dict[str, bool] | None = None,
                         on_error: str = "keep") -> DataFrame:
    """Records decoded, with the raw value kept alongside: only on rows with
    an error (for a quarantine) unless ``errors_only`` is false. The record
    timestamp is renamed ``broker_ts``. ``flag_words`` are accepted for the fake flag besides the usual ones."""
    kept = raw.withColumnRenamed("timestamp", "broker_ts").withColumn("_raw", F.col("value"))
    decoded = codec.decode_clicks(kept, on_error=on_error)
    if flag_words:
        word = codec.flag_word(F.when(F.col("error") == codec.BAD_FLAG, F.col("_raw")))
        decoded = with_column_once(decoded, "_flag", flag_from_words(word, flag_words))
        decoded = (decoded.withColumn("isFake", F.coalesce("isFake", "_flag"))
                   .withColumn("error", F.when(F.col("_flag").isNull(), F.col("error"))).drop("_flag"))
    value = F.when(F.col("error").isNotNull(), F.col("_raw")) if errors_only else F.col("_raw")
    return decoded.withColumn("value", value).drop("_raw")


def click_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep-mode validation: every record's error, error records quarantined."""
    quarantine = os.path.join(new_work_dir(spark, "click_validate"), "quarantine")
    return validate_records(_records(spark, tables_dir), "keep", quarantine)


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per partition and decode outcome, and their share of the partition."""
    decoded = click_decode(spark, tables_dir)
    counts = decoded.groupBy("partition", F.coalesce("error", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("partition"))
    return counts.withColumn("share", share.cast("double"))


def flag_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the record, how producers encoded the fake flag."""
    records = _records(spark, tables_dir).select("timestamp", "value")
    forms = codec.flag_encoding(records)
    return forms.groupBy(event_time.utc_day("timestamp").alias("day"), "form").agg(
        F.count(F.lit(1)).alias("records"))


def format_click_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's broker time as UTC ISO-8601 text with milliseconds and Z."""
    records = _records(spark, tables_dir)
    return records.select("partition", "offset", format_click_timestamp("timestamp").alias("ts_text"))


def topic_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per record position to a folder and return it, read back."""
    out = os.path.join(new_work_dir(spark, "topic_replay_dedup"), "records")
    sinks.write_table(topic.dedup_positions(_records(spark, tables_dir)), out)
    return spark.read.parquet(out)


def partition_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of the export per partition."""
    return topic.partition_offset_report(_records(spark, tables_dir))


def replay_safe_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores counting each record position once, so replays do not inflate them.

    Records are decoded where they are read and cut to the position, campaign
    and flag; only those narrow rows cross the de-duplication shuffle.
    """
    clicks = counted_clicks(decoded_records(spark, tables_dir)).select(
        "topic", "partition", "offset", "campId", "isFake")
    return scoring.click_fraud_counts(topic.dedup_positions(clicks))


def counts_and_rejects(records: DataFrame, on_error: str = "keep") -> tuple[DataFrame, DataFrame]:
    """The counts of every campaign in ``records``, and the undecodable records with
    their reason and how often each is there (``copies``).

    One read, one parse and one aggregate feed both. Countable clicks group by
    campaign and undecodable records by all their columns, which are null in clicks,
    so that rows are counted by hash before the shuffle. The small result is
    checkpointed; with ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark
    removes it after use. ``on_error="fail"`` stops at the first undecodable record.
    """
    decoded = decode_keeping_value(records.select("topic", "partition", "offset", "timestamp", "key", "value"), on_error=on_error)
    bad = F.col("error").isNotNull()
    rejected = [F.when(bad, F.col(name)).alias(name) for name in QUARANTINE_COLUMNS]
    summary = materialize(decoded.where(bad | F.col("campId").isNotNull())
                          .groupBy(F.when(~bad, F.col("campId")).alias("campaign"), *rejected)
                          .agg(F.count(F.lit(1)).alias("total_clicks"), F.count_if(F.col("isFake")).alias("fake_clicks")))
    return (summary.where(~bad).select("campaign", "total_clicks", "fake_clicks"),
            summary.where(bad).select(*QUARANTINE_COLUMNS, F.col("total_clicks").alias("copies")))


def score_records_batch(records: DataFrame, scores_out: str, quarantine_out: str) -> None:
    """Replay a whole input export once: write the score table (replacing earlier
    output) and the undecodable records, each once, with their reasons."""
    counts, rejects = counts_and_rejects(records)
    sinks.write_table(scoring.with_score(scoring.scored(counts)), scores_out)
    sinks.write_quarantine(rejects, quarantine_out, mode="overwrite")


def score_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole input topic into a folder; return the written scores."""
    work = new_work_dir(spark, "score_topic_batch")
    scores_out, quarantine_out = os.path.join(work, "scores"), os.path.join(work, "quarantine")
    score_records_batch(_records(spark, tables_dir), scores_out, quarantine_out)
    return spark.read.parquet(scores_out)


def daily_cumulative_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time score of each scored campaign at the end of every UTC day."""
    clicks = counted_clicks(decoded_records(spark, tables_dir)).withColumn(
        "day", event_time.utc_day("broker_ts"))
    return event_time.daily_cumulative_scores(clicks).select(
        "day", "campaign", "total_clicks", "fake_clicks", "clickFraud")


def score_jump_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    """Days on which a campaign's all-time score rose by more than the
    threshold (default 5 points) over the day before, for fraud monitoring."""
    return event_time.score_jumps(daily_cumulative_scores(spark, tables_dir), threshold)


def late_clicks_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, clicks whose broker time trails event time by over an hour."""
    decoded = decoded_records(spark, tables_dir).where(F.col("error").isNull())
    return event_time.late_clicks_per_campaign(decoded)


def event_time_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, approximate quantiles of broker time minus event time."""
    decoded = decoded_records(spark, tables_dir).where(F.col("error").isNull())
    return event_time.event_time_lag_quantiles(decoded)


def published_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the output topic once: campaign, published_at, partition, offset and clickFraud, null if deleted or malformed."""
    published = codec.decode_scores(topic.dedup_positions(tables.score_records(spark, tables_dir)))
    return published.select(F.col("key_text").alias("campaign"), F.col("timestamp").alias("published_at"), "partition", "offset", "clickFraud")


def clicks_with_published_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the score that was published for its campaign when it arrived."""
    clicks = counted_clicks(decoded_records(spark, tables_dir)).select(
        *topic.POSITION, F.col("broker_ts").alias("arrived_at"), F.col("campId").alias("campaign"), "isFake")
    return in_force.score_in_force(topic.dedup_positions(clicks), published_scores(spark, tables_dir))


CLICK_TABLE_COLUMNS = ["topic", "partition", "offset", "broker_ts", "cookie", "campId", "isFake", "timestamp"]


def _new_positions(rows: DataFrame, table: str) -> DataFrame:
    """Rows of ``rows`` (one per position) whose position ``table`` lacks.

    Only the part of the table inside each partition's offset range of the
    new rows is compared, and only positions cross the anti-join's shuffle.
    """
    spark = rows.sparkSession
    try:
        existing = spark.read.parquet(table).select(*topic.POSITION)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return rows
        raise
    ranges = rows.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    overlap = (existing.join(ranges, ["topic", "partition"])
               .where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
               .select(*topic.POSITION))
    return rows.join(overlap, topic.POSITION, "left_anti")


def merge_click_table(records: DataFrame, table: str, quarantine: str) -> None:
    """Ingest raw records into a typed click table keyed by record position.

    Decodable records are appended to ``table`` when their position is new;
    undecodable ones go to ``quarantine`` with raw value and reason, again only
    for new positions. Existing rows are never rewritten, so running again on
    the same or an overlapping input only adds new positions.
    """
    decoded = decode_keeping_value(records.select("topic", "partition", "offset", "timestamp", "key", "value"))
    decoded = decoded.persist()
    try:
        good = decoded.where(F.col("error").isNull()).select(*CLICK_TABLE_COLUMNS).dropDuplicates(topic.POSITION)
        bad = decoded.where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS).dropDuplicates(topic.POSITION)
        _new_positions(good, table).write.mode("append").parquet(table)
        _new_positions(bad, quarantine).write.mode("append").parquet(quarantine)
    finally:
        decoded.unpersist()


def decode_to_click_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the input topic into a new click table and return the table."""
    work = new_work_dir(spark, "decode_to_click_table")
    table, quarantine = os.path.join(work, "clicks"), os.path.join(work, "quarantine")
    merge_click_table(_records(spark, tables_dir), table, quarantine)
    return spark.read.parquet(table)
