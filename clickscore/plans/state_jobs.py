"""Jobs over the scorer's stored state and output: published scores, stored
counts and consumer commits.

Stored-state updates follow one rule: the new state is written to a new,
numbered folder in full, and only a committed folder counts as current, so
readers see the old or the new state and never a mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.functions.scores import fraud_ratio
from clickscore.operators import codec, in_force, scoring, topic
from clickscore.plans.topic_jobs import counted_clicks, published_scores, replay_safe_score
from clickscore.session import materialize, new_work_dir, stored
from clickscore.sources import tables, versioned
from clickscore.sources.versioned import batch_committed, commit_new_version, read_current_version

DEFAULT_APP_ID = "fraud-scorer"

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM click_records GROUP BY 1, 2
), apps AS (SELECT DISTINCT app_id FROM offset_commits),
latest AS (
  SELECT app_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM offset_commits GROUP BY 1, 2, 3
)
SELECT a.app_id, e.topic, e."partition", e.end_offset, l.committed,
       e.end_offset - coalesce(l.committed, 0) AS lag
FROM apps a CROSS JOIN ends e
LEFT JOIN latest l ON l.app_id = a.app_id AND l.topic = e.topic AND l."partition" = e."partition"
"""

OFFSET_RESET_REPORT_SQL = """
WITH d AS (SELECT DISTINCT app_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
w AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY app_id, topic, "partition"
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM d
)
SELECT app_id, topic, "partition", committed_at, previous_offset, committed_offset
FROM w WHERE committed_offset < previous_offset
"""

SCORE_TOPIC_DECODE_SQL = """
WITH parsed AS (
  SELECT "partition", "offset", decode(key) AS key_text, value,
         CASE WHEN value IS NULL OR NOT json_valid(decode(value)) THEN NULL ELSE decode(value) END AS v
  FROM score_records
), checked AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT'
                     AND json_type(v, '$.campaign') = 'VARCHAR'
                     AND json_type(v, '$.clickFraud') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false) AS ok
  FROM parsed
)
SELECT "partition", "offset", key_text,
       CASE WHEN ok THEN json_extract_string(v, '$.campaign') END AS campaign,
       CASE WHEN ok THEN CAST(json_extract(v, '$.clickFraud') AS DOUBLE) END AS clickFraud,
       CASE WHEN value IS NULL THEN 'deleted' WHEN NOT ok THEN 'malformed' END AS error
FROM checked
"""

SCORE_TOPIC_COMPACT_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM d
)
SELECT decode(key) AS campaign,
       CAST(json_extract(decode(value), '$.clickFraud') AS DOUBLE) AS clickFraud,
       "timestamp" AS published_at
FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

SCORE_RECONCILE_SQL = f"""
WITH published AS ({SCORE_TOPIC_COMPACT_SQL}),
expected AS (
  SELECT campaign, CAST(fake_clicks AS DOUBLE) / total_clicks AS expected
  FROM count_state WHERE fake_clicks >= 1
)
SELECT coalesce(p.campaign, e.campaign) AS campaign, p.clickFraud AS published, e.expected,
       CASE WHEN p.campaign IS NULL THEN 'unpublished'
            WHEN e.campaign IS NULL THEN 'unexpected'
            WHEN abs(p.clickFraud - e.expected) <= 1e-9 * abs(e.expected) THEN 'match'
            ELSE 'mismatch' END AS status
FROM published p FULL OUTER JOIN expected e ON p.campaign = e.campaign
"""

CAMPAIGN_COUNTS_UPSERT_SQL = """
WITH batch AS (
  SELECT campId AS campaign, count(*) AS total_clicks, count(*) FILTER (WHERE isFake) AS fake_clicks
  FROM click_log WHERE campId IS NOT NULL GROUP BY campId
)
SELECT coalesce(s.campaign, b.campaign) AS campaign,
       CAST(coalesce(s.total_clicks, 0) + coalesce(b.total_clicks, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(s.fake_clicks, 0) + coalesce(b.fake_clicks, 0) AS BIGINT) AS fake_clicks
FROM count_state s FULL OUTER JOIN batch b ON s.campaign = b.campaign
"""

PUBLISHED_SCORE_HISTORY_SQL = f"""
WITH decoded AS (
  SELECT DISTINCT d.key_text AS campaign, r."timestamp" AS published_at, d."partition", d."offset", d.clickFraud
  FROM ({SCORE_TOPIC_DECODE_SQL}) d JOIN score_records r USING ("partition", "offset")
), counting AS (
  SELECT campaign, published_at, clickFraud FROM decoded
  QUALIFY row_number() OVER (PARTITION BY campaign, published_at ORDER BY "partition" DESC, "offset" DESC) = 1
), marked AS (
  SELECT *, lead(published_at) OVER w AS next_at, row_number() OVER w = 1 OR clickFraud IS DISTINCT FROM lag(clickFraud) OVER w AS begins
  FROM counting WINDOW w AS (PARTITION BY campaign ORDER BY published_at)
), runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY campaign ORDER BY published_at) AS run FROM marked)
SELECT campaign, any_value(clickFraud) AS clickFraud, min(published_at) AS valid_from, arg_max_null(next_at, published_at) AS valid_to, count(*) AS records
FROM runs WHERE clickFraud IS NOT NULL GROUP BY campaign, run
"""


def score_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every output record parsed into campaign and score, or a reason."""
    records = tables.score_records(spark, tables_dir)
    return codec.decode_scores(records.select("partition", "offset", "timestamp", "key", "value")).select(
        "partition", "offset", "key_text", "campaign", "clickFraud", "error")


def score_topic_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published score per campaign, honouring deletion markers."""
    records = tables.score_records(spark, tables_dir)
    decoded = codec.decode_scores(records.select("partition", "offset", "timestamp", "key", "value"),
                                  lenient_score=True)
    return topic.latest_scores(decoded)


def score_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published score against the score implied by the stored counts.

    A campaign counts as published when compaction keeps a row for it, even if
    that row's score could not be parsed.
    """
    published = score_topic_compact(spark, tables_dir).select(
        "campaign", F.col("clickFraud").alias("published"), F.lit(True).alias("_p"))
    state = tables.count_state(spark, tables_dir)
    expected = scoring.scored(state).select(
        "campaign", fraud_ratio("fake_clicks", "total_clicks").alias("expected"), F.lit(True).alias("_e"))
    both = published.join(expected, "campaign", "full_outer")
    close = F.abs(F.col("published") - F.col("expected")) <= F.lit(1e-9) * F.abs(F.col("expected"))
    status = (F.when(F.col("_p").isNull(), F.lit("unpublished"))
              .when(F.col("_e").isNull(), F.lit("unexpected"))
              .when(close, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("campaign", "published", "expected", status.alias("status"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and partition: resume position and records left."""
    return topic.consumer_lag(tables.offset_commits(spark, tables_dir), tables.click_records(spark, tables_dir))


def offset_reset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved an application's read position backwards."""
    return topic.offset_resets(tables.offset_commits(spark, tables_dir))


def upsert_counts(spark: SparkSession, state_dir: str, new_clicks: DataFrame) -> str:
    """Merge a batch of clicks into the stored counts under ``state_dir``.

    Versions are immutable folders. The merged counts are written in full as a
    new version; only after that write committed is a small commit record for
    it written, and readers take the newest committed version, so the change
    is all or nothing. Returns the new version's path.
    """
    current = read_current_version(spark, state_dir)
    delta = scoring.campaign_counts(new_clicks)
    merged = scoring.merge_counts(spark.read.parquet(current), delta) if current else delta
    return commit_new_version(spark, state_dir, merged)


def merge_batch_counts(spark: SparkSession, state_dir: str, clicks: DataFrame, batch: int) -> str | None:
    """Add one stream batch's clicks to the versioned counts, once: a batch
    that is already recorded (a replay after a failure) changes nothing."""
    return add_batch_counts(spark, state_dir, scoring.campaign_counts(clicks), batch)


def add_batch_counts(spark: SparkSession, state_dir: str, delta: DataFrame, batch: int) -> str | None:
    """As ``merge_batch_counts``, for clicks that are counted already."""
    if batch_committed(spark, state_dir, batch):
        return None
    current = read_current_version(spark, state_dir)
    merged = scoring.merge_counts(spark.read.parquet(current), delta) if current else delta
    return commit_new_version(spark, state_dir, merged, batch)


def campaign_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all of click_log into a copy of the stored counts and return the
    new stored counts."""
    state_dir = os.path.join(new_work_dir(spark, "campaign_counts_upsert"), "counts")
    commit_new_version(spark, state_dir, tables.count_state(spark, tables_dir))
    path = upsert_counts(spark, state_dir, tables.click_log(spark, tables_dir))
    return spark.read.parquet(path)


def resume_positions(commits: DataFrame, records: DataFrame, app_id: str) -> DataFrame:
    """Per topic and partition of the export, where ``app_id`` resumes: its
    latest commit, or 0 where it never committed."""
    parts = records.select("topic", "partition").distinct()
    latest = topic.latest_commits(commits, app_id).select("topic", "partition", "committed")
    return parts.join(latest, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("committed", F.lit(0)).cast("bigint").alias("position"))


#: Topic partitions whose positions are broadcast.
MOST_POSITIONS = 100_000


def spread_positions(positions: DataFrame) -> DataFrame:
    """``positions`` to be broadcast if there are at most ``MOST_POSITIONS``, so that payloads
    are not shuffled to find them; beyond that Spark plans the join."""
    return F.broadcast(positions) if positions.limit(MOST_POSITIONS + 1).count() <= MOST_POSITIONS else positions


def resume_scores(state: DataFrame, commits: DataFrame, records: DataFrame, app_id: str = DEFAULT_APP_ID):
    """New counts and read positions after a stop.

    Records at or past the resume position of their partition are decoded and
    counted (whole repeats count) and added to the stored counts. Returns (new
    counts, new positions).
    """
    positions = materialize(resume_positions(commits, records, app_id))
    fresh = records.join(spread_positions(positions), ["topic", "partition"]).where(F.col("offset") >= F.col("position")).drop("position")
    decoded = codec.decode_clicks(fresh.withColumnRenamed("timestamp", "broker_ts")
                                  .select("topic", "partition", "offset", "value"))
    merged = scoring.merge_counts(state, scoring.campaign_counts(counted_clicks(decoded)))
    ends = topic.end_offsets(records)
    new_positions = positions.join(ends, ["topic", "partition"]).select(
        F.lit(app_id).alias("app_id"), "topic", "partition",
        F.greatest("position", "end_offset").alias("committed_offset"))
    return merged, new_positions


def score_resume(spark: SparkSession, tables_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Restart scoring after a stop: counts past the last commits added to the
    stored counts, the new counts and positions committed together, scored campaigns returned."""
    merged, positions = resume_scores(tables.count_state(spark, tables_dir),
                                      tables.offset_commits(spark, tables_dir),
                                      tables.click_records(spark, tables_dir), app_id)
    state_dir = new_work_dir(spark, "score_resume")
    written = {"counts": versioned.write_part(merged, state_dir, "counts"),
               "positions": versioned.write_part(positions.withColumn("committed_at", F.current_timestamp()), state_dir, "positions")}
    versioned.commit(spark, state_dir, replace=written)
    return scoring.with_score(scoring.scored(spark.read.parquet(written["counts"])))


def published_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a table of the scores that were in force for each campaign, from when until when, and return it."""
    out = os.path.join(new_work_dir(spark, "published_score_history"), "history")
    in_force.score_periods(published_scores(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def score_corrections(right: DataFrame, records: DataFrame) -> DataFrame:
    """campaign, published, clickFraud for campaigns whose latest record in the output topic is not ``right`` (campaign, clickFraud).

    published is the score that the topic has now, null if there is none or it is malformed;
    clickFraud the right one, null where the campaign should have none.
    """
    decoded = codec.decode_scores(records.select("partition", "offset", "timestamp", "key", "value"))
    now = topic.latest_scores(decoded).select("campaign", F.col("clickFraud").alias("published"), F.lit(True).alias("_there"))
    close = F.abs(F.col("published") - F.col("clickFraud")) <= F.abs(F.col("clickFraud")) * 1e-9
    return (now.join(right.select("campaign", "clickFraud"), "campaign", "full_outer")
            .where(~F.coalesce(close, F.lit(False))).select("campaign", "published", "clickFraud"))


def repair_score_topic(right: DataFrame, records: DataFrame, target: str, topic_name: str = "scores") -> DataFrame:
    """Append the ``score_corrections`` of an output topic to the folder ``target`` as new records, and return them.

    The new records follow all of ``records`` in time and offset; offsets may have gaps.
    ``topic_name`` is used if ``records`` is empty. Without corrections nothing is written.
    """
    corrections = stored(score_corrections(right, records), "repair_score_topic")
    if corrections.isEmpty():
        return corrections
    end = records.agg(F.coalesce(F.max("topic"), F.lit(topic_name)).alias("topic"), (F.coalesce(F.max("partition"), F.lit(0)) + 1).alias("partitions"),
                      (F.coalesce(F.max("offset"), F.lit(-1)) + 1).alias("offset"), F.max("timestamp").alias("last")).first()
    after = F.greatest(F.current_timestamp(), F.lit(end["last"]).cast("timestamp") + F.expr("interval 1 millisecond"))
    key = F.col("campaign").cast("binary")
    corrections.select(
        F.lit(end["topic"]).alias("topic"), F.pmod(F.hash("campaign"), F.lit(end["partitions"])).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + end["offset"]).alias("offset"), after.alias("timestamp"), F.lit(0).alias("timestampType"),
        key.alias("key"), F.when(F.col("clickFraud").isNotNull(), codec.score_json().cast("binary")).alias("value"),
    ).write.mode("append").parquet(target)
    return corrections


def score_topic_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what makes the output topic hold the right score of every campaign again, after clicks were lost or counted twice."""
    target = os.path.join(new_work_dir(spark, "score_topic_repair"), "records")
    return repair_score_topic(replay_safe_score(spark, tables_dir), tables.score_records(spark, tables_dir), target)
