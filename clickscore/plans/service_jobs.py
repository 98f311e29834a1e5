"""Jobs of the scoring application that keep several stored tables in step.

What an application stores belongs together: its counts, the positions up to which
it counted, the scores it published, the clicks it has and the records it could not
decode. Each job here writes all its tables first and then names them in one
commit, so a crash at any point counts nothing twice and loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import codec, scoring, topic
from clickscore.plans.publish_jobs import SCORE_SCHEMA
from clickscore.plans.state_jobs import DEFAULT_APP_ID, resume_positions, score_topic_compact, spread_positions
from clickscore.plans.topic_jobs import counted_clicks, decode_keeping_value
from clickscore.session import materialize, new_work_dir, stored
from clickscore.sources import tables, versioned

#: Offsets of a partition that one run reads at most. A longer backlog takes several runs.
MOST_OFFSETS = 50_000_000


def counts_once(records: DataFrame) -> DataFrame:
    """Campaign counts of raw records, each position once. Records that cannot be decoded or lack a campaign are skipped."""
    clicks = counted_clicks(codec.decode_clicks(records.select("topic", "partition", "offset", "value")))
    return scoring.campaign_counts(topic.dedup_positions(clicks.select("topic", "partition", "offset", "campId", "isFake")))


def run_service(records: DataFrame, state_dir: str, counts: DataFrame, positions: DataFrame, most_offsets: int = MOST_OFFSETS) -> bool:
    """One run of the scoring application; returns whether there were new records.

    It goes on from the last commit in ``state_dir``, or on the first start from ``counts`` and
    ``positions`` (topic, partition, position; others start at 0). Records from there on are
    counted and the scores of all campaigns among them published. One commit then holds the
    new counts, the new positions and the published records. Without new records there is no commit.
    """
    spark = records.sparkSession
    known = versioned.current_tables(spark, state_dir)
    counts, positions = known.get("counts", counts), known.get("positions", positions)
    start = spread_positions(positions)
    ahead = F.col("offset") >= F.coalesce("position", F.lit(0))
    span = (records.select("topic", "partition", "offset").join(start, ["topic", "partition"], "left").where(ahead)
            .groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .select("topic", "partition", "first", F.least("last", F.col("first") + most_offsets - 1).alias("last")))
    span = materialize(span)
    if span.isEmpty():
        return False
    fresh = records.join(spread_positions(span), ["topic", "partition"]).where(F.col("offset").between(F.col("first"), F.col("last")))
    both = (counts.select("campaign", "total_clicks", "fake_clicks", F.lit(False).alias("updated"))
            .unionByName(counts_once(fresh).withColumn("updated", F.lit(True))))
    merged = both.groupBy("campaign").agg(F.sum("total_clicks").alias("total_clicks"), F.sum("fake_clicks").alias("fake_clicks"),
                                          F.bool_or("updated").alias("updated"))
    counts_part = versioned.write_part(merged, state_dir, "counts")
    updates = scoring.to_scores(scoring.scored(spark.read.parquet(counts_part).where("updated")))
    reached = (positions.select("topic", "partition", "position")
               .unionByName(span.select("topic", "partition", (F.col("last") + 1).alias("position")))
               .groupBy("topic", "partition").agg(F.max("position").alias("position")))
    run = F.lit(known["published"].agg(F.max("run")).first()[0] + 1 if "published" in known else 1)
    published = codec.encode_scores(updates, as_binary=True).withColumn("run", run.cast("long"))
    versioned.commit(spark, state_dir, replace={"counts": counts_part, "positions": versioned.write_part(reached, state_dir, "positions")},
                     add={"published": versioned.write_part(published, state_dir, "published")})
    return True


def scoring_service_restart(spark: SparkSession, tables_dir: str, app_id: str = DEFAULT_APP_ID, most_offsets: int = MOST_OFFSETS) -> DataFrame:
    """Restart the scoring application until it has caught up; then the output topic, one row per campaign.

    campaign, clickFraud, updated: the score that a run published last, or where none did, the one that
    the topic held before.
    """
    state_dir = new_work_dir(spark, "scoring_service_restart")
    first = topic.latest_commits(tables.offset_commits(spark, tables_dir), app_id).withColumnRenamed("committed", "position")
    while run_service(tables.click_records(spark, tables_dir), state_dir, tables.count_state(spark, tables_dir), first, most_offsets):
        pass
    before = score_topic_compact(spark, tables_dir).select("campaign", "clickFraud", F.lit(False).alias("updated"))
    published = versioned.current_tables(spark, state_dir).get("published")
    if published is None:
        return before
    last = published.groupBy("key").agg(F.from_json(codec.payload_text(F.max_by("value", "run")), SCORE_SCHEMA).alias("score"))
    now = last.select("score.campaign", "score.clickFraud", F.lit(True).alias("updated"))
    return now.unionByName(before.join(now, "campaign", "left_anti"))


def rebuild_counts(records: DataFrame, positions: DataFrame, state_dir: str) -> DataFrame:
    """Count the topic again up to ``positions`` (topic, partition, position) and replace the
    counts stored in ``state_dir`` in one step. Returns every campaign's new counts, and how far the stored ones were above them."""
    spark = records.sparkSession
    counted = records.join(spread_positions(positions), ["topic", "partition"]).where(F.col("offset") < F.col("position"))
    before = versioned.current_tables(spark, state_dir)["counts"]
    kinds = ("total", "fake")
    both = (counts_once(counted).select("campaign", *(F.col(f"{k}_clicks") for k in kinds), *(F.lit(0).cast("long").alias(f"{k}_stored") for k in kinds))
            .unionByName(before.select("campaign", *(F.lit(0).cast("long").alias(f"{k}_clicks") for k in kinds),
                                       *(F.col(f"{k}_clicks").alias(f"{k}_stored") for k in kinds))))
    rebuilt = stored(both.groupBy("campaign").agg(*(F.sum(f"{k}_clicks").alias(f"{k}_clicks") for k in kinds),
                                                  *((F.sum(f"{k}_stored") - F.sum(f"{k}_clicks")).alias(f"{k}_diff") for k in kinds)), "rebuild_counts")
    counts = rebuilt.where("total_clicks > 0").select("campaign", "total_clicks", "fake_clicks")
    versioned.commit(spark, state_dir, replace={"counts": versioned.write_part(counts, state_dir, "counts")})
    return rebuilt


def count_state_rebuild(spark: SparkSession, tables_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Rebuild a copy of the stored counts from the input topic, and show which campaigns were counted wrongly.

    A difference above 0 means clicks that were counted twice, one below 0 clicks that were lost.
    """
    state_dir = new_work_dir(spark, "count_state_rebuild")
    versioned.commit(spark, state_dir, replace={"counts": versioned.write_part(tables.count_state(spark, tables_dir), state_dir, "counts")})
    records = tables.click_records(spark, tables_dir)
    return rebuild_counts(records, resume_positions(tables.offset_commits(spark, tables_dir), records, app_id), state_dir)


CLICK_COLUMNS = [*topic.POSITION, "broker_ts", *codec.CLICK_FIELDS]
RAW_COLUMNS = [*topic.POSITION, "broker_ts", "key", "value", "error"]
FLAG_WORDS = {"yes": True, "t": True, "no": False, "f": False}


def _add_clicks(clicks: DataFrame, state_dir: str) -> dict[str, str]:
    """Write the counts of a state folder with ``clicks`` added, to be committed with them."""
    known = versioned.current_tables(clicks.sparkSession, state_dir)
    delta = scoring.campaign_counts(clicks)
    return {"counts": versioned.write_part(scoring.merge_counts(known["counts"], delta) if known else delta, state_dir, "counts")}


def ingest(records: DataFrame, state_dir: str, flag_words: dict[str, bool] | None = None) -> None:
    """Add raw records to the tables clicks, quarantine and counts, each position once, whatever was ingested before."""
    known = versioned.current_tables(records.sparkSession, state_dir)
    decoded = topic.dedup_positions(decode_keeping_value(records.select(*topic.POSITION, "timestamp", "key", "value"), flag_words=flag_words)
                                    .withColumn("key", F.when(F.col("error").isNotNull(), F.col("key"))))
    for table in ("clicks", "quarantine") if known else ():
        decoded = decoded.join(known[table].select(*topic.POSITION), topic.POSITION, "left_anti")
    decoded = stored(decoded, "ingest")
    if decoded.isEmpty():
        return
    clicks = versioned.write_part(decoded.where("error is null").select(*CLICK_COLUMNS), state_dir, "clicks")
    quarantine = versioned.write_part(decoded.where("error is not null").select(*RAW_COLUMNS), state_dir, "quarantine")
    versioned.commit(records.sparkSession, state_dir, replace=_add_clicks(decoded.where("error is null"), state_dir),
                     add={"clicks": clicks, "quarantine": quarantine})


def reprocess_quarantine(spark: SparkSession, state_dir: str, flag_words: dict[str, bool]) -> DataFrame:
    """Decode the quarantined records of a state folder again with more words accepted for the fake flag.

    Recovered clicks move to the click table and the counts; the others stay in quarantine.
    All three change in one commit, and only if there is a recovered click. Returns all
    records that were quarantined, decoded, with ``error`` null where recovered.
    """
    again = stored(decode_keeping_value(versioned.current_tables(spark, state_dir)["quarantine"].drop("error")
                                        .withColumnRenamed("broker_ts", "timestamp"), flag_words=flag_words), "reprocess_quarantine")
    recovered = again.where("error is null")
    if not recovered.isEmpty():
        left = versioned.write_part(again.where("error is not null").select(*RAW_COLUMNS), state_dir, "quarantine")
        versioned.commit(spark, state_dir, replace=_add_clicks(recovered, state_dir) | {"quarantine": left},
                         add={"clicks": versioned.write_part(recovered.select(*CLICK_COLUMNS), state_dir, "clicks")})
    return again.select(*topic.POSITION, *codec.CLICK_FIELDS, "error")


def quarantine_reprocess(spark: SparkSession, tables_dir: str, flag_words: dict[str, bool] | None = None) -> DataFrame:
    """Ingest the input topic, then give its quarantined records a second chance with ``flag_words`` (by default ``FLAG_WORDS``)."""
    state_dir = os.path.join(new_work_dir(spark, "quarantine_reprocess"), "state")
    ingest(tables.click_records(spark, tables_dir), state_dir)
    return reprocess_quarantine(spark, state_dir, FLAG_WORDS if flag_words is None else flag_words)
