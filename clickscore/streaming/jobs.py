"""Structured Streaming jobs of the scorer.

All-time counts live in Spark's checkpointed state store: there is no
window, watermark or expiry, so the state is two longs per campaign. A restart
on the same checkpoint continues the counts and the read positions; choose the
state store provider (RocksDB for many campaigns) and the shuffle partition
count before the first start, as both are fixed by the checkpoint.

Update-mode outputs go through ``foreachBatch`` into ``batch_id=N`` folders
that a replayed batch replaces, so re-running a batch after a failure never
changes what a reader sees. Every ``start_*`` function returns the running
``StreamingQuery``; pass ``trigger={"availableNow": True}`` for scheduled runs
that stop once the available input is processed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickscore.functions.timestamps import parse_event_time
from clickscore.operators import codec, scoring
from clickscore.operators.campaigns import score_changelog
from clickscore.operators.once import with_column_once
from clickscore.plans.publish_jobs import fan_out
from clickscore.plans.state_jobs import add_batch_counts, merge_batch_counts
from clickscore.plans.topic_jobs import counts_and_rejects
from clickscore.session import ROCKSDB_PROVIDER
from clickscore.sources import sinks
from clickscore.sources.versioned import batch_committed, read_current_version

AVAILABLE_NOW = {"availableNow": True}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, with
    checkpointed changelogs); set before a query's first start."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None = None):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, folder, batch_id)
    return write


def start_record_copy(records: DataFrame, checkpoint: str, folder: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copy raw records unchanged to a Parquet folder. The file sink's log
    makes the copy exactly-once across restarts."""
    return (_writer(records, checkpoint, trigger).format("parquet").option("path", folder)
            .outputMode("append").start())


def start_click_publisher(clicks: DataFrame, checkpoint: str, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish clicks as they arrive as keyless JSON records, in the trigger that
    reads them. The file sink's log lets readers of the folder find each click once,
    also after a stop in the middle of a trigger. ``seq`` is kept beside the record."""
    records = codec.encode_clicks(clicks).select("seq", F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value"))
    return _writer(records, checkpoint, trigger).format("parquet").option("path", folder).outputMode("append").start()


def start_running_counts(clicks: DataFrame, checkpoint: str, folder: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time total and fake counts per campaign; each trigger writes
    the campaigns whose counts changed."""
    counts = scoring.campaign_counts(clicks)
    return (_writer(counts, checkpoint, trigger).outputMode("update")
            .foreachBatch(_batch_writer(folder)).start())


def score_updates(clicks: DataFrame) -> DataFrame:
    """Per trigger: campaign and current score for every scored campaign whose
    counts changed (update mode), even when the score is unchanged."""
    return scoring.to_scores(scoring.scored(scoring.campaign_counts(clicks)))


def start_score_updates(clicks: DataFrame, checkpoint: str, folder: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write each trigger's score updates as keyed JSON records per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(codec.encode_scores(batch, as_binary=True), folder, batch_id)
    return (_writer(score_updates(clicks), checkpoint, trigger).outputMode("update")
            .foreachBatch(write).start())


def start_topic_scorer(records: DataFrame, checkpoint_root: str, topic_folder: str | None, quarantine_folder: str,
                       console_folder: str | None = None, print_updates: bool = True, on_error: str = "keep",
                       trigger: dict | None = None, kafka: dict[str, str] | None = None) -> StreamingQuery:
    """Score campaigns continuously from the raw input topic.

    Each trigger reads and parses its records once, with a fixed click schema. In
    ``keep`` mode undecodable records go to the quarantine with their reason; in
    ``fail`` mode the query stops at the first one. The trigger's counts are merged
    into the all-time counts, and for every scored campaign whose counts changed a
    record keyed by campaign with a JSON value goes to the topic folder and the
    console, from one computation. With ``kafka`` options the updates also go to a
    Kafka topic (at least once, keyed by campaign).

    Counts and read positions are kept under ``checkpoint_root``. A trigger that is
    repeated after a crash is counted once, and replaces what it wrote before.
    """
    counts_dir = f"{checkpoint_root}/counts"

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta, rejects = counts_and_rejects(batch, on_error)
        if on_error == "keep":
            every_copy = rejects.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")
            sinks.write_batch(every_copy, quarantine_folder, batch_id)
        add_batch_counts(spark, counts_dir, delta, batch_id)
        counts = spark.read.parquet(read_current_version(spark, counts_dir))
        changed = counts.join(delta.select("campaign"), "campaign", "left_semi")
        fan_out(scoring.to_scores(scoring.scored(changed)), batch_id, topic_folder, console_folder, print_updates, kafka)

    return _writer(records, f"{checkpoint_root}/scores", trigger).foreachBatch(score).start()


def hourly_share_stream(records: DataFrame, watermark: str = "2 hours",
                        parse_partitions: int | None = None) -> DataFrame:
    """Hourly fraud share per campaign by event time. The watermark trails the
    greatest event time seen; an hour is emitted once the watermark passes its
    end, and clicks older than the watermark are dropped."""
    decoded = codec.decode_clicks(records.withColumnRenamed("timestamp", "broker_ts"),
                                  stream_partitions=parse_partitions)
    keyed = scoring.key_by_campaign(decoded.where(F.col("error").isNull()))
    timed = (with_column_once(keyed, "event", parse_event_time("timestamp"))
             .where(F.col("event").isNotNull())
             .withWatermark("event", watermark))
    hourly = timed.groupBy(F.window("event", "1 hour").alias("w"), "campaign").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("isFake")).alias("fake_clicks"))
    return hourly.select(
        "campaign", F.col("w.start").alias("hour"), "clicks", "fake_clicks",
        (F.col("fake_clicks") / F.col("clicks")).cast("double").alias("share"))


def start_hourly_share(records: DataFrame, checkpoint: str, folder: str, watermark: str = "2 hours",
                       trigger: dict | None = None, parse_partitions: int | None = None) -> StreamingQuery:
    """Append closed hours to a Parquet folder."""
    return (_writer(hourly_share_stream(records, watermark, parse_partitions), checkpoint, trigger).format("parquet")
            .option("path", folder).outputMode("append").start())


def start_changelog(clicks: DataFrame, checkpoint: str, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """The score after each click, from a campaign's first fake click on, as a
    stream. Clicks must arrive in seq order across triggers; within a trigger
    their order does not matter.

    Each trigger's changelog goes on from the counts of those before it, which are
    kept beside the checkpoint, and runs per block of a campaign's clicks, so no
    task holds a whole campaign. It is written to its own ``batch_id=N`` folder. A
    trigger that is repeated after a crash replaces its folder and is counted once.
    """
    counts_dir = f"{checkpoint}/counts"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, counts_dir, batch_id):
            return
        current = read_current_version(spark, counts_dir)
        before = spark.read.parquet(current) if current else None
        sinks.write_batch(score_changelog(batch, before=before), folder, batch_id)
        merge_batch_counts(spark, counts_dir, batch, batch_id)

    return _writer(clicks, checkpoint, trigger).foreachBatch(add).start()


#: Offsets of a partition that share one state, a bit for each.
SEEN_OFFSETS = 1 << 15
UNIQUE_CLICK_SCHEMA = "topic string, partition int, offset long, campId string, isFake boolean"


def _first_sight_step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the records of one block of offsets that were never seen."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(SEEN_OFFSETS, np.uint8)
    for chunk in batches:
        chunk = chunk.drop_duplicates("offset")
        place = chunk["offset"].to_numpy(np.int64) % SEEN_OFFSETS
        fresh = chunk[seen[place] == 0]
        seen[place] = 1
        yield fresh[["topic", "partition", "offset", "campId", "isFake"]]
    state.update((np.packbits(seen).tobytes(),))


def first_sight_clicks(clicks: DataFrame) -> DataFrame:
    """Decoded clicks with each (topic, partition, offset) passed on once, in a
    stream; a replayed record is dropped however late it comes. State and groups
    are per block of offsets, so neither grows with a partition: a block takes
    4 KB, whichever of its records were passed on."""
    block = F.floor(F.col("offset") / SEEN_OFFSETS).alias("block")
    narrow = clicks.select("topic", "partition", block, "offset", "campId", "isFake")
    return narrow.groupBy("topic", "partition", "block").applyInPandasWithState(
        _first_sight_step, UNIQUE_CLICK_SCHEMA, "seen binary", "append", GroupStateTimeout.NoTimeout)


def start_replay_safe_scorer(records: DataFrame, checkpoint: str, counts_dir: str, trigger: dict | None = None,
                             parse_partitions: int | None = None) -> StreamingQuery:
    """Count each record position once, continuously, into versioned counts.

    Records are decoded; countable clicks pass the first-sight filter; each
    micro-batch's counts are merged into the versioned count table under
    ``counts_dir``, recorded with the batch id so that a replayed batch is not
    merged twice. Scores are read from the current version.
    """
    decoded = codec.decode_clicks(records.withColumnRenamed("timestamp", "broker_ts"),
                                  stream_partitions=parse_partitions)
    clicks = first_sight_clicks(decoded.where(F.col("error").isNull() & F.col("campId").isNotNull()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch_counts(batch.sparkSession, counts_dir, batch, batch_id)

    return _writer(clicks, checkpoint, trigger).outputMode("append").foreachBatch(merge).start()


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger; re-raise failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
