"""Record-level operators for exported topics: positions, repeats, offsets and
commit logs.

A record's position is (topic, partition, offset). An export may hold a record
more than once (a replayed export); copies at one position are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POSITION = ["topic", "partition", "offset"]


def dedup_positions(records: DataFrame) -> DataFrame:
    """One row per position. Copies are identical, so any one serves.

    A hash aggregate on whole rows keeps one copy per task before the shuffle
    and one per position after it, without sorting payloads.
    """
    return records.distinct()


def partition_offset_report(records: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, range, offsets missing inside the
    range, repeated rows and the time span."""
    per_position = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("ts_min"),
        F.max("timestamp").alias("ts_max"),
    )
    report = per_position.groupBy("partition").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts_min").alias("first_ts"),
        F.max("ts_max").alias("last_ts"),
    )
    return report.select(
        "partition", "records", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("records") - F.col("distinct_offsets")).alias("repeated_rows"),
        "first_ts", "last_ts",
    )


def latest_commits(commits: DataFrame, app_id: str | None = None) -> DataFrame:
    """Each application's latest commit per topic and partition: the greatest
    commit time, ties going to the larger offset. A reset counts like any
    other commit, so the position can fall over time.

    ``max_by`` over a struct is a partial aggregate: no group is ever sorted
    or held whole.
    """
    if app_id is not None:
        commits = commits.where(F.col("app_id") == F.lit(app_id))
    latest = commits.groupBy("app_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_last"))
    return latest.select("app_id", "topic", "partition",
                         F.col("_last.committed_offset").alias("committed"),
                         F.col("_last.committed_at").alias("committed_at"))


def end_offsets(records: DataFrame) -> DataFrame:
    """Per topic and partition, the next offset after the greatest one held."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """For every application and every partition of the export: where it would
    resume and how many records it has left.

    Every application is paired with every partition. Both lists are small
    aggregates (applications and partitions, not records); the application
    list is counted first and broadcast only when it is within
    ``broadcast_limit``, otherwise Spark plans the pairing itself.
    """
    apps = commits.select("app_id").distinct()
    ends = end_offsets(records)
    if apps.count() <= broadcast_limit:
        apps = F.broadcast(apps)
    grid = ends.crossJoin(apps)
    latest = latest_commits(commits).select("app_id", "topic", "partition", "committed")
    lag = grid.join(latest, ["app_id", "topic", "partition"], "left")
    return lag.select(
        "app_id", "topic", "partition", "end_offset", "committed",
        (F.col("end_offset") - F.coalesce(F.col("committed"), F.lit(0))).alias("lag"),
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved an application's position backwards.

    Whole repeated rows count once. Within an application, topic and partition
    the commits are ordered by time, then offset, and each is compared with the
    one before it.
    """
    distinct = commits.select("app_id", "topic", "partition", "committed_offset", "committed_at").distinct()
    w = Window.partitionBy("app_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    with_prev = distinct.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return with_prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "app_id", "topic", "partition", "committed_at", "previous_offset", "committed_offset")


def latest_scores(decoded_scores: DataFrame) -> DataFrame:
    """The latest score record per key, honouring deletion markers.

    The latest record has the greatest timestamp, ties going to the greater
    partition, then offset. A key whose latest record is a deletion has no row.
    """
    ranked = decoded_scores.groupBy("key_text").agg(
        F.max(F.struct(
            F.col("timestamp"), F.col("partition"), F.col("offset"),
            F.col("error"), F.col("clickFraud"),
        )).alias("_last"))
    return ranked.where(F.col("_last.error").isNull() | (F.col("_last.error") != "deleted")).select(
        F.col("key_text").alias("campaign"),
        F.col("_last.clickFraud").alias("clickFraud"),
        F.col("_last.timestamp").alias("published_at"),
    )
