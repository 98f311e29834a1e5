"""Which published score was in force for a campaign, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.session import stored

#: Seconds of the time blocks that an as-of join is cut into.
BLOCK_SECONDS = 600


def _block(time: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def score_in_force(clicks: DataFrame, scores: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``clicks`` (campaign, arrived_at, more) with clickFraud and published_at of the
    last of ``scores`` (campaign, published_at, partition, offset, clickFraud) at or before
    arrived_at. Scores of one time follow each other by partition and offset. Both are null
    before a campaign's first score, and while its last one is null.

    Clicks and scores are cut into blocks of time, so that a busy campaign is spread over many
    tasks. Each block with clicks is given the last score before it, found among one row per
    campaign and block; the rest is a running last value within the block.
    """
    clicks = clicks.select("campaign", _block("arrived_at", block_seconds).alias("_block"), F.struct(*clicks.columns).alias("_click"))
    score = F.struct("published_at", "partition", "offset", "clickFraud")
    scores = scores.select("campaign", _block("published_at", block_seconds).alias("_block"), score.alias("_score"))
    ends = scores.groupBy("campaign", "_block").agg(F.max("_score").alias("_score"))
    asked = clicks.select("campaign", "_block").distinct().withColumn("_asked", F.lit(True))
    before = Window.partitionBy("campaign").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.join(asked, ["campaign", "_block"], "full_outer")
               .select("campaign", "_block", "_asked", F.last("_score", ignorenulls=True).over(before).alias("_score"))
               .where("_asked and _score is not null").drop("_asked"))
    events = scores.unionByName(carried).unionByName(clicks, allowMissingColumns=True)
    until = (Window.partitionBy("campaign", "_block")
             .orderBy(F.coalesce("_score.published_at", "_click.arrived_at"), F.col("_click").isNotNull(), "_score")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = events.withColumn("_score", F.last("_score", ignorenulls=True).over(until)).where("_click is not null")
    return known.select("_click.*", "_score.clickFraud", F.when(F.col("_score.clickFraud").isNotNull(), F.col("_score.published_at")).alias("published_at"))


def score_periods(scores: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """campaign, clickFraud, valid_from, valid_to and records for every period in which a score stayed the same.

    ``scores`` are published records (campaign, published_at, partition, offset, clickFraud); repeated
    ones change nothing, and of several at one time the last by partition and offset counts. A
    null score ends a period and begins none. records is the number of counting records in the period.

    Records are cut into blocks of time, as in ``score_in_force``. Each block gets the last record
    before it and the number of earlier records, which shows where periods begin. A period ends
    where the campaign's next one begins, in its block or in the next block that has a beginning.
    """
    last = F.max(F.struct("partition", "offset", "clickFraud")).alias("_last")
    counting = stored(scores.groupBy("campaign", "published_at").agg(last).select(
        "campaign", _block("published_at", block_seconds).alias("_block"), "published_at", "_last.clickFraud"), "score_periods")
    blocks = counting.groupBy("campaign", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("published_at", "clickFraud")).alias("_end"))
    by_block = Window.partitionBy("campaign").orderBy("_block")
    blocks = blocks.select(
        "campaign", "_block", F.sum("_n").over(Window.partitionBy("campaign")).alias("_all"),
        (F.sum("_n").over(by_block) - F.col("_n")).alias("_earlier"), F.lag("_end").over(by_block).alias("_carried"))
    inside = Window.partitionBy("campaign", "_block").orderBy("published_at")
    before = F.coalesce(F.lag(F.struct("published_at", "clickFraud")).over(inside), "_carried")
    numbered = counting.join(blocks, ["campaign", "_block"]).select(
        "campaign", "_block", "published_at", "clickFraud", "_all", before.alias("_before"),
        (F.col("_earlier") + F.row_number().over(inside)).alias("_number"))
    same = F.col("_before").isNotNull() & F.col("_before.clickFraud").eqNullSafe(F.col("clickFraud"))
    begins = stored(numbered.where(~same).drop("_before"), "score_periods")
    begin = F.struct("published_at", "_number")
    later = begins.groupBy("campaign", "_block").agg(F.min(begin).alias("_first")).select(
        "campaign", "_block", F.lead("_first").over(by_block).alias("_later"))
    ends = begins.join(later, ["campaign", "_block"]).withColumn("_next", F.coalesce(F.lead(begin).over(inside), "_later"))
    return ends.where("clickFraud is not null").select(
        "campaign", "clickFraud", F.col("published_at").alias("valid_from"), F.col("_next.published_at").alias("valid_to"),
        (F.coalesce("_next._number", F.col("_all") + 1) - F.col("_number")).alias("records"))
