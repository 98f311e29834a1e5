"""Campaign counts and scores.

A campaign's score is its share of fake clicks over all time:
``fake_clicks / total_clicks``, defined only once the campaign has at least one
fake click. Campaign names are taken exactly as sent (case, spaces and Unicode
form tell campaigns apart; the empty string is a campaign) and clicks with a
null campaign are dropped. Every click counts, repeats included; a null flag
counts in the total only.

Both counts come from one aggregate, so a scan feeds a single partial
(map-side) aggregation and one shuffle on the campaign. Partial aggregation
also absorbs hot campaigns: each task ships one row per campaign it saw.
The same functions work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.functions.scores import fraud_ratio



def _is_fake():
    return F.col("isFake")


def key_by_campaign(clicks: DataFrame, campaign_col: str = "campId") -> DataFrame:
    """Clicks with a ``campaign`` key; clicks without a campaign are dropped."""
    return clicks.where(F.col(campaign_col).isNotNull()).withColumn("campaign", F.col(campaign_col))


def fake_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks flagged as fake (a null flag is not fake)."""
    return clicks.where(_is_fake() == F.lit(True))


def total_counts(clicks: DataFrame) -> DataFrame:
    """campaign, total_clicks."""
    return key_by_campaign(clicks).groupBy("campaign").agg(F.count(F.lit(1)).alias("total_clicks"))


def fake_counts(clicks: DataFrame) -> DataFrame:
    """campaign, fake_clicks; campaigns without a fake click have no row."""
    return (key_by_campaign(fake_clicks(clicks)).groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("fake_clicks")))


def join_counts(totals: DataFrame, fakes: DataFrame) -> DataFrame:
    """Inner join of stored total and fake count tables on the campaign."""
    return totals.join(fakes, "campaign", "inner").select("campaign", "total_clicks", "fake_clicks")


def campaign_counts(clicks: DataFrame) -> DataFrame:
    """campaign, total_clicks, fake_clicks for every campaign, in one aggregate."""
    return key_by_campaign(clicks).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.count_if(_is_fake()).alias("fake_clicks"),
    )


def scored(counts: DataFrame) -> DataFrame:
    """Counts of campaigns that have a score (at least one fake click)."""
    return counts.where(F.col("fake_clicks") >= 1)


def with_score(counts: DataFrame, zero_without_fakes: bool = False) -> DataFrame:
    """Counts plus ``clickFraud``; optionally 0.0 where there is no fake click."""
    ratio = fraud_ratio("fake_clicks", "total_clicks")
    if zero_without_fakes:
        ratio = F.coalesce(ratio, F.lit(0.0))
    return counts.withColumn("clickFraud", ratio)


def to_scores(counts: DataFrame) -> DataFrame:
    """The score record: campaign, clickFraud."""
    return counts.select("campaign", fraud_ratio("fake_clicks", "total_clicks").alias("clickFraud"))


def click_fraud_score(clicks: DataFrame) -> DataFrame:
    """campaign, clickFraud for each campaign with at least one fake click."""
    return to_scores(scored(campaign_counts(clicks)))


def click_fraud_counts(clicks: DataFrame) -> DataFrame:
    """campaign, total_clicks, fake_clicks, clickFraud for scored campaigns."""
    return with_score(scored(campaign_counts(clicks)))


def merge_counts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a batch's counts to stored counts; campaigns from either side survive.

    Both sides hold at most one row per campaign, so a union and a sum (with a
    partial aggregation per side) replaces a full outer join.
    """
    cols = ["campaign", "total_clicks", "fake_clicks"]
    return (stored.select(*cols).unionByName(delta.select(*cols))
            .groupBy("campaign")
            .agg(F.sum("total_clicks").cast("bigint").alias("total_clicks"),
                 F.sum("fake_clicks").cast("bigint").alias("fake_clicks")))


def global_fraud_share(clicks: DataFrame) -> DataFrame:
    """One row: clicks with a campaign, fake clicks among them and the share."""
    keyed = clicks.where(F.col("campId").isNotNull())
    counts = keyed.agg(F.count(F.lit(1)).alias("clicks"), F.count_if(_is_fake()).alias("fake_clicks"))
    return counts.withColumn("share", fraud_ratio("fake_clicks", "clicks"))


def top_fraud_campaigns(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k campaigns with most fake clicks (ties: more clicks, then name).

    A top-k over the per-campaign counts: each task keeps its best k, so the
    final step merges k rows per task instead of sorting all campaigns.
    """
    counts = scored(campaign_counts(clicks))
    order = [F.col("fake_clicks").desc(), F.col("total_clicks").desc(), F.col("campaign").asc()]
    top = counts.orderBy(*order).limit(k)
    # The window sorts at most k rows, in one task.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return with_score(ranked).select("rank", "campaign", "total_clicks", "fake_clicks", "clickFraud")
