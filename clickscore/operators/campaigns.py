"""Campaign-level views in arrival order: first fake click, the score after
every click, and campaign names that differ only in form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickscore.functions.scores import fraud_ratio
from clickscore.operators import scoring

DEFAULT_BLOCK = 1 << 17


def campaign_first_fake(clicks: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per campaign with a fake click: the least seq among its fake clicks, the
    number of its clicks before it, and that click's timestamp text.

    The first fake per campaign is a partial aggregate. The clicks before it
    are the campaign's whole seq blocks before the first fake's block (from
    per (campaign, block) counts) plus the clicks of that one block below the
    first fake, so every join is keyed by (campaign, block) and a hot campaign
    never lands in one task.
    """
    keyed = scoring.key_by_campaign(clicks).withColumn("_block", F.floor(F.col("seq") / F.lit(block)))
    first = scoring.fake_clicks(keyed).groupBy("campaign").agg(F.min(F.struct("seq", "timestamp")).alias("_f"))
    first = first.select("campaign", F.col("_f.seq").alias("first_fake_seq"),
                         F.col("_f.timestamp").alias("first_fake_timestamp"),
                         F.floor(F.col("_f.seq") / F.lit(block)).alias("_fblock"))
    per_block = keyed.groupBy("campaign", "_block").agg(F.count(F.lit(1)).alias("_n"))
    whole_blocks = (per_block.join(first.select("campaign", "_fblock"), "campaign")
                    .where(F.col("_block") < F.col("_fblock"))
                    .groupBy("campaign").agg(F.sum("_n").alias("_whole")))
    same_block = (keyed.select("campaign", "_block", "seq")
                  .join(first.select("campaign", F.col("_fblock").alias("_block"), "first_fake_seq"),
                        ["campaign", "_block"])
                  .where(F.col("seq") < F.col("first_fake_seq"))
                  .groupBy("campaign").agg(F.count(F.lit(1)).alias("_part")))
    return (first.join(whole_blocks, "campaign", "left").join(same_block, "campaign", "left")
            .select("campaign", "first_fake_seq",
                    (F.coalesce("_whole", F.lit(0)) + F.coalesce("_part", F.lit(0))).cast("bigint")
                    .alias("clicks_before"),
                    "first_fake_timestamp"))


@F.pandas_udf(T.StringType())
def normalize_campaign(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def campaign_key_variants(clicks: DataFrame) -> DataFrame:
    """Raw campaign names whose normalized form (NFC, trimmed, lower case) is
    shared with another raw name, with the clicks of each raw name.

    Normalization runs once per distinct name, after the clicks are counted,
    so Python sees the small name list and never the clicks.
    """
    names = clicks.where(F.col("campId").isNotNull()).groupBy("campId").agg(F.count(F.lit(1)).alias("clicks"))
    names = names.withColumn("normalized", normalize_campaign("campId"))
    shared = Window.partitionBy("normalized")
    return (names.withColumn("_variants", F.count(F.lit(1)).over(shared))
            .where(F.col("_variants") >= 2)
            .select("normalized", F.col("campId").alias("variant"), "clicks"))


def running_counts(clicks: DataFrame, order_col: str = "seq", block: int = DEFAULT_BLOCK, before: DataFrame | None = None) -> DataFrame:
    """campaign, ``order_col``, clicks_so_far and fakes_so_far of every click, itself included.

    A running count per campaign would sort a hot campaign's clicks in one
    task. Instead clicks are cut into blocks of ``block`` consecutive order
    values (at most ``block`` clicks, as the order column is unique). Per
    campaign and block, counts are summed; a running sum over the small block
    table gives each block's starting counts, and a running window inside each
    (campaign, block) adds the rest. ``before`` holds the counts of earlier
    clicks (campaign, total_clicks, fake_clicks) on which these go on.
    """
    keyed = scoring.key_by_campaign(clicks).select(
        "campaign", F.col(order_col).alias("_o"), F.col("isFake"),
        F.floor(F.col(order_col) / F.lit(block)).alias("_block"))
    per_block = keyed.groupBy("campaign", "_block").agg(
        F.count(F.lit(1)).alias("_bt"), F.count_if(F.col("isFake")).alias("_bf"))
    earlier = Window.partitionBy("campaign").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "campaign", "_block",
        F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_t0"),
        F.coalesce(F.sum("_bf").over(earlier), F.lit(0)).alias("_f0"))
    if before is not None:
        offsets = offsets.join(before, "campaign", "left").select(
            "campaign", "_block", (F.col("_t0") + F.coalesce("total_clicks", F.lit(0))).alias("_t0"),
            (F.col("_f0") + F.coalesce("fake_clicks", F.lit(0))).alias("_f0"))
    inside = Window.partitionBy("campaign", "_block").orderBy("_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return keyed.join(offsets, ["campaign", "_block"]).select(
        "campaign", F.col("_o").alias(order_col),
        (F.col("_t0") + F.count(F.lit(1)).over(inside)).alias("clicks_so_far"),
        (F.col("_f0") + F.count_if(F.col("isFake")).over(inside)).alias("fakes_so_far"))


def score_changelog(clicks: DataFrame, order_col: str = "seq", block: int = DEFAULT_BLOCK, before: DataFrame | None = None) -> DataFrame:
    """The score of each campaign after each of its clicks, in ``order_col``
    order, from its first fake click on: seq, campaign, clickFraud. See ``running_counts``."""
    return running_counts(clicks, order_col, block, before).where("fakes_so_far >= 1").select(
        order_col, "campaign", fraud_ratio("fakes_so_far", "clicks_so_far").alias("clickFraud"))


def pause_backtest(clicks: DataFrame, thresholds: tuple[float, ...], min_clicks: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """threshold, paused_campaigns, fake_avoided, genuine_lost: what pausing campaigns would have changed.

    A campaign is paused for good after its first click at which it has at least ``min_clicks``
    clicks and a score above the threshold. Running counts never fall, so both counts at that click
    are the least ones among all clicks that meet the condition: one aggregate answers all thresholds.
    """
    thresholds = sorted({float(t) for t in thresholds})
    counts = running_counts(clicks, block=block)
    score = fraud_ratio("fakes_so_far", "clicks_so_far")
    at = []
    for i, threshold in enumerate(thresholds):
        above = (F.col("clicks_so_far") >= min_clicks) & (score > threshold)
        at += [F.min(F.when(above, F.col(f"{kind}_so_far"))).alias(f"{kind}_{i}") for kind in ("clicks", "fakes")]
    campaigns = counts.groupBy("campaign").agg(F.max("clicks_so_far").alias("clicks"), F.max("fakes_so_far").alias("fakes"), *at)
    rows = []
    for i, threshold in enumerate(thresholds):
        fake = F.col("fakes") - F.col(f"fakes_{i}")
        genuine = F.col("clicks") - F.col(f"clicks_{i}") - fake
        rows.append(F.struct(F.lit(threshold).alias("threshold"), F.count(f"clicks_{i}").alias("paused_campaigns"),
                             F.coalesce(F.sum(fake), F.lit(0)).alias("fake_avoided"), F.coalesce(F.sum(genuine), F.lit(0)).alias("genuine_lost")))
    return campaigns.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
