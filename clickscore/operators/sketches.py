"""Approximate summaries with bounded error: distinct cookies, score
quantiles and campaigns that draw a large share of fake clicks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.operators import scoring
from clickscore.session import materialize

# log2 of the HLL sketch's bucket count: relative standard error about 1.04 / 2^(k/2) = 0.8%.
HLL_LG_K = 14


def cookie_sketches(clicks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per campaign, a mergeable HLL sketch of its distinct cookies (campaign, sketch)."""
    rows = clicks.where(F.col("campId").isNotNull() & F.col("cookie").isNotNull())
    return rows.groupBy(F.col("campId").alias("campaign")).agg(F.hll_sketch_agg("cookie", lg_k).alias("sketch"))


def merge_cookie_sketches(*parts: DataFrame) -> DataFrame:
    """Union sketches of disjoint (or overlapping) inputs per campaign."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("campaign").agg(F.hll_union_agg("sketch", True).alias("sketch"))


def estimate_cookies(sketches: DataFrame) -> DataFrame:
    """campaign, cookies_estimate from sketches."""
    return sketches.select("campaign", F.hll_sketch_estimate("sketch").cast("bigint").alias("cookies_estimate"))


def approx_distinct_cookies_per_campaign(clicks: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct cookies per campaign; each task ships one fixed-size
    sketch per campaign, whatever the campaign's volume."""
    return estimate_cookies(cookie_sketches(clicks, lg_k))


def approx_score_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Number of scored campaigns and approximate p10/p50/p90/p99 of their
    scores, each campaign weighing the same (rank error at most 1/accuracy)."""
    scores = scoring.click_fraud_score(clicks)
    q = F.percentile_approx("clickFraud", [0.10, 0.50, 0.90, 0.99], accuracy)
    agg = scores.agg(F.count(F.lit(1)).alias("campaigns"), q.alias("_q"))
    return agg.select("campaigns", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90", "p99"])])


def _frequent_items(k: int):
    """A mapInPandas function keeping a Misra-Gries summary of at most ``k``
    campaigns per task: exact counts per Arrow batch are added in, and when
    more than ``k`` remain the (k+1)-th largest count is subtracted from all
    and recorded in ``delta``. One extra row (null campaign) carries the
    task's total ``delta`` and its row count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        delta = 0
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = counts.add(pdf["campaign"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = int(counts.nlargest(k + 1).iloc[-1])
                delta += cut
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"campaign": counts.index.astype(object), "count": counts.to_numpy(np.int64),
                            "delta": np.zeros(len(counts), dtype=np.int64), "rows": np.zeros(len(counts), dtype=np.int64)})
        meta = pd.DataFrame({"campaign": [None], "count": [0], "delta": [delta], "rows": [rows]})
        yield pd.concat([out, meta], ignore_index=True)

    return run


def heavy_hitter_campaigns(clicks: DataFrame, phi: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Campaigns whose share of all fake clicks exceeds ``phi``, with an upper
    estimate of their fake clicks.

    One pass with small memory: every task keeps a Misra-Gries summary of at
    most k campaigns (k + 1 >= 1 / max_error and >= 10 / phi), and the
    summaries, at most k rows per task, are summed per campaign and pruned to
    k once more. With the total subtracted, D <= F / (k + 1), an estimate is
    the summary count plus D: never below the exact count and at most
    ``max_error * F`` above it. Every campaign above ``phi * F`` is reported,
    and none below ``0.9 * phi * F``.
    """
    k = int(math.ceil(max(1.0 / max_error, 10.0 / phi)))
    fakes = scoring.key_by_campaign(scoring.fake_clicks(clicks)).select("campaign")
    parts = fakes.mapInPandas(_frequent_items(k), "campaign string, count long, delta long, rows long")
    parts = materialize(parts)
    meta = parts.where(F.col("campaign").isNull())
    task_delta = meta.select(F.coalesce(F.sum("delta"), F.lit(0))).scalar()
    total = meta.select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    summed = parts.where(F.col("campaign").isNotNull()).groupBy("campaign").agg(F.sum("count").alias("c"))
    cut = F.coalesce(summed.orderBy(F.col("c").desc()).offset(k).limit(1).select("c").scalar(), F.lit(0))
    merged = summed.withColumn("c", F.col("c") - cut).where(F.col("c") > 0)
    estimate = (F.col("c") + task_delta + cut).cast("bigint")
    return merged.select("campaign", estimate.alias("fake_estimate")).where(
        F.col("fake_estimate") > F.lit(phi) * total)
