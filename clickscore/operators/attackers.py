"""Campaigns whose fake clicks come from largely the same cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.operators import scoring
from clickscore.session import stored

#: Parts that a campaign's cookies of one frequency are counted in.
PARTS = 256


def shared_attackers(clicks: DataFrame, min_similarity: float = 0.1, min_shared: int = 3) -> DataFrame:
    """campaign_a, campaign_b, shared, similarity for all pairs of campaigns whose attackers overlap enough.

    A campaign's attackers are the distinct cookies of its fake clicks. shared is the number of
    cookies that attack both, similarity their share of those that attack either.

    Pairs are looked for from the rarest cookie they share to the most frequent one. If that cookie
    has too few of a campaign's attackers at or after it in this order, the overlap is too small
    whatever follows, so the pair is not made. A cookie that attacks very many campaigns is among the
    last ones everywhere and makes pairs only for campaigns with enough other cookies of its kind.
    The pairs left over are counted exactly.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    fakes = scoring.key_by_campaign(scoring.fake_clicks(clicks)).where("cookie is not null")
    attacks = stored(fakes.select("campaign", "cookie").distinct(), "shared_attackers")
    sizes = attacks.groupBy("campaign").agg(F.count(F.lit(1)).alias("size"))
    spread = attacks.groupBy("cookie").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    ranked = stored(attacks.join(spread, "cookie").withColumn("part", F.pmod(F.xxhash64("cookie"), F.lit(PARTS))), "shared_attackers")
    onwards = Window.partitionBy("campaign").orderBy(F.desc("frequency"), F.desc("part"))
    left = (ranked.groupBy("campaign", "frequency", "part").agg(F.count(F.lit(1)).alias("n"))
            .select("campaign", "frequency", "part", F.sum("n").over(onwards).alias("left")))
    slack = 1e-6  # for rounding in the bounds; the last filter is exact
    entries = (ranked.join(left, ["campaign", "frequency", "part"]).join(sizes, "campaign")
               .where((F.col("left") >= min_shared) & (F.col("left") >= F.col("size") * min_similarity - slack))
               .select("cookie", "campaign", "size", "left"))
    one, other = (entries.select("cookie", *(F.col(c).alias(f"{c}_{side}") for c in ("campaign", "size", "left"))) for side in "ab")
    most = F.least("left_a", "left_b")
    together = F.col("size_a") + F.col("size_b")
    pairs = stored(one.join(other, "cookie").where(F.col("campaign_a") < F.col("campaign_b"))
                   .where(most * (1 + min_similarity) >= together * min_similarity - slack)
                   .select("campaign_a", "campaign_b", "size_a", "size_b").distinct(), "shared_attackers")
    a_smaller = F.col("size_a") <= F.col("size_b")
    sides = pairs.select("*", F.when(a_smaller, F.col("campaign_a")).otherwise(F.col("campaign_b")).alias("smaller"),
                         F.when(a_smaller, F.col("campaign_b")).otherwise(F.col("campaign_a")).alias("larger"))
    cookies = ranked.select("campaign", "cookie")
    counted = (sides.join(cookies.withColumnRenamed("campaign", "smaller"), "smaller")
               .join(cookies.withColumnRenamed("campaign", "larger"), ["larger", "cookie"])
               .groupBy("campaign_a", "campaign_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    similarity = F.col("shared").cast("double") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (counted.select("campaign_a", "campaign_b", "shared", similarity.alias("similarity"))
            .where((F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)))
