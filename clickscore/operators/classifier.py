"""Learning to flag fake clicks from click behaviour.

Features describe how a click's cookie and campaign behave across all clicks,
never the fake flag itself: cookie volume and campaign spread, the cookie's
clicks in the same event hour, the campaign's volume, exact repeats, and the
shape of the timestamp text. The clicks are parsed once and stored; each
feature is an aggregate joined back on its key (cookie and hour, campaign, or the
full click), so busy cookies are split by partial aggregation rather than sorted in
one task. Keys are 64-bit hashes, which keeps shuffled rows narrow.

The model is Spark MLlib's random forest, whose trees grow together level by
level in a few distributed passes. Rows are split by ``seq mod 5``: 0 is held
out for evaluation, the rest train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.functions.timestamps import parse_event_time
from clickscore.operators.once import spread_over_cores, with_column_once
from clickscore.session import materialize, stored

FEATURES = [
    "cookie_clicks", "cookie_campaigns", "cookie_hour_clicks", "cookie_days", "campaign_clicks",
    "campaign_cookies", "repeats", "fraction_digits", "has_offset", "event_hour",
    "cookie_missing", "campaign_missing", "time_missing",
]

#: Features of so many campaigns are broadcast; those of more are joined by a shuffle.
BROADCAST_CAMPAIGNS = 500_000


def click_features(clicks: DataFrame, keys: tuple[str, ...] = ("seq", "isFake"), spread: bool = True) -> DataFrame:
    """``keys`` and the behaviour features of every click. Without ``spread`` the clicks stay in the tasks they are in."""
    clicks = clicks.select(*dict.fromkeys([*keys, "cookie", "campId", "timestamp"]))
    base = with_column_once(spread_over_cores(clicks) if spread else clicks, "_event", parse_event_time("timestamp"))
    missing = [F.col(c).isNull() for c in ("cookie", "campId", "timestamp")]
    base = stored(base.select(
        *keys, F.col("cookie").alias("_cookie_text"),
        F.when(~missing[1], F.xxhash64("campId")).alias("_campaign"),
        F.xxhash64("cookie", "campId", "timestamp", *missing).alias("_click"),
        F.floor(F.unix_seconds("_event") / 3600).cast("int").alias("_hour"),
        F.coalesce(F.length(F.regexp_extract("timestamp", r"\.(\d+)", 1)), F.lit(-1)).alias("fraction_digits"),
        F.coalesce(F.col("timestamp").rlike(r"[+-]\d{2}:\d{2}$"), F.lit(False)).alias("has_offset")), "click_features")
    base = base.withColumn("_cookie", F.when(F.col("_cookie_text").isNotNull(), F.xxhash64("_cookie_text")))
    by_cookie_hour = base.where("_cookie is not null").groupBy("_cookie", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    by_day = by_cookie_hour.groupBy("_cookie", F.floor(F.col("_hour") / 24).alias("_day")).agg(F.sum("_n").alias("_n"))
    campaigns = base.where("_cookie is not null").select("_cookie", "_campaign").distinct().groupBy("_cookie").agg(
        F.count("_campaign").alias("cookie_campaigns"))
    by_cookie = by_day.groupBy("_cookie").agg(
        F.sum("_n").alias("cookie_clicks"), F.count("_day").alias("cookie_days")).join(campaigns, "_cookie")
    # a cookie's features travel with its hours, which are fewer and narrower than its clicks
    by_hour = by_cookie_hour.join(by_cookie, "_cookie").select(
        F.col("_cookie").alias("_c"), F.col("_hour").alias("_h"), "cookie_clicks", "cookie_campaigns", "cookie_days",
        F.when(F.col("_hour").isNotNull(), F.col("_n")).alias("cookie_hour_clicks"))
    by_campaign = materialize(base.where("_campaign is not null").groupBy("_campaign").agg(
        F.count(F.lit(1)).alias("campaign_clicks"), F.approx_count_distinct("_cookie_text").alias("campaign_cookies")))
    if by_campaign.count() <= BROADCAST_CAMPAIGNS:
        by_campaign = F.broadcast(by_campaign)
    repeats = base.groupBy("_click").agg(F.count(F.lit(1)).alias("repeats")).where("repeats > 1")
    joined = (base.drop("_cookie_text").join(repeats, "_click", "left").drop("_click")
              .join(by_hour, (F.col("_cookie") == F.col("_c")) & F.col("_hour").eqNullSafe(F.col("_h")), "left").drop("_c", "_h")
              .join(by_campaign, "_campaign", "left"))
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("cookie_clicks", "cookie_campaigns", "cookie_hour_clicks", "cookie_days", "campaign_clicks", "campaign_cookies")],
        F.coalesce(F.col("repeats").cast("double"), F.lit(1.0)).alias("repeats"),
        F.col("fraction_digits").cast("double").alias("fraction_digits"),
        F.col("has_offset").cast("double").alias("has_offset"),
        F.coalesce(F.pmod(F.col("_hour"), F.lit(24)).cast("double"), F.lit(-1.0)).alias("event_hour"),
        F.col("_cookie").isNull().cast("double").alias("cookie_missing"),
        F.col("_campaign").isNull().cast("double").alias("campaign_missing"),
        F.col("_hour").isNull().cast("double").alias("time_missing"),
    )


def is_held_out(seq_col: str = "seq"):
    return F.pmod(F.col(seq_col), F.lit(5)) == 0


def train(features: DataFrame, num_trees: int = 20, max_depth: int = 6, seed: int = 7, held_out: bool = True) -> PipelineModel:
    """Fit the model on labelled rows; with ``held_out`` those held out for evaluation are left aside."""
    labelled = features.where(F.col("isFake").isNotNull())
    train_rows = spread_over_cores((labelled.where(~is_held_out()) if held_out else labelled).withColumn(
        "label", F.col("isFake").cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
                               seed=seed),
    ])
    return pipeline.fit(train_rows)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """seq, p_fake for the given rows."""
    scored = model.transform(features)
    return scored.select("seq", vector_to_array("probability")[1].alias("p_fake"),
                         *[c for c in ("isFake",) if c in scored.columns])


def fake_probability(model: PipelineModel, clicks: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and p_fake for clicks that need no label; each feature is taken over all of ``clicks``."""
    scored = model.transform(click_features(clicks, keys, spread=False))
    return scored.select(*keys, vector_to_array("probability")[1].alias("p_fake"))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of p_fake against the label on scored rows."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_fake", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.withColumn("label", F.col("isFake").cast("double")))
