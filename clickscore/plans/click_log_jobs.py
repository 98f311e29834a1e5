"""Scoring jobs over the typed click table (``click_log``).

Every function takes ``(spark, tables_dir)``, reads the whole table and
returns a lazy DataFrame.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import (attackers, campaigns, classifier, cookies, event_time, graph, sampling, scoring, sketches,
                                  smoothing, topic)
from clickscore.plans.topic_jobs import decoded_records
from clickscore.session import new_work_dir, stored
from clickscore.sources import tables

LOG = logging.getLogger(__name__)

# Expected result as DuckDB SQL for the flagship score, written as two counts and an
# inner join so that it checks the fused single-aggregate form independently.
CLICK_FRAUD_SCORE_SQL = """
WITH totals AS (
  SELECT campId AS campaign, count(*) AS total_clicks
  FROM click_log WHERE campId IS NOT NULL GROUP BY campId
), fakes AS (
  SELECT campId AS campaign, count(*) AS fake_clicks
  FROM click_log WHERE campId IS NOT NULL AND isFake GROUP BY campId
)
SELECT campaign, CAST(fake_clicks AS DOUBLE) / total_clicks AS clickFraud
FROM totals JOIN fakes USING (campaign)
"""

TOTAL_CLICKS_PER_CAMPAIGN_SQL = """
SELECT campId AS campaign, count(*) AS total_clicks
FROM click_log WHERE campId IS NOT NULL GROUP BY campId
"""

FAKE_CLICKS_PER_CAMPAIGN_SQL = """
SELECT campId AS campaign, count(*) AS fake_clicks
FROM click_log WHERE campId IS NOT NULL AND isFake GROUP BY campId
"""

CLICK_FRAUD_SCORE_WITH_ZERO_SQL = """
SELECT campId AS campaign, count(*) AS total_clicks,
       count(*) FILTER (WHERE isFake) AS fake_clicks,
       CAST(count(*) FILTER (WHERE isFake) AS DOUBLE) / count(*) AS clickFraud
FROM click_log WHERE campId IS NOT NULL GROUP BY campId
"""

GLOBAL_FRAUD_SHARE_SQL = """
SELECT count(*) AS clicks, count(*) FILTER (WHERE isFake) AS fake_clicks,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE isFake) AS DOUBLE) / count(*) END AS share
FROM click_log WHERE campId IS NOT NULL
"""

FAKE_CLICK_EXTRACT_SQL = """
SELECT seq, cookie, campId AS campaign, "timestamp"
FROM click_log WHERE isFake AND campId IS NOT NULL
"""

TOP_FRAUD_CAMPAIGNS_SQL = """
WITH counts AS (
  SELECT campId AS campaign, count(*) AS total_clicks, count(*) FILTER (WHERE isFake) AS fake_clicks
  FROM click_log WHERE campId IS NOT NULL GROUP BY campId
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY fake_clicks DESC, total_clicks DESC, campaign ASC) AS INTEGER) AS rank,
         campaign, total_clicks, fake_clicks, CAST(fake_clicks AS DOUBLE) / total_clicks AS clickFraud
  FROM counts WHERE fake_clicks >= 1
)
SELECT * FROM ranked WHERE rank <= 10
"""

DEDUPLICATED_CLICK_SCORE_SQL = """
WITH distinct_clicks AS (
  SELECT DISTINCT cookie, campId, isFake, "timestamp" FROM click_log
), counts AS (
  SELECT campId AS campaign, count(*) AS total_clicks, count(*) FILTER (WHERE isFake) AS fake_clicks
  FROM distinct_clicks WHERE campId IS NOT NULL GROUP BY campId
)
SELECT campaign, total_clicks, fake_clicks, CAST(fake_clicks AS DOUBLE) / total_clicks AS clickFraud
FROM counts WHERE fake_clicks >= 1
"""


def click_fraud_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each campaign with at least one fake click by its all-time fake share."""
    return scoring.click_fraud_score(tables.click_log(spark, tables_dir))


def total_clicks_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clicks per campaign over all time."""
    return scoring.total_counts(tables.click_log(spark, tables_dir))


def fake_clicks_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fake clicks per campaign; campaigns without one have no row."""
    return scoring.fake_counts(tables.click_log(spark, tables_dir))


def click_fraud_score_with_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign with both counts; a score of 0.0 without fake clicks."""
    counts = scoring.campaign_counts(tables.click_log(spark, tables_dir))
    return scoring.with_score(counts, zero_without_fakes=True)


def global_fraud_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overall share of fake clicks among clicks with a campaign."""
    return scoring.global_fraud_share(tables.click_log(spark, tables_dir))


def top_fraud_campaigns(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k campaigns with the most fake clicks, with counts and score."""
    return scoring.top_fraud_campaigns(tables.click_log(spark, tables_dir), k)


def deduplicated_click_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores after collapsing clicks that repeat an earlier click exactly.

    The duplicate check groups on all four click fields; its partial
    aggregation drops repeats before the shuffle. The count aggregate then
    re-shuffles the (much smaller) distinct clicks by campaign.
    """
    clicks = tables.click_log(spark, tables_dir).select("cookie", "campId", "isFake", "timestamp")
    return scoring.click_fraud_counts(clicks.dropDuplicates())


# --- cookie and campaign behaviour -------------------------------------------

DISTINCT_COOKIES_PER_CAMPAIGN_SQL = """
SELECT campId AS campaign, count(DISTINCT cookie) AS cookies,
       count(DISTINCT cookie) FILTER (WHERE isFake) AS fake_cookies
FROM click_log WHERE campId IS NOT NULL GROUP BY campId
"""

COOKIE_CLICK_PROFILE_SQL = """
SELECT cookie, count(*) AS clicks, count(*) FILTER (WHERE isFake) AS fake_clicks,
       CAST(count(*) FILTER (WHERE isFake) AS DOUBLE) / count(*) AS fake_share,
       count(DISTINCT campId) AS campaigns, min(seq) AS first_seq, max(seq) AS last_seq
FROM click_log WHERE cookie IS NOT NULL GROUP BY cookie
"""

CAMPAIGN_FIRST_FAKE_SQL = """
WITH keyed AS (SELECT * FROM click_log WHERE campId IS NOT NULL),
first AS (
  SELECT campId, min(seq) AS first_fake_seq FROM keyed WHERE isFake GROUP BY campId
)
SELECT f.campId AS campaign, f.first_fake_seq,
       (SELECT count(*) FROM keyed k WHERE k.campId = f.campId AND k.seq < f.first_fake_seq) AS clicks_before,
       (SELECT k."timestamp" FROM keyed k WHERE k.seq = f.first_fake_seq) AS first_fake_timestamp
FROM first f
"""

SCORE_CHANGELOG_SQL = """
WITH running AS (
  SELECT seq, campId AS campaign,
         count(*) OVER w AS t,
         count(*) FILTER (WHERE isFake) OVER w AS f
  FROM click_log WHERE campId IS NOT NULL
  WINDOW w AS (PARTITION BY campId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, campaign, CAST(f AS DOUBLE) / t AS clickFraud FROM running WHERE f >= 1
"""

EVENT_TIME_SQL = """
CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
     THEN try_strptime(
            substr("timestamp", 1, 19) || '.' ||
            rpad(substr(coalesce(regexp_extract("timestamp", '\\.(\\d+)', 1), ''), 1, 6), 6, '0') ||
            CASE WHEN "timestamp" LIKE '%Z' THEN '+00:00' ELSE right("timestamp", 6) END,
            '%Y-%m-%dT%H:%M:%S.%f%z')
END
"""

HOURLY_FRAUD_SHARE_SQL = f"""
WITH timed AS (
  SELECT campId, isFake, {EVENT_TIME_SQL} AS ev FROM click_log WHERE campId IS NOT NULL
)
SELECT campId AS campaign, date_trunc('hour', ev) AS hour, count(*) AS clicks,
       count(*) FILTER (WHERE isFake) AS fake_clicks,
       CAST(count(*) FILTER (WHERE isFake) AS DOUBLE) / count(*) AS share
FROM timed WHERE ev IS NOT NULL GROUP BY 1, 2
"""

COOKIE_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT cookie, campId, isFake, {EVENT_TIME_SQL} AS ev FROM click_log WHERE cookie IS NOT NULL
), times AS (
  SELECT DISTINCT cookie, ev FROM timed WHERE ev IS NOT NULL
), marked AS (
  SELECT cookie, ev,
         CASE WHEN lag(ev) OVER (PARTITION BY cookie ORDER BY ev) IS NULL
                OR ev - lag(ev) OVER (PARTITION BY cookie ORDER BY ev) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS is_start
  FROM times
), numbered AS (
  SELECT cookie, ev, sum(is_start) OVER (PARTITION BY cookie ORDER BY ev) AS sid FROM marked
), starts AS (
  SELECT cookie, sid, min(ev) AS session_start FROM numbered GROUP BY 1, 2
)
SELECT t.cookie, s.session_start, max(t.ev) AS session_end, count(*) AS clicks,
       count(*) FILTER (WHERE t.isFake) AS fake_clicks, count(DISTINCT t.campId) AS campaigns
FROM timed t JOIN numbered n ON t.cookie = n.cookie AND t.ev = n.ev
JOIN starts s ON s.cookie = n.cookie AND s.sid = n.sid
GROUP BY t.cookie, s.session_start
"""

CLICK_BURSTS_SQL = f"""
WITH timed AS (
  SELECT cookie, isFake, {EVENT_TIME_SQL} AS ev FROM click_log WHERE cookie IS NOT NULL
), t AS (SELECT * FROM timed WHERE ev IS NOT NULL),
per_time AS (SELECT DISTINCT cookie, ev FROM t),
counted AS (
  SELECT p.cookie, p.ev, count(*) AS n, count(*) FILTER (WHERE t.isFake) AS f
  FROM per_time p JOIN t ON t.cookie = p.cookie AND t.ev >= p.ev AND t.ev < p.ev + INTERVAL 60 SECOND
  GROUP BY 1, 2
), best AS (
  SELECT cookie, arg_max(ev, (n, -epoch_us(ev))) AS burst_start, max(n) AS burst_clicks
  FROM counted GROUP BY cookie
)
SELECT b.cookie, b.burst_start, b.burst_clicks, c.f AS burst_fakes
FROM best b JOIN counted c ON c.cookie = b.cookie AND c.ev = b.burst_start
WHERE b.burst_clicks >= 10
"""

# Expected result as DuckDB SQL (it trims ASCII white space; the job trims any Unicode white space).
CAMPAIGN_KEY_VARIANTS_SQL = """
WITH names AS (
  SELECT campId, count(*) AS clicks,
         lower(trim(nfc_normalize(campId), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS normalized
  FROM click_log WHERE campId IS NOT NULL GROUP BY campId
), shared AS (
  SELECT normalized FROM names GROUP BY normalized HAVING count(*) >= 2
)
SELECT n.normalized, n.campId AS variant, n.clicks FROM names n JOIN shared s USING (normalized)
"""

CLICK_AUDIT_SAMPLE_SQL = """
SELECT * FROM click_log
WHERE ('0x' || substr(md5('0:' || CAST(seq AS VARCHAR)), 1, 8))::BIGINT < 0.01 * 4294967296
"""

PAUSE_THRESHOLD_BACKTEST_SQL = """
WITH running AS (
  SELECT campId, seq, coalesce(isFake, false) AS fake, count(*) OVER w AS clicks, count(*) FILTER (WHERE isFake) OVER w AS fakes
  FROM click_log WHERE campId IS NOT NULL
  WINDOW w AS (PARTITION BY campId ORDER BY seq ROWS UNBOUNDED PRECEDING)
), thresholds AS (SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE AS threshold),
pauses AS (
  SELECT threshold, campId, min(seq) AS paused_at FROM thresholds, running
  WHERE clicks >= 100 AND fakes::DOUBLE / clicks > threshold GROUP BY ALL
)
SELECT threshold, count(DISTINCT p.campId) AS paused_campaigns,
       count(*) FILTER (WHERE r.fake) AS fake_avoided, count(*) FILTER (WHERE NOT r.fake) AS genuine_lost
FROM thresholds LEFT JOIN pauses p USING (threshold) LEFT JOIN running r ON r.campId = p.campId AND r.seq > p.paused_at
GROUP BY threshold
"""

CAMPAIGNS_WITH_SHARED_ATTACKERS_SQL = """
WITH attacks AS (SELECT DISTINCT campId, cookie FROM click_log WHERE isFake AND campId IS NOT NULL AND cookie IS NOT NULL),
sizes AS (SELECT campId, count(*) AS size FROM attacks GROUP BY campId),
pairs AS (
  SELECT a.campId AS campaign_a, b.campId AS campaign_b, count(*) AS shared
  FROM attacks a JOIN attacks b ON a.cookie = b.cookie AND a.campId < b.campId GROUP BY ALL
)
SELECT campaign_a, campaign_b, shared, shared::DOUBLE / (a.size + b.size - shared) AS similarity
FROM pairs JOIN sizes a ON a.campId = campaign_a JOIN sizes b ON b.campId = campaign_b
WHERE shared >= 3 AND shared::DOUBLE / (a.size + b.size - shared) >= 0.1
"""


def pause_threshold_backtest(spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (0.05, 0.1, 0.2, 0.3, 0.5),
                             min_clicks: int = 100) -> DataFrame:
    """Per score threshold, the fake clicks avoided and the genuine ones lost if campaigns were paused above it."""
    return campaigns.pause_backtest(tables.click_log(spark, tables_dir), thresholds, min_clicks)


def campaigns_with_shared_attackers(spark: SparkSession, tables_dir: str, min_similarity: float = 0.1, min_shared: int = 3) -> DataFrame:
    """Pairs of campaigns attacked by largely the same cookies, to trace one attacker across campaigns."""
    return attackers.shared_attackers(tables.click_log(spark, tables_dir), min_similarity, min_shared)


def distinct_cookies_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cookies per campaign, overall and among fake clicks."""
    return cookies.distinct_cookies_per_campaign(tables.click_log(spark, tables_dir))


def cookie_click_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cookie's volume, fake share, campaign spread and seq range."""
    return cookies.cookie_click_profile(tables.click_log(spark, tables_dir))


def cookie_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cookie's sessions split at 30-minute gaps in event time."""
    return cookies.cookie_sessions(tables.click_log(spark, tables_dir))


def click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookies with at least 10 clicks within one minute of event time."""
    return cookies.click_bursts(tables.click_log(spark, tables_dir))


def campaign_first_fake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each campaign got its first fake click, in arrival order."""
    return campaigns.campaign_first_fake(tables.click_log(spark, tables_dir))


def campaign_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign names that differ only by case, surrounding space or Unicode form."""
    return campaigns.campaign_key_variants(tables.click_log(spark, tables_dir))


def score_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score after each click of a campaign, from its first fake click on."""
    return campaigns.score_changelog(tables.click_log(spark, tables_dir))


def hourly_fraud_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share per campaign and UTC hour of event time."""
    return event_time.hourly_fraud_share(tables.click_log(spark, tables_dir))


def approx_distinct_cookies_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct cookies per campaign."""
    return sketches.approx_distinct_cookies_per_campaign(tables.click_log(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of campaign scores."""
    return sketches.approx_score_quantiles(tables.click_log(spark, tables_dir))


def heavy_hitter_campaigns_approx(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Campaigns drawing more than ``phi`` of all fake clicks."""
    return sketches.heavy_hitter_campaigns(tables.click_log(spark, tables_dir), phi)


def fraud_share_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign shares shrunk toward a beta prior fitted on all campaigns."""
    counts = scoring.campaign_counts(tables.click_log(spark, tables_dir))
    alpha, beta = smoothing.fit_beta_prior(counts)
    return smoothing.smoothed_shares(counts, alpha, beta)


def campaign_cookie_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of cookies and campaigns linked by fake clicks."""
    return graph.campaign_cookie_components(tables.click_log(spark, tables_dir))


# --- review exports, samples and the classifier ------------------------------


def export_fake_clicks(clicks: DataFrame, folder: str) -> None:
    """Write the fake clicks with a campaign to ``folder``, replacing it."""
    extract = scoring.key_by_campaign(scoring.fake_clicks(clicks)).select("seq", "cookie", "campaign", "timestamp")
    extract.write.mode("overwrite").parquet(folder)


def fake_click_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the fake clicks to a folder and return the export."""
    folder = os.path.join(new_work_dir(spark, "fake_click_extract"), "extract")
    export_fake_clicks(tables.click_log(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def click_audit_sample(spark: SparkSession, tables_dir: str, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Write a repeatable sample of clicks for label review and return it."""
    folder = os.path.join(new_work_dir(spark, "click_audit_sample"), "sample")
    sampling.audit_sample(tables.click_log(spark, tables_dir), rate, seed).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def fake_click_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fake-click model on labelled clicks outside the held-out fifth,
    save it with its held-out AUC, and return p_fake for the held-out clicks."""
    work = new_work_dir(spark, "fake_click_classifier")
    features = stored(classifier.click_features(tables.click_log(spark, tables_dir)), "fake_click_classifier")
    model = classifier.train(features)
    model.write().overwrite().save(os.path.join(work, "model"))
    held_out = features.where(F.col("isFake").isNotNull() & classifier.is_held_out())
    scores_path = os.path.join(work, "held_out_scores")
    classifier.score(model, held_out).write.mode("overwrite").parquet(scores_path)
    scored = spark.read.parquet(scores_path)
    auc = classifier.held_out_auc(scored)
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").json(
        os.path.join(work, "metrics"))
    LOG.info("fake click model saved to %s; held-out AUC %.4f", os.path.join(work, "model"), auc)
    return scored.select("seq", "p_fake")


def new_click_fake_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a model on the typed clicks; then load it and score the clicks of the
    input topic, each position once, which need no label."""
    path = os.path.join(new_work_dir(spark, "new_click_fake_probability"), "model")
    features = stored(classifier.click_features(tables.click_log(spark, tables_dir)), "new_click_fake_probability")
    classifier.train(features, held_out=False).write().save(path)
    decoded = decoded_records(spark, tables_dir).where("error is null").select(*topic.POSITION, "cookie", "campId", "timestamp")
    clicks = topic.dedup_positions(decoded)
    return classifier.fake_probability(PipelineModel.load(path), clicks, *topic.POSITION, "campId")


# Expected result as DuckDB SQL: the seeded draws for seed 42, campaigns foo and bar, fake rate 0.5, start
# 2024-01-01 UTC and one click per 4.5 s, one row per click_log seq. Years 1 to 9999 hold 70119532800 such steps,
# 14186592000 of them before the start; times go round there.
GENERATE_CLICKS_SQL = """
SELECT seq,
       md5('42:cookie:' || CAST(seq AS VARCHAR)) AS cookie,
       (['foo', 'bar'])[1 + (('0x' || substr(md5('42:camp:' || CAST(seq AS VARCHAR)), 1, 8))::BIGINT % 2)] AS campId,
       ('0x' || substr(md5('42:fake:' || CAST(seq AS VARCHAR)), 1, 8))::BIGINT < 0.5 * 4294967296 AS isFake,
       strftime(TIMESTAMP '2024-01-01 00:00:00' + to_microseconds(
           (((seq % 70119532800 + 70119532800) % 70119532800 + 14186592000) % 70119532800 - 14186592000) * 4500000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
         AS "timestamp"
FROM click_log
"""


def generate_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded synthetic clicks, one per click_log row, for load tests: the
    generated table grows with the real one."""
    ids = tables.click_log(spark, tables_dir).select(F.col("seq").alias("id"))
    return sampling.generate_clicks(ids)


# --- building blocks of the score, each over the whole click table ----------

KEY_BY_CAMPAIGN_SQL = """
SELECT seq, campId AS campaign, cookie, isFake, "timestamp" FROM click_log WHERE campId IS NOT NULL
"""

FILTER_FAKE_CLICKS_SQL = """
SELECT seq, cookie, campId, isFake, "timestamp" FROM click_log WHERE isFake
"""

JOIN_CAMPAIGN_COUNTS_SQL = """
WITH totals AS (
  SELECT campId AS campaign, count(*) AS total_clicks FROM click_log WHERE campId IS NOT NULL GROUP BY campId
), fakes AS (
  SELECT campId AS campaign, count(*) AS fake_clicks FROM click_log WHERE campId IS NOT NULL AND isFake
  GROUP BY campId
)
SELECT campaign, total_clicks, fake_clicks FROM totals JOIN fakes USING (campaign)
"""

FRAUD_RATIO_SQL = """
SELECT campaign, total_clicks, fake_clicks,
       CASE WHEN total_clicks = 0 THEN NULL ELSE CAST(fake_clicks AS DOUBLE) / total_clicks END AS clickFraud
FROM count_state
"""


def key_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks keyed by campaign; clicks without one are dropped."""
    keyed = scoring.key_by_campaign(tables.click_log(spark, tables_dir))
    return keyed.select("seq", "campaign", "cookie", "isFake", "timestamp")


def filter_fake_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clicks flagged as fake."""
    return scoring.fake_clicks(tables.click_log(spark, tables_dir))


def join_campaign_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate total and fake count tables joined on the campaign (inner)."""
    clicks = tables.click_log(spark, tables_dir)
    return scoring.join_counts(scoring.total_counts(clicks), scoring.fake_counts(clicks))


def score_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score record (campaign, clickFraud) shaped from joined counts."""
    return scoring.to_scores(join_campaign_counts(spark, tables_dir))


def fraud_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts with their ratio; a zero total gives null, never an error."""
    return scoring.with_score(tables.count_state(spark, tables_dir))
