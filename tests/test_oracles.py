"""Every query with expected-result SQL gives the same rows as DuckDB running it."""

import pytest

from clickscore.plans import click_log_jobs as cl
from clickscore.plans import publish_jobs as pj
from clickscore.plans import state_jobs as st
from clickscore.plans import stream_jobs as sj
from clickscore.plans import topic_jobs as tj
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows

CASES = [
    (cl.click_fraud_score, cl.CLICK_FRAUD_SCORE_SQL),
    (cl.total_clicks_per_campaign, cl.TOTAL_CLICKS_PER_CAMPAIGN_SQL),
    (cl.fake_clicks_per_campaign, cl.FAKE_CLICKS_PER_CAMPAIGN_SQL),
    (cl.click_fraud_score_with_zero, cl.CLICK_FRAUD_SCORE_WITH_ZERO_SQL),
    (cl.global_fraud_share, cl.GLOBAL_FRAUD_SHARE_SQL),
    (cl.top_fraud_campaigns, cl.TOP_FRAUD_CAMPAIGNS_SQL),
    (cl.deduplicated_click_score, cl.DEDUPLICATED_CLICK_SCORE_SQL),
    (cl.fake_click_extract, cl.FAKE_CLICK_EXTRACT_SQL),
    (cl.distinct_cookies_per_campaign, cl.DISTINCT_COOKIES_PER_CAMPAIGN_SQL),
    (cl.cookie_click_profile, cl.COOKIE_CLICK_PROFILE_SQL),
    (cl.cookie_sessions, cl.COOKIE_SESSIONS_SQL),
    (cl.click_bursts, cl.CLICK_BURSTS_SQL),
    (cl.campaign_first_fake, cl.CAMPAIGN_FIRST_FAKE_SQL),
    (cl.score_changelog, cl.SCORE_CHANGELOG_SQL),
    (cl.hourly_fraud_share, cl.HOURLY_FRAUD_SHARE_SQL),
    (cl.click_audit_sample, cl.CLICK_AUDIT_SAMPLE_SQL),
    (cl.generate_clicks, cl.GENERATE_CLICKS_SQL),
    (cl.campaign_key_variants, cl.CAMPAIGN_KEY_VARIANTS_SQL),
    (tj.format_click_timestamps, tj.FORMAT_CLICK_TIMESTAMP_SQL),
    (tj.topic_replay_dedup, tj.TOPIC_REPLAY_DEDUP_SQL),
    (tj.partition_offset_report, tj.PARTITION_OFFSET_REPORT_SQL),
    (st.score_topic_decode, st.SCORE_TOPIC_DECODE_SQL),
    (st.score_topic_compact, st.SCORE_TOPIC_COMPACT_SQL),
    (st.score_reconcile, st.SCORE_RECONCILE_SQL),
    (st.consumer_lag, st.CONSUMER_LAG_SQL),
    (st.offset_reset_report, st.OFFSET_RESET_REPORT_SQL),
    (st.campaign_counts_upsert, st.CAMPAIGN_COUNTS_UPSERT_SQL),
    (pj.score_fanout, pj.SCORE_FANOUT_SQL),
    (pj.click_encode, pj.CLICK_ENCODE_SQL),
    (pj.click_sink, pj.CLICK_SINK_SQL),
    (pj.score_sink, cl.CLICK_FRAUD_SCORE_SQL),
    (sj.score_updates, cl.CLICK_FRAUD_SCORE_SQL),
    (sj.incremental_score_runs, cl.CLICK_FRAUD_SCORE_SQL),
    (sj.running_click_counts, sj.RUNNING_CLICK_COUNTS_SQL),
    (sj.click_stream_source, sj.CLICK_STREAM_SOURCE_SQL),
    (sj.score_changelog_stream, cl.SCORE_CHANGELOG_SQL),
    (cl.key_by_campaign, cl.KEY_BY_CAMPAIGN_SQL),
    (cl.filter_fake_clicks, cl.FILTER_FAKE_CLICKS_SQL),
    (cl.join_campaign_counts, cl.JOIN_CAMPAIGN_COUNTS_SQL),
    (cl.score_projection, cl.CLICK_FRAUD_SCORE_SQL),
    (cl.fraud_ratio, cl.FRAUD_RATIO_SQL),
    (cl.pause_threshold_backtest, cl.PAUSE_THRESHOLD_BACKTEST_SQL),
    (cl.campaigns_with_shared_attackers, cl.CAMPAIGNS_WITH_SHARED_ATTACKERS_SQL),
    (st.published_score_history, st.PUBLISHED_SCORE_HISTORY_SQL),
    (pj.console_sink, cl.CLICK_FRAUD_SCORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), sql, d)
