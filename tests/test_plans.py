"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from clickscore.plans import click_log_jobs as cl
from clickscore.plans import topic_jobs as tj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_partitions(plan: str) -> list[str]:
    """The partition columns of every Window operator, as text."""
    return re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)


@pytest.mark.parametrize("job,key,split", [
    (cl.score_changelog, "campaign", "_block"),
    (cl.cookie_sessions, "cookie", "bucket"),
    (cl.click_bursts, "cookie", "bucket"),
])
def test_ordered_windows_over_clicks_are_split(spark, small, job, key, split):
    parts = _window_partitions(_plan(job(spark, small)))
    assert parts, "expected window operators"
    for cols in parts:
        names = [c.split("#")[0].strip() for c in cols.split(",")]
        if names == [key]:
            continue  # a window over small per-block or per-bucket summaries
        assert key in names and split in names, cols


def test_event_time_is_parsed_once(spark, small):
    plan = cl.hourly_fraud_share(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize("job", [tj.late_clicks_per_campaign, tj.replay_safe_score, tj.event_time_lag_quantiles,
                                 tj.decode_error_summary])
def test_payload_is_parsed_once_per_job(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("job", [cl.click_fraud_score, cl.cookie_click_profile, cl.campaign_first_fake,
                                 cl.score_changelog, cl.cookie_sessions, cl.click_bursts,
                                 cl.deduplicated_click_score, tj.replay_safe_score, tj.late_clicks_per_campaign])
def test_no_cartesian_products(spark, small, job):
    plan = _plan(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_spread_leaves_split_inputs_alone(spark):
    from clickscore.operators.once import spread_over_cores
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread_over_cores(many).rdd.getNumPartitions() == cores * 2
    assert "Exchange" not in _plan(spread_over_cores(many))
    one = spark.range(0, 1000, numPartitions=1)
    assert spread_over_cores(one).rdd.getNumPartitions() == cores


def test_counts_and_rejects_parse_once_and_hash(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(tj, "materialize", lambda df: seen.append(df) or df)
    tj.counts_and_rejects(tj._records(spark, small))
    assert seen[0]._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    plan = _plan(seen[0])
    assert "HashAggregate" in plan and "SortAggregate" not in plan and plan.count("FileScan") == 1


def test_click_features_are_joined_by_narrow_keys(spark):
    """Clicks made up for the test. No shuffle is dealt by the texts of cookies, campaigns or times."""
    from clickscore.operators.classifier import click_features
    clicks = spark.createDataFrame([(1, "k", "a", True, "2026-03-02T00:00:00.5Z"), (2, None, "a", None, None)],
                                   "seq long, cookie string, campId string, isFake boolean, timestamp string")
    features = click_features(clicks)
    shuffles = [line for line in _plan(features).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any(re.search(r"\b(cookie|campId|timestamp|_cookie_text)#", line) for line in shuffles)
    assert sorted(features.columns)[:2] == ["campaign_clicks", "campaign_cookies"] and features.count() == 2
