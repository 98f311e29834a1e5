import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickscore.operators import scoring
from clickscore.plans import click_log_jobs as jobs
from tests.oracle import assert_same_rows

CLICK_COLS = "seq long, cookie string, campId string, isFake boolean, timestamp string"


def test_sample_clicks_score_only_campaigns_with_fakes(spark):
    clicks = spark.createDataFrame(
        [(1, "c1", "foo", False, "t"), (2, "c2", "bar", True, "t"), (3, "c3", "bar", False, "t")], CLICK_COLS)
    rows = scoring.click_fraud_score(clicks).collect()
    assert [(r.campaign, r.clickFraud) for r in rows] == [("bar", 0.5)]


def test_odd_rows(spark):
    # Clicks made up for the test.
    rows = [
        (1, "c", None, True, None),       # no campaign: dropped
        (2, "c", "", True, None),         # empty campaign counts
        (3, "c", "a", None, None),        # null flag counts in the total only
        (4, "c", "a", True, None),
        (5, "c", "a", True, None),        # repeats count
        (6, "c", "A", False, None),       # case tells campaigns apart
        (7, None, " a", True, None),
    ]
    clicks = spark.createDataFrame(rows, CLICK_COLS)
    got = {r.campaign: r.clickFraud for r in scoring.click_fraud_score(clicks).collect()}
    assert got == {"": 1.0, "a": 2 / 3, " a": 1.0}
    counts = {r.campaign: (r.total_clicks, r.fake_clicks) for r in scoring.campaign_counts(clicks).collect()}
    assert counts == {"": (1, 1), "a": (3, 2), "A": (1, 0), " a": (1, 1)}


def test_fused_and_joined_forms_agree(spark, medium):
    clicks = spark.read.parquet(f"{medium}/click_log.parquet")
    joined = scoring.to_scores(scoring.join_counts(scoring.total_counts(clicks), scoring.fake_counts(clicks)))
    fused = scoring.click_fraud_score(clicks)
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0


def test_flagship_plan_has_one_shuffle_and_no_python(spark, medium):
    df = jobs.click_fraud_score(spark, medium)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan and "BatchEvalPython" not in plan, plan


def test_adding_genuine_click_lowers_score(spark):
    base = [(1, "x", "a", True, None), (2, "x", "a", False, None)]
    more = base + [(3, "y", "a", False, None)]
    s1 = scoring.click_fraud_score(spark.createDataFrame(base, CLICK_COLS)).first().clickFraud
    s2 = scoring.click_fraud_score(spark.createDataFrame(more, CLICK_COLS)).first().clickFraud
    assert s2 < s1


@pytest.mark.parametrize("job,sql", [
    (jobs.click_fraud_score, jobs.CLICK_FRAUD_SCORE_SQL),
    (jobs.total_clicks_per_campaign, jobs.TOTAL_CLICKS_PER_CAMPAIGN_SQL),
    (jobs.fake_clicks_per_campaign, jobs.FAKE_CLICKS_PER_CAMPAIGN_SQL),
    (jobs.click_fraud_score_with_zero, jobs.CLICK_FRAUD_SCORE_WITH_ZERO_SQL),
    (jobs.global_fraud_share, jobs.GLOBAL_FRAUD_SHARE_SQL),
    (jobs.fake_click_extract, jobs.FAKE_CLICK_EXTRACT_SQL),
    (jobs.top_fraud_campaigns, jobs.TOP_FRAUD_CAMPAIGNS_SQL),
    (jobs.deduplicated_click_score, jobs.DEDUPLICATED_CLICK_SCORE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_click_log_jobs_match_sql(spark, job, sql, folder):
    from tests.conftest import tables_dir
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), sql, d) >= 0

campaign_names = st.sampled_from(["a", "A", " a", "", "\u00e9t\u00e9", "e\u0301te\u0301", None])
click_rows = st.lists(st.tuples(campaign_names, st.one_of(st.none(), st.booleans())), min_size=1, max_size=30)


@settings(max_examples=25, deadline=None)
@given(click_rows, st.integers(min_value=1, max_value=4))
def test_score_is_independent_of_split_and_order(spark, rows, parts):
    clicks = spark.createDataFrame([(i, "c", camp, fake, None) for i, (camp, fake) in enumerate(rows)], CLICK_COLS)
    whole = {r.campaign: r.clickFraud for r in scoring.click_fraud_score(clicks).collect()}
    merged = None
    for p in range(parts):
        counts = scoring.campaign_counts(clicks.where(F.col("seq") % parts == p))
        merged = counts if merged is None else scoring.merge_counts(merged, counts)
    split = {r.campaign: r.clickFraud for r in scoring.to_scores(scoring.scored(merged)).collect()}
    assert split == whole
    assert all(0.0 < v <= 1.0 for v in whole.values())
    totals = {}
    for camp, fake in rows:
        if camp is not None:
            t, f = totals.get(camp, (0, 0))
            totals[camp] = (t + 1, f + (fake is True))
    assert whole == {c: f / t for c, (t, f) in totals.items() if f}


def test_last_changelog_row_equals_the_score(spark, odd):
    from clickscore.operators import campaigns
    clicks = spark.read.parquet(f"{odd}/click_log.parquet")
    log = campaigns.score_changelog(clicks, block=97)
    last = log.groupBy("campaign").agg(F.max_by("clickFraud", "seq").alias("clickFraud"))
    score = scoring.click_fraud_score(clicks)
    assert last.count() == score.count() and last.exceptAll(score).count() == 0


def test_global_share_of_no_clicks_is_null(spark):
    # Made-up clicks, none with a campaign.
    clicks = spark.createDataFrame([(1, "c", None, True, None)], CLICK_COLS)
    row = scoring.global_fraud_share(clicks).first()
    assert (row.clicks, row.fake_clicks, row.share) == (0, 0, None)


def test_with_zero_restricted_to_fakes_equals_the_score(spark, odd):
    with_zero = jobs.click_fraud_score_with_zero(spark, odd)
    restricted = with_zero.where(F.col("fake_clicks") >= 1).select("campaign", "clickFraud")
    score = jobs.click_fraud_score(spark, odd)
    assert restricted.count() == score.count() and restricted.exceptAll(score).count() == 0
    assert with_zero.where((F.col("fake_clicks") == 0) & (F.col("clickFraud") != 0.0)).count() == 0
