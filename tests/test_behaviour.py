"""Cookie, campaign, sketch, smoothing, graph, sampling and classifier jobs,
checked against brute force, exact counts or held-out accuracy."""

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscore.operators import cookies, graph, sampling, sketches, smoothing
from clickscore.plans import click_log_jobs as cl
from tests.conftest import tables_dir

CLICKS = "seq long, cookie string, campId string, isFake boolean, timestamp string"


def test_sessions_and_bursts_on_odd_rows(spark):
    # Clicks made up for the test, with edge cases at the gap and bucket borders.
    rows = [
        (1, "k", "a", True, "2026-03-02T00:00:00Z"),
        (2, "k", "a", False, "2026-03-02T00:00:00Z"),        # equal time, same session
        (3, "k", "b", True, "2026-03-02T00:30:00Z"),         # exactly the gap: same session
        (4, "k", "b", False, "2026-03-02T01:00:00.000001Z"),  # just over the gap: new session
        (5, "k", None, True, "2026-03-02T01:00:30+00:00"),
        (6, "k", "a", False, "not a time"),                  # no event time: skipped
        (7, None, "a", True, "2026-03-02T00:00:00Z"),        # no cookie: skipped
        (8, "j", "a", True, "2026-03-02T00:59:59.999Z"),     # crosses an hour bucket
        (9, "j", "a", False, "2026-03-02T01:29:00Z"),
    ]
    clicks = spark.createDataFrame(rows, CLICKS)
    got = sorted((r.cookie, r.session_start.isoformat(), r.session_end.isoformat(), r.clicks, r.fake_clicks,
                  r.campaigns) for r in cookies.cookie_sessions(clicks).collect())
    assert got == [
        ("j", "2026-03-02T00:59:59.999000", "2026-03-02T01:29:00", 2, 1, 1),
        ("k", "2026-03-02T00:00:00", "2026-03-02T00:30:00", 3, 2, 2),
        ("k", "2026-03-02T01:00:00.000001", "2026-03-02T01:00:30", 2, 1, 1),
    ]
    bursts = {r.cookie: (r.burst_start.isoformat(), r.burst_clicks, r.burst_fakes)
              for r in cookies.click_bursts(clicks, span_seconds=60, min_clicks=2).collect()}
    assert bursts == {"k": ("2026-03-02T00:00:00", 2, 1), }


def test_burst_window_is_half_open(spark):
    # Made-up clicks: 3 at t, then more from t + 60s on, which fall outside [t, t + 60s).
    rows = [(i, "k", "a", i % 2 == 0, ts) for i, ts in enumerate(
        ["2026-03-02T00:00:00Z"] * 3 + ["2026-03-02T00:01:00Z", "2026-03-02T00:01:00.5Z", "2026-03-02T00:01:59Z",
                                         "2026-03-02T00:01:59.9Z"])]
    clicks = spark.createDataFrame(rows, CLICKS)
    r = cookies.click_bursts(clicks, span_seconds=60, min_clicks=1).collect()[0]
    assert (r.burst_start.isoformat(), r.burst_clicks) == ("2026-03-02T00:01:00", 4)


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in edges:
        parent[find(("c", c))] = find(("p", p))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ck = sorted(n[1] for n in members if n[0] == "c")
        camps = sum(1 for n in members if n[0] == "p")
        for c in ck:
            out[c] = (ck[0], len(ck), camps)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    clicks = spark.read.parquet(f"{tables_dir(folder)}/click_log.parquet")
    edges = [(r.cookie, r.campaign) for r in graph.fake_click_edges(clicks).collect()]
    want = _union_find(edges)
    got = {r.cookie: (r.component, r.cookies, r.campaigns) for r in graph.campaign_cookie_components(clicks).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    rows = [(i, f"k{i}", f"p{i // 2}", True, None) for i in range(12)] + [(99, "k0", "p5", False, None)]
    got = graph.campaign_cookie_components(spark.createDataFrame(rows, CLICKS)).collect()
    assert {r.component for r in got} == {"k0", "k10", "k2", "k4", "k6", "k8"}
    assert {(r.cookies, r.campaigns) for r in got} == {(2, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_variants_brute_force(spark, folder):
    pdf = spark.read.parquet(f"{tables_dir(folder)}/click_log.parquet").toPandas()
    pdf = pdf[pdf.campId.notna()]
    counts = pdf.campId.value_counts().to_dict()
    norm = {c: unicodedata.normalize("NFC", c).strip().lower() for c in counts}
    groups = {}
    for c, n in norm.items():
        groups.setdefault(n, set()).add(c)
    want = {c: (norm[c], counts[c]) for c in counts if len(groups[norm[c]]) >= 2}
    got = {r.variant: (r.normalized, r.clicks) for r in cl.campaign_key_variants(spark, tables_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = {r.campaign: r.cookies for r in cl.distinct_cookies_per_campaign(spark, d).collect() if r.cookies}
    approx = {r.campaign: r.cookies_estimate for r in cl.approx_distinct_cookies_per_campaign(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for camp, n in exact.items():
        assert abs(approx[camp] - n) <= 0.05 * n, (camp, n, approx[camp])


def test_cookie_sketches_merge_over_disjoint_parts(spark, medium):
    clicks = spark.read.parquet(f"{medium}/click_log.parquet")
    left = sketches.cookie_sketches(clicks.where(F.col("seq") % 2 == 0))
    right = sketches.cookie_sketches(clicks.where(F.col("seq") % 2 == 1))
    merged = {r.campaign: r.cookies_estimate
              for r in sketches.estimate_cookies(sketches.merge_cookie_sketches(left, right)).collect()}
    exact = {r.campaign: r.cookies for r in cookies.distinct_cookies_per_campaign(clicks).collect() if r.cookies}
    for camp, n in exact.items():
        assert abs(merged[camp] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles_within_rank_error(spark, folder):
    d = tables_dir(folder)
    scores = np.sort([r.clickFraud for r in cl.click_fraud_score(spark, d).collect()])
    row = cl.approx_score_quantiles(spark, d).first()
    n = len(scores)
    assert row.campaigns == n
    for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = scores[max(0, math.ceil((q - 0.01) * n) - 1)]
        hi = scores[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        assert lo <= got <= hi


def test_score_quantiles_empty(spark):
    clicks = spark.createDataFrame([(1, "c", "a", False, None)], CLICKS)
    row = sketches.approx_score_quantiles(clicks).first()
    assert (row.campaigns, row.p10, row.p50, row.p90, row.p99) == (0, None, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    d = tables_dir(folder)
    fakes = {r.campaign: r.fake_clicks for r in cl.fake_clicks_per_campaign(spark, d).collect()}
    total = sum(fakes.values())
    got = {r.campaign: r.fake_estimate for r in cl.heavy_hitter_campaigns_approx(spark, d).collect()}
    for camp, n in fakes.items():
        if n / total > 0.01:
            assert camp in got
        if n / total < 0.009:
            assert camp not in got
    for camp, est in got.items():
        assert fakes[camp] <= est <= fakes[camp] + 0.001 * total


def _loglik(alpha, beta, ks, ns):
    lg = math.lgamma
    return sum(lg(k + alpha) + lg(n - k + beta) - lg(n + alpha + beta) - lg(alpha) - lg(beta) + lg(alpha + beta)
               for k, n in zip(ks, ns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_smoothing_fit_is_a_likelihood_maximum(spark, folder):
    rows = cl.fraud_share_smoothed(spark, tables_dir(folder)).collect()
    alpha, beta = rows[0].alpha, rows[0].beta
    ks = [r.fake_clicks for r in rows]
    ns = [r.total_clicks for r in rows]
    best = _loglik(alpha, beta, ks, ns)
    for da in (0.98, 1.02):
        for db in (0.98, 1.02):
            assert _loglik(alpha * da, beta * db, ks, ns) <= best + 1e-6
    prior = alpha / (alpha + beta)
    for r in rows:
        raw = r.fake_clicks / r.total_clicks
        assert min(raw, prior) - 1e-12 <= r.smoothed <= max(raw, prior) + 1e-12


def test_smoothing_falls_back_when_likelihood_keeps_rising(spark):
    # Made-up counts where every campaign has the same share: no spread, so alpha + beta grows without bound.
    counts = spark.createDataFrame([(f"c{i}", 100, 10) for i in range(20)],
                                   "campaign string, total_clicks long, fake_clicks long")
    alpha, beta = smoothing.fit_beta_prior(counts)
    assert alpha == pytest.approx(0.1 * 1e6) and beta == pytest.approx(0.9 * 1e6)


def test_audit_sample_laws(spark, medium):
    clicks = spark.read.parquet(f"{medium}/click_log.parquet")
    small = {r.seq for r in sampling.audit_sample(clicks, 0.01, 3).collect()}
    large = {r.seq for r in sampling.audit_sample(clicks, 0.05, 3).collect()}
    shuffled = {r.seq for r in sampling.audit_sample(clicks.repartition(7), 0.01, 3).collect()}
    assert small <= large and small == shuffled and 0 < len(small) < len(large)


def test_generated_clicks_are_repeatable(spark):
    ids = spark.range(1000)
    clicks = sampling.generate_clicks(ids)
    counts = {r.campId: (r.total, r.fakes) for r in clicks.groupBy("campId").agg(
        F.count("*").alias("total"), F.count_if("isFake").alias("fakes")).collect()}
    assert counts == {"foo": (504, 245), "bar": (496, 240)}
    again = sampling.generate_clicks(spark.range(1000).repartition(5))
    assert clicks.exceptAll(again).count() == 0
    first = clicks.where("seq = 1").first()
    assert first.timestamp == "2024-01-01T00:00:04.500Z" and len(first.cookie) == 32


def test_any_bigint_is_a_click_id(spark, tmp_path):
    """Made-up ids, also those whose time would overflow or leave the years of four digits."""
    ends = [-14186592000, 55932940799]
    ids = [0, 1, -1, *ends, ends[0] - 1, ends[1] + 1, 10**12, 10**15, 2**63 - 1, -2**63]
    spark.createDataFrame([(i,) for i in ids], "seq long").write.parquet(f"{tmp_path}/click_log.parquet")
    spark_rows = {r.seq: r.timestamp for r in cl.generate_clicks(spark, str(tmp_path)).collect()}
    assert len(spark_rows) == len(ids) and all(len(t) == 24 for t in spark_rows.values())
    assert spark_rows[-1] == "2023-12-31T23:59:55.500Z" and spark_rows[ends[1]] == spark_rows[ends[0] - 1] == "9999-12-31T23:59:55.500Z"
    assert spark_rows[ends[0]] == spark_rows[ends[1] + 1] == "0001-01-01T00:00:00.000Z"


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_classifier_held_out_auc(spark, folder):
    from clickscore.operators import classifier
    features = classifier.click_features(spark.read.parquet(f"{tables_dir(folder)}/click_log.parquet"))
    model = classifier.train(features)
    held = features.where(F.col("isFake").isNotNull() & classifier.is_held_out())
    assert classifier.held_out_auc(classifier.score(model, held)) >= 0.80
    out = cl.fake_click_classifier(spark, tables_dir(folder))
    expected = spark.read.parquet(f"{tables_dir(folder)}/click_log.parquet").where(
        F.col("isFake").isNotNull() & (F.col("seq") % 5 == 0)).count()
    rows = out.collect()
    assert len(rows) == expected and all(0.0 <= r.p_fake <= 1.0 for r in rows)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_changelog_blocks_give_the_same_rows(spark, block):
    from clickscore.operators import campaigns
    from tests.oracle import assert_same_rows
    d = tables_dir("odd")
    clicks = spark.read.parquet(f"{d}/click_log.parquet")
    assert_same_rows(campaigns.score_changelog(clicks, block=block), cl.SCORE_CHANGELOG_SQL, d)


@pytest.mark.parametrize("bucket_seconds", [60, 600, 86_400])
def test_session_buckets_give_the_same_rows(spark, bucket_seconds):
    from tests.oracle import assert_same_rows
    d = tables_dir("sf0.01")
    clicks = spark.read.parquet(f"{d}/click_log.parquet")
    assert_same_rows(cookies.cookie_sessions(clicks, bucket_seconds=bucket_seconds), cl.COOKIE_SESSIONS_SQL, d)


def test_components_on_a_long_chain(spark):
    # A path k0 - p0 - k1 - p1 - ... - k40: one component labelled k0 (made-up ids).
    rows = []
    for i in range(40):
        rows.append((2 * i, f"k{i:02d}", f"p{i:02d}", True, None))
        rows.append((2 * i + 1, f"k{i + 1:02d}", f"p{i:02d}", True, None))
    got = graph.campaign_cookie_components(spark.createDataFrame(rows, CLICKS)).collect()
    assert {(r.component, r.cookies, r.campaigns) for r in got} == {("k00", 41, 40)}
    assert len(got) == 41


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_first_fake_blocks_give_the_same_rows(spark, block):
    from clickscore.operators import campaigns
    from tests.oracle import assert_same_rows
    d = tables_dir("odd")
    clicks = spark.read.parquet(f"{d}/click_log.parquet")
    assert_same_rows(campaigns.campaign_first_fake(clicks, block=block), cl.CAMPAIGN_FIRST_FAKE_SQL, d)


def test_heavy_hitters_with_tiny_summaries(spark):
    from clickscore.operators import sketches
    # Made-up fake clicks: two hot campaigns and a long tail, in many tasks, with a summary of 10 counters.
    rows = [(i, "c", "hot-a" if i % 3 == 0 else ("hot-b" if i % 7 == 0 else f"tail-{i % 500}"), True, None)
            for i in range(20_000)]
    clicks = spark.createDataFrame(rows, CLICKS).repartition(13)
    exact = {}
    for _seq, _cookie, camp, _fake, _ts in rows:
        exact[camp] = exact.get(camp, 0) + 1
    total = len(rows)
    got = {r.campaign: r.fake_estimate
           for r in sketches.heavy_hitter_campaigns(clicks, phi=0.1, max_error=0.1).collect()}
    assert {c for c, n in exact.items() if n > 0.1 * total} <= set(got)
    assert not {c for c, n in exact.items() if n < 0.09 * total} & set(got)
    for camp, est in got.items():
        assert exact[camp] <= est <= exact[camp] + 0.1 * total
