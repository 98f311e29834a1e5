"""Jobs over the raw input topic, checked against pandas over decoded records."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickscore.plans import state_jobs, topic_jobs
from clickscore.session import new_work_dir
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    df = topic_jobs.decoded_records(spark, folder)
    pdf = df.toPandas()
    pdf["broker_ts"] = pd.to_datetime(pdf["broker_ts"])
    return pdf


def _as_dict(df, key, cols):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: tuple(r[c] for c in cols)
            for r in df.collect()}


def _counted(pdf):
    return pdf[pdf.error.isna() & pdf.campId.notna()]


def test_decode_error_summary(spark, folder, decoded):
    got = _as_dict(topic_jobs.decode_error_summary(spark, folder), ["partition", "outcome"], ["records", "share"])
    want = {}
    for part, grp in decoded.fillna({"error": "ok"}).groupby("partition"):
        for outcome, n in grp.error.value_counts().items():
            want[(part, outcome)] = (n, n / len(grp))
    assert got.keys() == want.keys()
    for k, (n, share) in want.items():
        assert got[k][0] == n and abs(got[k][1] - share) < 1e-12


def _scores(pdf):
    c = _counted(pdf)
    out = {}
    for camp, grp in c.groupby("campId"):
        fakes = int(grp.isFake.eq(True).sum())
        if fakes:
            out[camp] = (len(grp), fakes, fakes / len(grp))
    return out


def test_score_topic_batch(spark, folder, decoded):
    got = _as_dict(topic_jobs.score_topic_batch(spark, folder), ["campaign"],
                   ["total_clicks", "fake_clicks", "clickFraud"])
    assert got == _scores(decoded)


def test_replay_safe_score(spark, folder, decoded):
    once = decoded.drop_duplicates(["topic", "partition", "offset"])
    got = _as_dict(topic_jobs.replay_safe_score(spark, folder), ["campaign"],
                   ["total_clicks", "fake_clicks", "clickFraud"])
    assert got == _scores(once)


def test_daily_cumulative_scores(spark, folder, decoded):
    c = _counted(decoded).copy()
    c["day"] = c.broker_ts.dt.tz_localize(None).dt.date if c.broker_ts.dt.tz is not None else c.broker_ts.dt.date
    days = pd.date_range(min(c.day), max(c.day)).date
    want = {}
    for d in days:
        upto = c[c.day <= d]
        for camp, grp in upto.groupby("campId"):
            fakes = int(grp.isFake.eq(True).sum())
            if fakes:
                want[(d, camp)] = (len(grp), fakes, fakes / len(grp))
    got = _as_dict(topic_jobs.daily_cumulative_scores(spark, folder), ["day", "campaign"],
                   ["total_clicks", "fake_clicks", "clickFraud"])
    assert got == want


def _event_micros(text):
    import re
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))",
                     text or "")
    if not m:
        return None
    try:
        base = dt.datetime(*[int(m.group(i)) for i in range(1, 7)], tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((m.group(7) or "").ljust(6, "0")[:6] or 0)
    off = 0 if m.group(8) == "Z" else (1 if m.group(9) == "+" else -1) * (int(m.group(10)) * 3600 + int(m.group(11)) * 60)
    return (int(base.timestamp()) - off) * 1_000_000 + micros


def test_late_clicks_and_lag_quantiles(spark, folder, decoded):
    ok = decoded[decoded.error.isna()].copy()
    ok["ev"] = [_event_micros(t) for t in ok.timestamp]
    ok["broker_us"] = ok.broker_ts.astype("int64") // 1000
    late = _as_dict(topic_jobs.late_clicks_per_campaign(spark, folder), ["campaign"],
                    ["clicks", "late_clicks", "unparsed"])
    want = {}
    for camp, grp in ok[ok.campId.notna()].groupby("campId"):
        lags = grp.broker_us - grp.ev
        want[camp] = (len(grp), int(((lags > 3_600_000_000) & grp.ev.notna()).sum()), int(grp.ev.isna().sum()))
    assert late == want
    quant = {r.partition: r for r in topic_jobs.event_time_lag_quantiles(spark, folder).collect()}
    timed = ok[ok.ev.notna()]
    for part, grp in timed.groupby("partition"):
        lags = np.sort(((grp.broker_us - grp.ev) / 1e6).to_numpy())
        row = quant[part]
        assert row.records == len(lags)
        n = len(lags)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo = lags[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = lags[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo - 1e-6 <= got <= hi + 1e-6


def test_flag_encoding_profile_totals(spark, folder, decoded):
    profile = topic_jobs.flag_encoding_profile(spark, folder)
    total = profile.agg(F.sum("records")).first()[0]
    objects = decoded[decoded.error.isna() | (decoded.error == "bad_flag")]
    assert total == len(objects)
    forms = {r.form for r in profile.select("form").distinct().collect()}
    assert forms <= {"boolean", "number", "string", "missing", "null", "bad"}
    bad = profile.where(F.col("form") == "bad").agg(F.sum("records")).first()[0] or 0
    assert bad == int((decoded.error == "bad_flag").sum())


def test_click_validate_quarantine(spark, folder, decoded):
    records = spark.read.parquet(f"{folder}/click_records.parquet")
    quarantine = os.path.join(new_work_dir(spark, "test_validate"), "q")
    rows = topic_jobs.validate_records(records, "keep", quarantine)
    assert rows.count() == len(decoded)
    bad = spark.read.parquet(quarantine)
    assert bad.count() == int(decoded.error.notna().sum())
    assert set(bad.columns) >= {"partition", "offset", "value", "error"}


def test_click_validate_strict_fails(spark, folder):
    records = spark.read.parquet(f"{folder}/click_records.parquet")
    with pytest.raises(Exception, match="undecodable"):
        topic_jobs.validate_records(records, "fail").collect()


def test_decode_to_click_table_is_idempotent(spark, folder, decoded):
    work = new_work_dir(spark, "test_click_table")
    table, quarantine = os.path.join(work, "t"), os.path.join(work, "q")
    records = spark.read.parquet(f"{folder}/click_records.parquet")
    first_half = records.where(F.col("offset") < 500)
    topic_jobs.merge_click_table(first_half, table, quarantine)
    before = spark.read.parquet(table).count()
    topic_jobs.merge_click_table(records, table, quarantine)
    topic_jobs.merge_click_table(records, table, quarantine)
    clicks = spark.read.parquet(table)
    good = decoded[decoded.error.isna()].drop_duplicates(["topic", "partition", "offset"])
    assert before < clicks.count() == len(good)
    assert clicks.select("topic", "partition", "offset").distinct().count() == len(good)
    bad = decoded[decoded.error.notna()].drop_duplicates(["topic", "partition", "offset"])
    assert spark.read.parquet(quarantine).count() == len(bad)


def test_score_resume(spark, folder, decoded):
    commits = spark.read.parquet(f"{folder}/offset_commits.parquet").toPandas()
    mine = commits[commits.app_id == "fraud-scorer"].sort_values(["committed_at", "committed_offset"])
    pos = mine.groupby(["topic", "partition"]).tail(1).set_index(["topic", "partition"]).committed_offset.to_dict()
    fresh = decoded[[o >= pos.get((t, p), 0) for t, p, o in zip(decoded.topic, decoded.partition, decoded.offset)]]
    state = spark.read.parquet(f"{folder}/count_state.parquet").toPandas()
    counts = {r.campaign: [r.total_clicks, r.fake_clicks] for r in state.itertuples()}
    for camp, grp in _counted(fresh).groupby("campId"):
        c = counts.setdefault(camp, [0, 0])
        c[0] += len(grp)
        c[1] += int(grp.isFake.eq(True).sum())
    want = {k: (t, f, f / t) for k, (t, f) in counts.items() if f >= 1}
    got = _as_dict(state_jobs.score_resume(spark, folder), ["campaign"], ["total_clicks", "fake_clicks", "clickFraud"])
    assert got == want


def test_score_topic_batch_quarantine(spark, folder, decoded):
    work = new_work_dir(spark, "test_batch")
    scores, quarantine = os.path.join(work, "s"), os.path.join(work, "q")
    topic_jobs.score_records_batch(spark.read.parquet(f"{folder}/click_records.parquet"), scores, quarantine)
    bad = spark.read.parquet(quarantine)
    want = decoded[decoded.error.notna()].drop_duplicates(["topic", "partition", "offset"])
    assert bad.count() == len(want)
    got = {(r.partition, r.offset): (r.error, r.value is not None or r.error == "empty_payload") for r in bad.collect()}
    assert got == {(p, o): (e, True) for p, o, e in zip(want.partition, want.offset, want.error)}


def test_versioned_counts_switch_whole(spark, small):
    state_dir = os.path.join(new_work_dir(spark, "test_versions"), "counts")
    assert state_jobs.read_current_version(spark, state_dir) is None
    clicks = spark.read.parquet(f"{small}/click_log.parquet")
    first = state_jobs.upsert_counts(spark, state_dir, clicks)
    second = state_jobs.upsert_counts(spark, state_dir, clicks)
    assert state_jobs.read_current_version(spark, state_dir) == second != first
    once = {r.campaign: (r.total_clicks, r.fake_clicks) for r in spark.read.parquet(first).collect()}
    twice = {r.campaign: (r.total_clicks, r.fake_clicks) for r in spark.read.parquet(second).collect()}
    assert twice == {k: (2 * t, 2 * f) for k, (t, f) in once.items()}
    # A version written without its commit record (an interrupted job) is never current.
    spark.createDataFrame([("x", 1, 1)], "campaign string, total_clicks long, fake_clicks long").write.parquet(
        os.path.join(state_dir, "versions", "v=000003-interrupted"))
    assert state_jobs.read_current_version(spark, state_dir) == second
    third = state_jobs.upsert_counts(spark, state_dir, clicks)
    assert state_jobs.read_current_version(spark, state_dir) == third and "interrupted" not in third


def test_replayed_stream_batch_is_merged_once(spark, small):
    from clickscore.sources.versioned import read_current_version
    state_dir = os.path.join(new_work_dir(spark, "test_batch_merge"), "counts")
    clicks = spark.read.parquet(f"{small}/click_log.parquet")
    first = state_jobs.merge_batch_counts(spark, state_dir, clicks, 0)
    assert state_jobs.merge_batch_counts(spark, state_dir, clicks, 0) is None
    assert read_current_version(spark, state_dir) == first
    second = state_jobs.merge_batch_counts(spark, state_dir, clicks, 1)
    assert read_current_version(spark, state_dir) == second


def test_score_jump_alerts(spark, folder):
    daily = topic_jobs.daily_cumulative_scores(spark, folder).toPandas().sort_values(["campaign", "day"])
    want = set()
    for camp, grp in daily.groupby("campaign"):
        scores = grp.clickFraud.tolist()
        days = grp.day.tolist()
        for i in range(1, len(scores)):
            if scores[i] - scores[i - 1] > 0.05:
                want.add((days[i], camp))
    got = {(r.day, r.campaign) for r in topic_jobs.score_jump_alerts(spark, folder).collect()}
    assert got == want


def test_consumer_lag_same_rows_with_and_without_broadcast(spark, folder):
    from clickscore.operators import topic
    commits = spark.read.parquet(f"{folder}/offset_commits.parquet")
    records = spark.read.parquet(f"{folder}/click_records.parquet")
    small = topic.consumer_lag(commits, records)
    large = topic.consumer_lag(commits, records, broadcast_limit=0)
    assert small.count() == large.count() and small.exceptAll(large).count() == 0


def test_score_reconcile_statuses(spark):
    import datetime as dt
    import tempfile
    d = tempfile.mkdtemp(prefix="clickscore-reconcile-")
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up output records and stored counts for the test.
    records = [
        ("s", 0, 0, t0, 0, b"a", b'{"campaign":"a","clickFraud":0.5}'),
        ("s", 0, 1, t0 + dt.timedelta(hours=1), 0, b"b", b'{"campaign":"b","clickFraud":0.1}'),
        ("s", 0, 2, t0, 0, b"c", b'{"campaign":"c","clickFraud":0.3}'),
        ("s", 0, 3, t0 + dt.timedelta(hours=1), 0, b"c", None),
        ("s", 0, 4, t0, 0, b"e", b'{"campaign":"e","clickFraud":1.0}'),
    ]
    spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp, "
                                   "timestampType int, key binary, value binary").write.parquet(
        f"{d}/score_records.parquet")
    state = [("a", 10, 5), ("b", 10, 2), ("c", 4, 1), ("d", 8, 2), ("z", 3, 0)]
    spark.createDataFrame(state, "campaign string, total_clicks long, fake_clicks long").write.parquet(
        f"{d}/count_state.parquet")
    got = {r.campaign: (r.published, r.expected, r.status) for r in state_jobs.score_reconcile(spark, d).collect()}
    assert got == {
        "a": (0.5, 0.5, "match"), "b": (0.1, 0.2, "mismatch"), "c": (None, 0.25, "unpublished"),
        "d": (None, 0.25, "unpublished"), "e": (1.0, None, "unexpected"),
    }
