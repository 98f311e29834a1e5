"""Jobs that commit several tables at once, with crashes between any two writes."""

import os

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickscore.operators import classifier, in_force
from clickscore.plans import click_log_jobs, publish_jobs, service_jobs, state_jobs, stream_jobs, topic_jobs
from clickscore.session import new_work_dir
from clickscore.sources import streams, tables, versioned
from clickscore.streaming import jobs
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows

POSITION = ["topic", "partition", "offset"]


def decoded_once(spark, folder):
    """Countable clicks of the input topic in pandas, each position once."""
    frame = topic_jobs.decoded_records(spark, folder).toPandas().drop_duplicates(POSITION)
    return frame[frame.error.isna() & frame.campId.notna()]


def resume_positions(folder, app="fraud-scorer"):
    commits = pd.read_parquet(os.path.join(folder, "offset_commits.parquet"))
    last = commits[commits.app_id == app].sort_values(["committed_at", "committed_offset"]).groupby(["topic", "partition"]).last()
    return last.committed_offset.to_dict()


def commits(state_dir):
    return len(os.listdir(os.path.join(state_dir.removeprefix("file:"), "commits")))


@pytest.mark.parametrize("folder,most", [("sf0.001", 50_000_000), ("sf0.001", 40), ("odd", 100)])
def test_service_restarts_publish_the_same_scores(spark, folder, most):
    folder = tables_dir(folder)
    clicks, start = decoded_once(spark, folder), resume_positions(folder)
    new = clicks[[o >= start.get((t, p), 0) for t, p, o in zip(clicks.topic, clicks.partition, clicks.offset)]]
    state = pd.read_parquet(os.path.join(folder, "count_state.parquet")).set_index("campaign")
    expected = {r.campaign: (r.clickFraud, False) for r in state_jobs.score_topic_compact(spark, folder).collect()}
    for campaign, group in new.groupby("campId"):
        total, fake = len(group), int(group.isFake.eq(True).sum())
        if campaign in state.index:
            total, fake = total + state.total_clicks[campaign], fake + state.fake_clicks[campaign]
        if fake:
            expected[campaign] = (fake / total, True)
    got = service_jobs.scoring_service_restart(spark, folder, most_offsets=most).collect()
    assert len(got) == len(expected) and {r.campaign: (r.clickFraud, r.updated) for r in got} == expected
    assert any(r.updated for r in got)


def test_service_counts_nothing_twice_after_a_crash(spark, small, monkeypatch):
    records, state = tables.click_records(spark, small), tables.count_state(spark, small)
    start = spark.createDataFrame([], "topic string, partition int, position long")
    whole, broken = new_work_dir(spark, "service_test"), new_work_dir(spark, "service_test")
    assert service_jobs.run_service(records, whole, state, start)
    assert not service_jobs.run_service(records, whole, state, start) and commits(whole) == 1
    write, calls = versioned.write_part, []

    def failing(df, state_dir, table):
        calls.append(table)
        if len(calls) in (1, 3, 6):
            raise RuntimeError("stopped")
        return write(df, state_dir, table)

    monkeypatch.setattr(versioned, "write_part", failing)
    for _ in range(3):
        with pytest.raises(RuntimeError, match="stopped"):
            service_jobs.run_service(records, broken, state, start, 50)
    assert versioned.current_tables(spark, broken) == {}
    while service_jobs.run_service(records, broken, state, start, 50):
        pass
    columns = ["campaign", "total_clicks", "fake_clicks"]
    one, other = (versioned.current_tables(spark, d)["counts"].select(columns) for d in (whole, broken))
    assert sorted(one.collect()) == sorted(other.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuilt_counts(spark, folder):
    folder = tables_dir(folder)
    clicks, end = decoded_once(spark, folder), resume_positions(folder)
    old = clicks[[o < end.get((t, p), 0) for t, p, o in zip(clicks.topic, clicks.partition, clicks.offset)]]
    counts = {c: (len(g), int(g.isFake.eq(True).sum())) for c, g in old.groupby("campId")}
    stored = {r.campaign: (r.total_clicks, r.fake_clicks) for r in tables.count_state(spark, folder).collect()}
    expected = set()
    for campaign in counts.keys() | stored.keys():
        (total, fake), (had, had_fake) = counts.get(campaign, (0, 0)), stored.get(campaign, (0, 0))
        expected.add((campaign, total, fake, had - total, had_fake - fake))
    assert set(map(tuple, service_jobs.count_state_rebuild(spark, folder).collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_reprocessed_equals_first_ingest_with_the_words(spark, folder):
    records = tables.click_records(spark, tables_dir(folder))
    later, first = new_work_dir(spark, "ingest_test"), new_work_dir(spark, "ingest_test")
    service_jobs.ingest(records.where("offset % 3 = 0"), later)
    service_jobs.ingest(records, later)
    known = versioned.current_tables(spark, later)
    assert known["clicks"].count() + known["quarantine"].count() == records.select(POSITION).distinct().count()
    result = service_jobs.reprocess_quarantine(spark, later, service_jobs.FLAG_WORDS).collect()
    assert len(result) == known["quarantine"].count()
    recovered = [r for r in result if r.error is None]
    assert recovered and all(r.isFake is not None for r in recovered) and all(r.isFake is None for r in result if r.error)
    done = commits(later)
    service_jobs.reprocess_quarantine(spark, later, service_jobs.FLAG_WORDS)
    service_jobs.ingest(records, later)
    assert commits(later) == done
    service_jobs.ingest(records, first, service_jobs.FLAG_WORDS)
    one, other = (versioned.current_tables(spark, d) for d in (later, first))
    for table in ("clicks", "counts", "quarantine"):
        columns = [c for c in other[table].columns if c not in ("key", "value")]
        assert sorted(map(str, one[table].select(columns).collect())) == sorted(map(str, other[table].select(columns).collect()))


def test_only_strings_are_flag_words(spark):
    """Made-up payloads with odd flags."""
    flags = {'"Yes"': True, '"F"': False, '" yes"': None, '"2"': True, "2": None, '["yes"]': None, '""': None, "{yes:1}": None}
    rows = [("t", 0, i, None, None, f'{{"campId":"c","isFake":{flag}}}'.encode()) for i, flag in enumerate(flags)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    state = new_work_dir(spark, "flag_words_test")
    service_jobs.ingest(records, state)
    found = service_jobs.reprocess_quarantine(spark, state, service_jobs.FLAG_WORDS | {"2": True}).orderBy("offset").collect()
    assert [r.isFake for r in found] == list(flags.values())
    assert [r.error for r in found] == [None if f is not None else "bad_flag" for f in flags.values()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_in_force_equal_a_sorted_merge(spark, folder):
    folder = tables_dir(folder)
    clicks = decoded_once(spark, folder)
    scores = pd.read_parquet(os.path.join(folder, "score_records.parquet")).drop_duplicates(POSITION)
    parsed = state_jobs.score_topic_decode(spark, folder).toPandas().drop_duplicates(["partition", "offset"])
    scores = scores.merge(parsed, on=["partition", "offset"]).sort_values(["timestamp", "partition", "offset"])
    utc = lambda times: pd.to_datetime(times, utc=True).astype("datetime64[us, UTC]")
    expected = pd.merge_asof(clicks.assign(at=utc(clicks.broker_ts)).sort_values("at"),
                             scores.assign(at=utc(scores.timestamp))[["key_text", "at", "clickFraud"]],
                             on="at", left_by="campId", right_by="key_text")
    expected = {(r.topic, r.partition, r.offset): None if pd.isna(r.clickFraud) else r.clickFraud for r in expected.itertuples()}
    got = topic_jobs.clicks_with_published_score(spark, folder).collect()
    assert len(got) == len(expected) and {(r.topic, r.partition, r.offset): r.clickFraud for r in got} == expected
    assert all((r.published_at is None) == (r.clickFraud is None) and (r.published_at is None or r.published_at <= r.arrived_at) for r in got)
    assert any(v is not None for v in expected.values())


@pytest.mark.parametrize("seconds", [1, 60, 10**6])
def test_score_in_force_across_blocks(spark, seconds):
    """A null score ends the one before; scores at the time of the click count; other campaigns' don't."""
    at = lambda column: F.timestamp_seconds(column).alias(column)
    scores = spark.createDataFrame([("a", 100, 0, 1, 0.1), ("a", 100, 1, 0, 0.2), ("a", 900, 0, 2, None), ("a", 5000, 0, 3, 0.4), ("b", 0, 0, 4, 0.9)],
                                   "campaign string, published_at long, partition int, offset long, clickFraud double")
    clicks = spark.createDataFrame([("a", t) for t in (99, 100, 899, 900, 4999, 5000, 90000)] + [("c", 100)], "campaign string, arrived_at long")
    found = in_force.score_in_force(clicks.select("campaign", at("arrived_at")), scores.select("campaign", at("published_at"), "partition", "offset", "clickFraud"), seconds)
    got = sorted((r.campaign, r.t, r.clickFraud, r.p) for r in found.select("*", F.unix_seconds("arrived_at").alias("t"), F.unix_seconds("published_at").alias("p")).collect())
    assert got == [("a", 99, None, None), ("a", 100, 0.2, 100), ("a", 899, 0.2, 100), ("a", 900, None, None), ("a", 4999, None, None),
                   ("a", 5000, 0.4, 5000), ("a", 90000, 0.4, 5000), ("c", 100, None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_click_stream(spark, folder):
    assert_same_rows(stream_jobs.click_publish_stream(spark, tables_dir(folder)), publish_jobs.CLICK_SINK_SQL, tables_dir(folder))


def test_click_publisher_stopped_and_restarted(spark, small):
    """More clicks arrive between a stop and the restart; every click is published once."""
    work = new_work_dir(spark, "publisher_test")
    clicks = tables.click_log(spark, small)
    arrivals, checkpoint, topic = (os.path.join(work, n) for n in ("arrivals", "checkpoint", "topic"))
    clicks.where("seq % 2 = 0").repartition(6).write.parquet(arrivals)
    query = jobs.start_click_publisher(streams.clicks_stream(spark, arrivals, max_files_per_trigger=1), checkpoint, topic, {"processingTime": "0 seconds"})
    while not query.recentProgress:
        query.awaitTermination(0.05)
    query.stop()
    clicks.where("seq % 2 = 1").write.mode("append").parquet(arrivals)
    jobs.await_all(jobs.start_click_publisher(streams.clicks_stream(spark, arrivals, max_files_per_trigger=2), checkpoint, topic))
    assert sorted(r.seq for r in spark.read.parquet(topic).select("seq").collect()) == sorted(r.seq for r in clicks.select("seq").collect())


def test_new_clicks_are_scored_without_their_labels(spark, monkeypatch):
    folder = tables_dir("sf0.01")
    found = click_log_jobs.new_click_fake_probability(spark, folder)
    assert found.columns == ["topic", "partition", "offset", "campId", "p_fake"]
    clicks = topic_jobs.decoded_records(spark, folder).where("error is null").dropDuplicates(POSITION)
    joined = found.join(clicks.select(*POSITION, F.col("isFake").cast("double").alias("label")), POSITION).cache()
    assert joined.count() == found.count() == clicks.count() and joined.where("p_fake is null or p_fake not between 0 and 1").isEmpty()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fake").evaluate(joined.where("label is not null"))
    assert auc >= 0.85
