"""Streaming jobs fed one file per trigger, with restarts on one checkpoint."""

import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickscore.operators import campaigns, codec
from clickscore.plans import publish_jobs, stream_jobs
from clickscore.sources import streams
from clickscore.streaming import jobs

# Three batches of clicks made up for the test: (seq, campaign, isFake) per batch.
BATCHES = [
    [(1, "a", False), (2, "b", False), (3, "c", True)],
    [(4, "a", True), (5, "a", False), (6, "b", False)],
    [(7, "a", False), (8, "c", True)],
]


def _write_clicks(folder, batch_no, rows):
    df = pd.DataFrame({
        "seq": pd.array([r[0] for r in rows], dtype="int64"),
        "cookie": [f"cookie{r[0]}" for r in rows],
        "campId": [r[1] for r in rows],
        "isFake": [r[2] for r in rows],
        "timestamp": ["2024-01-01T00:00:00.000Z"] * len(rows),
    })
    path = os.path.join(folder, f"part-{batch_no}.parquet")
    pq.write_table(pa.Table.from_pandas(df, schema=pa.schema([
        ("seq", pa.int64()), ("cookie", pa.string()), ("campId", pa.string()), ("isFake", pa.bool_()),
        ("timestamp", pa.string())]), preserve_index=False), path)
    stamp = time.time() - 100 + batch_no * 10
    os.utime(path, (stamp, stamp))


def _batches(spark, folder):
    df = spark.read.parquet(folder)
    parsed = df.select("batch_id", F.from_json(codec.payload_text("value"), publish_jobs.SCORE_SCHEMA).alias("s"))
    out = {}
    for r in parsed.collect():
        out.setdefault(r.batch_id, {})[r.s.campaign] = r.s.clickFraud
    return out


def test_score_updates_per_trigger_and_restart(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, sink, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    _write_clicks(src, 0, BATCHES[0])
    _write_clicks(src, 1, BATCHES[1])
    clicks = streams.clicks_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_score_updates(clicks, ckpt, sink))
    assert _batches(spark, sink) == {0: {"c": 1.0}, 1: {"a": 1 / 3}}
    _write_clicks(src, 2, BATCHES[2])
    clicks = streams.clicks_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_score_updates(clicks, ckpt, sink))
    assert _batches(spark, sink) == {0: {"c": 1.0}, 1: {"a": 1 / 3}, 2: {"a": 0.25, "c": 1.0}}
    final = {r.campaign: r.clickFraud for r in publish_jobs.current_scores(spark, sink).collect()}
    assert final == {"a": 0.25, "c": 1.0}


def test_running_counts_continue_after_restart(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, sink, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    for i, rows in enumerate(BATCHES):
        _write_clicks(src, i, rows)
        clicks = streams.clicks_stream(spark, src, max_files_per_trigger=1)
        jobs.await_all(jobs.start_running_counts(clicks, ckpt, sink))
    final = {r.campaign: (r.total_clicks, r.fake_clicks) for r in stream_jobs.latest_counts(spark, sink).collect()}
    assert final == {"a": (4, 1), "b": (2, 0), "c": (2, 2)}


def test_streaming_changelog_equals_batch(spark, small):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, sink, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    clicks = spark.read.parquet(f"{small}/click_log.parquet")
    pdf = clicks.toPandas().sort_values("seq")
    bounds = [0, len(pdf) // 3, 2 * len(pdf) // 3, len(pdf)]
    for i in range(3):
        part = pdf.iloc[bounds[i]:bounds[i + 1]]
        rows = list(zip(part.seq, part.campId, part.isFake))
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        stamp = time.time() - 100 + i * 10
        os.utime(path, (stamp, stamp))
        assert rows
    stream = streams.clicks_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_changelog(stream, ckpt, sink))
    streamed = spark.read.parquet(sink).drop("batch_id")
    batch = campaigns.score_changelog(clicks)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def _write_records(folder, name, rows, stamp):
    df = pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"])
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
                        ("key", pa.binary()), ("value", pa.binary())])
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False), path)
    os.utime(path, (stamp, stamp))


def _record(offset, value):
    """A made-up input record; tests pass deliberately broken payloads too."""
    return ("t", 0, offset, pd.Timestamp("2026-03-02T00:00:00Z"), 0, None, value)


def test_topic_scorer_quarantines_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, topic, quarantine, ckpt = (os.path.join(work, n) for n in ("in", "topic", "quarantine", "ckpt"))
    os.makedirs(src)
    now = time.time() - 100
    _write_records(src, "a.parquet", [_record(0, b'{"campId":"x","isFake":1}'), _record(1, b"junk"),
                                      _record(2, b'{"campId":"x","isFake":0}')], now)
    records = streams.records_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_topic_scorer(records, ckpt, topic, quarantine, print_updates=False))
    _write_records(src, "b.parquet", [_record(3, b'{"campId":"x","isFake":false}'),
                                      _record(4, b'{"campId":"y","isFake":"TRUE"}')], now + 10)
    records = streams.records_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_topic_scorer(records, ckpt, topic, quarantine, print_updates=False))
    final = {r.campaign: r.clickFraud for r in publish_jobs.current_scores(spark, topic).collect()}
    assert final == {"x": 1 / 3, "y": 1.0}
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.offset, r.error, bytes(r.value)) for r in bad] == [(1, "malformed_json", b"junk")]


def test_topic_scorer_repeats_a_trigger_after_a_crash(spark, monkeypatch):
    """A stop between the counts and the published scores counts nothing twice and loses no update."""
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, topic, quarantine, ckpt = (os.path.join(work, n) for n in ("in", "topic", "quarantine", "ckpt"))
    os.makedirs(src)
    bad = _record(1, b"junk")
    _write_records(src, "a.parquet", [_record(0, b'{"campId":"x","isFake":1}'), bad, bad, _record(2, b'{"campId":"x"}'),
                                      _record(3, b'{"isFake":true}')], time.time() - 50)

    def crash(*_args, **_kwargs):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "fan_out", crash)
        with pytest.raises(Exception, match="stopped by the test"):
            jobs.await_all(jobs.start_topic_scorer(streams.records_stream(spark, src), ckpt, topic, quarantine))
    jobs.await_all(jobs.start_topic_scorer(streams.records_stream(spark, src), ckpt, topic, quarantine, print_updates=False))
    assert [tuple(r) for r in publish_jobs.current_scores(spark, topic).collect()] == [("x", 0.5)]
    assert [r.offset for r in spark.read.parquet(quarantine).collect()] == [1, 1]


def test_topic_scorer_strict_mode_stops(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _write_records(src, "a.parquet", [_record(0, b'{"campId":"x","isFake":1}'), _record(1, b"")], time.time() - 50)
    records = streams.records_stream(spark, src)
    queries = jobs.start_topic_scorer(records, os.path.join(work, "ckpt"), os.path.join(work, "topic"),
                                      os.path.join(work, "q"), print_updates=False, on_error="fail")
    with pytest.raises(Exception):
        jobs.await_all(queries)
    published = [f for _root, _dirs, files in os.walk(os.path.join(work, "topic"))
                 for f in files if f.endswith(".parquet")]
    assert published == []


def test_record_copy_is_exactly_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, out, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    now = time.time() - 100
    _write_records(src, "a.parquet", [_record(0, b"x"), _record(0, b"x")], now)
    jobs.await_all(jobs.start_record_copy(streams.records_stream(spark, src), ckpt, out))
    jobs.await_all(jobs.start_record_copy(streams.records_stream(spark, src), ckpt, out))
    _write_records(src, "b.parquet", [_record(1, None)], now + 10)
    jobs.await_all(jobs.start_record_copy(streams.records_stream(spark, src), ckpt, out))
    rows = spark.read.schema(streams.RECORD_SCHEMA).parquet(out).collect()
    assert sorted(r.offset for r in rows) == [0, 0, 1]


def test_incremental_runs_match_batch_score(spark, small):
    from clickscore.operators import scoring
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, sink, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    clicks = spark.read.parquet(f"{small}/click_log.parquet")
    pdf = clicks.toPandas()
    for i in range(4):
        part = pdf.iloc[i::4]
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        if i % 2 == 1:
            jobs.await_all(jobs.start_score_updates(streams.clicks_stream(spark, src), ckpt, sink))
    jobs.await_all(jobs.start_score_updates(streams.clicks_stream(spark, src), ckpt, sink))
    got = publish_jobs.current_scores(spark, sink)
    want = scoring.click_fraud_score(clicks)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_stream_equals_topic_batch(spark, folder):
    from clickscore.plans import topic_jobs
    from tests.conftest import tables_dir
    d = tables_dir(folder)
    streamed = stream_jobs.score_topic_stream(spark, d)
    batch = topic_jobs.score_topic_batch(spark, d).select("campaign", "clickFraud")
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0


def test_stream_source_copies_every_row(spark, small):
    copied = stream_jobs.click_stream_source(spark, small)
    table = spark.read.parquet(f"{small}/click_records.parquet")
    assert copied.count() == table.count() and copied.exceptAll(table).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_safe_stream_equals_batch(spark, folder):
    from clickscore.plans import topic_jobs
    from tests.conftest import tables_dir
    d = tables_dir(folder)
    streamed = stream_jobs.replay_safe_score_stream(spark, d)
    batch = topic_jobs.replay_safe_score(spark, d)
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0


def test_first_sight_drops_replays_across_batches(spark):
    from clickscore.sources.versioned import read_current_version
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, counts, ckpt = (os.path.join(work, n) for n in ("in", "counts", "ckpt"))
    os.makedirs(src)
    now = time.time() - 100
    click = b'{"campId":"x","isFake":true}'
    genuine = b'{"campId":"x","isFake":false}'
    # Made-up records: a first export, then a replay of part of it with one new and one late offset.
    _write_records(src, "a.parquet", [_record(0, click), _record(1, genuine), _record(2, genuine),
                                      _record(5, genuine)], now)
    _write_records(src, "b.parquet", [_record(1, genuine), _record(2, genuine), _record(3, click),
                                      _record(4, genuine), _record(4, genuine)], now + 10)
    records = streams.records_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_replay_safe_scorer(records, ckpt, counts))
    final = spark.read.parquet(read_current_version(spark, counts)).collect()
    assert [(r.campaign, r.total_clicks, r.fake_clicks) for r in final] == [("x", 6, 2)]


def test_stream_jobs_read_tables_stored_as_folders(spark, small):
    import shutil
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    os.makedirs(os.path.join(work, "click_log.parquet"))
    shutil.copy(f"{small}/click_log.parquet", os.path.join(work, "click_log.parquet", "part-0.parquet"))
    got = stream_jobs.score_updates(spark, work)
    from clickscore.operators import scoring
    want = scoring.click_fraud_score(spark.read.parquet(f"{small}/click_log.parquet"))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_watermark_drops_clicks_older_than_it(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, out, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    now = time.time() - 100

    def click(offset, ts, fake):
        # A made-up record for the test.
        return _record(offset, f'{{"campId":"x","isFake":{str(fake).lower()},"timestamp":"{ts}"}}'.encode())

    _write_records(src, "a.parquet", [click(0, "2026-03-02T01:10:00Z", True),
                                      click(1, "2026-03-02T06:30:00Z", False)], now)
    _write_records(src, "b.parquet", [click(2, "2026-03-02T06:40:00Z", True)], now + 10)
    # Third trigger: a click far behind the watermark left by the earlier triggers (06:30 - 2h), and one that
    # moves the watermark past 07:00 so hour 06 closes.
    _write_records(src, "c.parquet", [click(3, "2026-03-02T01:20:00Z", True),
                                      click(4, "2026-03-02T09:00:00Z", False)], now + 20)
    records = streams.records_stream(spark, src, max_files_per_trigger=1)
    jobs.await_all(jobs.start_hourly_share(records, ckpt, out, watermark="2 hours"))
    got = {(r.hour.hour, r.clicks, r.fake_clicks) for r in spark.read.parquet(out).collect()}
    # Hour 01 closed with one click (the late one dropped); hour 06 closed after the 09:00 click. Spark checks
    # lateness against the watermark of the trigger before, so the late click comes a trigger later.
    assert got == {(1, 1, 1), (6, 2, 1)}


def test_running_counts_with_rocksdb_state(spark):
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, sink, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    old = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs.use_rocksdb_state(spark)
    try:
        for i, rows in enumerate(BATCHES):
            _write_clicks(src, i, rows)
            jobs.await_all(jobs.start_running_counts(streams.clicks_stream(spark, src), ckpt, sink))
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", old)
    final = {r.campaign: (r.total_clicks, r.fake_clicks) for r in stream_jobs.latest_counts(spark, sink).collect()}
    assert final == {"a": (4, 1), "b": (2, 0), "c": (2, 2)}


def test_changelog_goes_on_from_stored_counts_after_a_crash(spark, monkeypatch):
    """A trigger that wrote its changelog but not its counts is repeated and counted once."""
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, sink, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    _write_clicks(src, 0, BATCHES[0])
    jobs.await_all(jobs.start_changelog(streams.clicks_stream(spark, src), ckpt, sink))
    _write_clicks(src, 1, BATCHES[1])
    _write_clicks(src, 2, BATCHES[2])
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "merge_batch_counts", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            jobs.await_all(jobs.start_changelog(streams.clicks_stream(spark, src, max_files_per_trigger=1), ckpt, sink))
    jobs.await_all(jobs.start_changelog(streams.clicks_stream(spark, src, max_files_per_trigger=1), ckpt, sink))
    got = sorted((r.seq, r.campaign, r.clickFraud) for r in spark.read.parquet(sink).collect())
    assert got == [(3, "c", 1.0), (4, "a", 1 / 2), (5, "a", 1 / 3), (7, "a", 1 / 4), (8, "c", 1.0)]


def test_seen_offsets_are_kept_per_block(spark, monkeypatch):
    monkeypatch.setattr(jobs, "SEEN_OFFSETS", 8)
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    src, counts, ckpt = (os.path.join(work, n) for n in ("in", "counts", "ckpt"))
    os.makedirs(src)
    click = b'{"campId":"x","isFake":true}'
    # Made-up records: undecodable ones lie between the others, and all are sent twice.
    for i in range(2):
        _write_records(src, f"{i}.parquet", [_record(o, click if o % 3 else b"junk") for o in range(i * 5, 40)], time.time() - 100 + i)
    jobs.await_all(jobs.start_replay_safe_scorer(streams.records_stream(spark, src, max_files_per_trigger=1), ckpt, counts))
    from clickscore.sources.versioned import read_current_version
    assert [r.total_clicks for r in spark.read.parquet(read_current_version(spark, counts)).collect()] == [26]


def test_score_table_of_runs_that_died_or_found_nothing(spark, small):
    from clickscore.operators import scoring
    from clickscore.sources.versioned import read_current_version
    work = tempfile.mkdtemp(prefix="clickscore-stream-")
    arrivals = os.path.join(work, "in")
    clicks = spark.read.parquet(f"{small}/click_log.parquet")
    clicks.limit(0).write.parquet(arrivals)
    stream = lambda: streams.clicks_stream(spark, arrivals)
    stream_jobs.run_scores(stream(), work)
    table = os.path.join(work, "scores")
    assert spark.read.parquet(read_current_version(spark, table)).count() == 0
    clicks.write.mode("append").parquet(arrivals)
    # a run that stopped before it wrote the table
    jobs.await_all(jobs.start_score_updates(stream(), os.path.join(work, "checkpoint"), os.path.join(work, "updates")))
    stream_jobs.run_scores(stream(), work)
    assert sorted(spark.read.parquet(read_current_version(spark, table)).collect()) == sorted(scoring.click_fraud_score(clicks).collect())
