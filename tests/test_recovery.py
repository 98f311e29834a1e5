"""Restarts, tables in folders, and work that must not grow with a path's length."""

import glob
import os

from pyspark.sql import functions as F

from clickscore.operators import cookies, graph, smoothing, topic
from clickscore.plans import stream_jobs
from clickscore.sources import tables, versioned


def test_streams_read_folder_tables_behind_a_uri(spark, small, tmp_path):
    for name in (tables.CLICK_RECORDS, tables.CLICK_LOG):
        tables.read_table(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = f"file://{tmp_path}"
    assert stream_jobs.click_stream_source(spark, folder).count() == tables.click_records(spark, small).count()
    assert sorted(stream_jobs.running_click_counts(spark, folder).collect()) == sorted(
        stream_jobs.running_click_counts(spark, small).collect())


def test_commit_after_a_crash_while_writing_a_record(spark, tmp_path):
    state = str(tmp_path)
    versioned.commit_new_version(spark, state, spark.range(3))
    os.makedirs(os.path.join(state, "commits", "v=000002", "_temporary", "0"))
    assert spark.read.parquet(versioned.read_current_version(spark, state)).count() == 3
    versioned.commit_new_version(spark, state, spark.range(5))
    assert spark.read.parquet(versioned.read_current_version(spark, state)).count() == 5


def test_run_without_new_files_writes_no_version(spark, small):
    before = set(glob.glob(f"{_root(spark)}/clickscore/incremental_score_runs/*"))
    assert stream_jobs.incremental_score_runs(spark, small, runs=2).count()
    (work,) = set(glob.glob(f"{_root(spark)}/clickscore/incremental_score_runs/*")) - before
    assert len(os.listdir(f"{work}/scores/versions")) == 1


def _root(spark):
    return spark.conf.get("spark.checkpoint.dir").removeprefix("file://")


def test_long_path_needs_few_rounds(spark, monkeypatch):
    """The least cookie at one end, the second least at the other, the rest rising towards the least."""
    names = [f"c{i:03d}" for i in [0, *range(199, 0, -1)]]
    edges = [(c, f"k{i + d}") for i, c in enumerate(names) for d in (0, 1)]
    rounds = []
    roots = graph._roots
    monkeypatch.setattr(graph, "_roots", lambda links: rounds.append(1) or roots(links))
    found = graph.connected_components(spark.createDataFrame(edges, "cookie string, campaign string")).collect()
    assert len(found) == 200 and {r.component for r in found} == {"c000"}
    assert len(rounds) < 20


def test_hash_aggregates_and_no_copied_rows(spark, small):
    records, clicks = tables.click_records(spark, small), tables.click_log(spark, small)
    plan = topic.dedup_positions(records)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Expand" not in cookies.distinct_cookies_per_campaign(clicks)._jdf.queryExecution().executedPlan().toString()


def test_prior_without_fake_clicks_is_positive(spark):
    counts = spark.createDataFrame([("a", 10, 0), ("b", 5, 0)], "campaign string, total_clicks long, fake_clicks long")
    alpha, beta = smoothing.fit_beta_prior(counts)
    assert 0 < alpha < beta
    shares = smoothing.smoothed_shares(counts, alpha, beta)
    assert shares.where(F.isnan("smoothed") | (F.col("smoothed") <= 0)).isEmpty()
