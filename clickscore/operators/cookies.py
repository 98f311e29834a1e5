"""Cookie behaviour: volume, spread, sessions and bursts.

Some cookies click far more than others, so nothing here sorts or holds one
cookie's clicks in one task. Repeated clicks at one time are first reduced to
one row per cookie and time; time-ordered work (sessions, bursts) then runs per
cookie *and time bucket*, and only small per-bucket summaries are ordered per
cookie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.functions.scores import fraud_ratio
from clickscore.functions.timestamps import parse_event_time
from clickscore.operators.once import with_column_once
from clickscore.session import materialize

MICROS_PER_SECOND = 1_000_000


def cookie_click_profile(clicks: DataFrame) -> DataFrame:
    """Per cookie: clicks, fake clicks and share, distinct campaigns, first and last seq.

    The distinct campaign count is planned by Spark as an aggregate on
    (cookie, campaign) first, so a busy cookie's rows spread over its campaigns.
    """
    rows = clicks.where(F.col("cookie").isNotNull())
    profile = rows.groupBy("cookie").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("isFake")).alias("fake_clicks"),
        F.count_distinct("campId").alias("campaigns"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return profile.select("cookie", "clicks", "fake_clicks",
                          fraud_ratio("fake_clicks", "clicks").alias("fake_share"),
                          "campaigns", "first_seq", "last_seq")


def distinct_cookies_per_campaign(clicks: DataFrame) -> DataFrame:
    """Per campaign: distinct cookies, and distinct cookies among fake clicks."""
    pairs = (clicks.where(F.col("campId").isNotNull()).groupBy(F.col("campId").alias("campaign"), "cookie")
             .agg(F.max("isFake").alias("fake")))
    return pairs.groupBy("campaign").agg(
        F.count("cookie").alias("cookies"),
        F.count(F.when(F.col("fake"), F.col("cookie"))).alias("fake_cookies"),
    )


def timed_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with a cookie and a parseable event time (column ``event``)."""
    rows = clicks.where(F.col("cookie").isNotNull())
    return with_column_once(rows, "event", parse_event_time("timestamp")).where(F.col("event").isNotNull())


def _micros(col: str = "event") -> Column:
    return F.unix_micros(F.col(col))


def cookie_sessions(clicks: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Split each cookie's clicks into sessions: a new session starts where the
    time since the previous click exceeds ``gap_seconds``. Clicks at equal
    times share a session.

    Plan: clicks are reduced once to counts per (cookie, time, campaign) and
    materialized. Distinct (cookie, time) pairs are ordered within (cookie,
    hour bucket), which finds every session start except possibly a bucket's
    first time. A per-bucket summary (first and last time, last inner start),
    ordered per cookie, settles each bucket's first time against the previous
    bucket's last and carries the latest start into buckets without one. Only
    these summaries are ordered per cookie, never a cookie's clicks. The counts
    then join their session start on (cookie, time), and one aggregate per
    session sums clicks and fakes and counts campaigns.
    """
    gap = F.lit(gap_seconds * MICROS_PER_SECOND)
    width = bucket_seconds * MICROS_PER_SECOND
    per_time = materialize(timed_clicks(clicks).groupBy("cookie", "event", "campId").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("isFake")).alias("f")))
    times = per_time.select("cookie", "event").distinct().withColumn(
        "bucket", F.floor(_micros() / F.lit(width)))
    in_bucket = Window.partitionBy("cookie", "bucket").orderBy("event")
    prev_in = F.lag("event").over(in_bucket)
    times = times.withColumn(
        "inner_start", F.when(prev_in.isNotNull() & ((_micros() - F.unix_micros(prev_in)) > gap), F.col("event")))
    times = times.withColumn("start_in", F.max("inner_start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = times.groupBy("cookie", "bucket").agg(
        F.min("event").alias("first"), F.max("event").alias("last"), F.max("inner_start").alias("last_inner"))
    by_bucket = Window.partitionBy("cookie").orderBy("bucket")
    prev_last = F.lag("last").over(by_bucket)
    summary = summary.withColumn(
        "first_starts", prev_last.isNull() | ((F.unix_micros("first") - F.unix_micros(prev_last)) > gap))
    summary = summary.withColumn(
        "bucket_start", F.coalesce(F.col("last_inner"), F.when(F.col("first_starts"), F.col("first"))))
    summary = summary.withColumn(
        "carried", F.max("bucket_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))

    assigned = times.join(summary, ["cookie", "bucket"]).select(
        "cookie", "event",
        F.coalesce("start_in", F.when(F.col("first_starts"), F.col("first")), "carried").alias("session_start"))

    sessions = per_time.join(assigned, ["cookie", "event"]).groupBy("cookie", "session_start").agg(
        F.max("event").alias("session_end"),
        F.sum("n").cast("bigint").alias("clicks"),
        F.sum("f").cast("bigint").alias("fake_clicks"),
        F.count_distinct("campId").alias("campaigns"),
    )
    return sessions.select("cookie", "session_start", "session_end", "clicks", "fake_clicks", "campaigns")


def click_bursts(clicks: DataFrame, span_seconds: int = 60, min_clicks: int = 10) -> DataFrame:
    """Cookies that click in bursts.

    For each cookie and each of its event times t, n(t) counts its clicks in
    [t, t + span). burst_clicks is the greatest n(t), burst_start the earliest t
    reaching it and burst_fakes the fake clicks in that span. Cookies with
    burst_clicks of at least ``min_clicks`` are returned.

    Plan: clicks are reduced to counts per (cookie, time). Each time lands in
    its span-wide bucket and is copied into the bucket before it, so the range
    [t, t + span) of a time in bucket b is complete within group b; a range
    window per (cookie, bucket) counts it. The best window per cookie is a
    ``max`` of a struct, a partial aggregate.
    """
    span = span_seconds * MICROS_PER_SECOND
    per_time = materialize(timed_clicks(clicks).groupBy("cookie", "event").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("isFake")).alias("f")))
    per_time = per_time.withColumn("us", _micros()).withColumn("bucket", F.floor(F.col("us") / F.lit(span)))
    own = per_time.withColumn("own", F.lit(True))
    spill = per_time.withColumn("bucket", F.col("bucket") - 1).withColumn("own", F.lit(False))
    both = own.unionByName(spill)
    frame = Window.partitionBy("cookie", "bucket").orderBy("us").rangeBetween(0, span - 1)
    counted = both.select(
        "cookie", "own", "us", "event",
        F.sum("n").over(frame).alias("in_span"),
        F.sum("f").over(frame).alias("fakes_in_span"),
    ).where(F.col("own"))
    best = counted.groupBy("cookie").agg(
        F.max(F.struct(F.col("in_span"), (-F.col("us")).alias("neg_us"), F.col("event"),
                       F.col("fakes_in_span"))).alias("b"))
    return best.where(F.col("b.in_span") >= min_clicks).select(
        "cookie",
        F.col("b.event").alias("burst_start"),
        F.col("b.in_span").cast("bigint").alias("burst_clicks"),
        F.col("b.fakes_in_span").cast("bigint").alias("burst_fakes"),
    )
