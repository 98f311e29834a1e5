"""Repeatable samples and synthetic clicks, both driven by md5 of a seed and
a row id so retries, repartitioning and re-runs give the same rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.functions.hashing import TWO_POW_32, md5_u32
from clickscore.functions.timestamps import format_click_timestamp

# The two campaigns of the demo traffic, in order.
DEMO_CAMPAIGNS = ("foo", "bar")
# Mean pause between demo clicks, in microseconds (uniform 0-9 s).
MEAN_PAUSE_MICROS = 4_500_000
# Microseconds at the begin of year 1 and of year 10000, between which years have four digits.
FIRST_MICROS, END_MICROS = -62_135_596_800_000_000, 253_402_300_800_000_000


def audit_sample(clicks: DataFrame, rate: float = 0.01, seed: int = 0, id_col: str = "seq") -> DataFrame:
    """Rows whose md5('<seed>:<id>') draw falls below ``rate``; a larger rate
    with the same seed gives a superset."""
    draw = md5_u32(F.lit(str(seed)), F.col(id_col).cast("string"))
    return clicks.where(draw < F.lit(rate * TWO_POW_32))


def generate_clicks(ids: DataFrame, id_col: str = "id", campaigns: tuple[str, ...] = DEMO_CAMPAIGNS,
                    fake_rate: float = 0.5, seed: int = 42,
                    start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Synthetic clicks, one per id: a 32-hex-digit cookie, a campaign drawn
    uniformly, a fake flag drawn with ``fake_rate`` and a time ``start + id *
    4.5 s``, rendered as click timestamp text. Any bigint is an id: where years
    would leave 1 to 9999, times go round and come in at the other end.

    Row ``id`` uses md5 of ``<seed>:<field>:<id>``; the cookie is the full
    digest and the other draws take its first eight hex digits as an integer.
    """
    ident = F.col(id_col)
    seed_text = F.lit(str(seed))
    campaign_array = F.array(*[F.lit(c) for c in campaigns])
    start_micros = int(start.timestamp() * 1_000_000)
    lowest = -((start_micros - FIRST_MICROS) // MEAN_PAUSE_MICROS)
    number = F.lit((END_MICROS - 1 - start_micros) // MEAN_PAUSE_MICROS - lowest + 1)
    step = F.pmod(F.pmod(ident.cast("bigint"), number) - lowest, number) + lowest
    ts = F.timestamp_micros(F.lit(start_micros) + step * F.lit(MEAN_PAUSE_MICROS))
    return ids.select(
        ident.cast("bigint").alias("seq"),
        F.md5(F.concat_ws(":", seed_text, F.lit("cookie"), ident.cast("string"))).alias("cookie"),
        F.element_at(campaign_array,
                     (F.pmod(md5_u32(seed_text, F.lit("camp"), ident), F.lit(len(campaigns))) + 1).cast("int")
                     ).alias("campId"),
        (md5_u32(seed_text, F.lit("fake"), ident) < F.lit(fake_rate * TWO_POW_32)).alias("isFake"),
        format_click_timestamp(ts).alias("timestamp"),
    )
