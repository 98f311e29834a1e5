"""Seeded, order-free pseudo-random draws from md5, so that retries,
repartitioning and re-runs give the same rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def md5_u32(*parts: Column | str) -> Column:
    """The first eight hex digits of the lower-case md5 of the parts joined by
    ':', as an integer in [0, 2^32)."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def below_rate(u32: Column, rate: float) -> Column:
    """True when a uniform 32-bit draw falls below ``rate * 2^32``."""
    return u32 < F.lit(rate * TWO_POW_32)
