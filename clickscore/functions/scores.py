"""The fraud ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraud_ratio(fake: Column | str, total: Column | str) -> Column:
    """fake / total as an unrounded double.

    ``try_divide`` gives null instead of failing on a zero divisor, which a
    caller's own stored counts could hold; the scorer itself never divides by 0.
    """
    fake = F.col(fake) if isinstance(fake, str) else fake
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(fake.cast("double"), total.cast("double"))
