"""Evaluating expensive per-row work once, and on every core.

When a filter on a derived column is pushed below the projection that derives
it, the optimizer copies the expression into the filter; an expensive parse
then runs several times per row. A generator over a one-element array is a
barrier the optimizer does not push filters or copy expressions through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, evaluated once per row."""
    holder = F.explode(F.array(F.struct(expr.alias("v")))).alias("_once")
    return df.select("*", holder).withColumn(name, F.col("_once.v")).drop("_once")


def spread_over_cores(df: DataFrame, stream_partitions: int | None = None) -> DataFrame:
    """Spread an input that has fewer splits than the cluster has cores.

    Per-row parsing and model training are CPU-bound. A large batch input
    already arrives in many splits and is left as it is; a small one (a single
    Parquet row group reads as one task) is dealt round-robin over the cores
    first. A stream is spread only when ``stream_partitions`` is given (for
    Kafka, prefer the source's ``minPartitions`` option, which splits without a
    shuffle).
    """
    if df.isStreaming:
        return df.repartition(stream_partitions) if stream_partitions else df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
