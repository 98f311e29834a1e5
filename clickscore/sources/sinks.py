"""Writing tables, keyed records, the console and a quarantine.

Transports for records are folders of Parquet (``key``, ``value`` and
optionally the batch id) or Kafka topics. Writes per batch go to their own
``batch_id=N`` folder and replace it when a batch is replayed, so a reader that
takes the last value per key never sees a replay twice.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a folder. Spark's commit protocol makes the folder
    appear whole or not at all for each job."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def kafka_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka sink (needs the spark-sql-kafka package)."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    opts.update(extra)
    return opts


def write_records(records: DataFrame, target: str | None, fmt: str = "parquet", mode: str = "append",
                  **options: str) -> None:
    """Write ``key``/``value`` records to a folder or, with ``fmt="kafka"`` and
    ``kafka_options``, to a topic (``target`` is then unused). Folders also keep
    a ``seq`` column when present, for checking."""
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").options(**options).save()
        return
    cols = [c for c in ("key", "value", "seq") if c in records.columns]
    records.select(*cols).write.format(fmt).options(**options).mode(mode).save(target)


def write_batch(records: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``folder/batch_id=N``, replacing a replayed batch."""
    records.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")


def read_latest_per_key(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """For each key, the value of its record in the highest batch."""
    written = spark.read.format(fmt).load(folder)
    return written.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def print_lines(df: DataFrame, column: str = "value", out: Callable[[str], None] | None = None) -> None:
    """Print one line per row from the tasks that hold the rows (no collect)."""
    def emit(rows: Iterable) -> None:
        write = out or (lambda line: print(line, file=sys.stdout, flush=False))
        for row in rows:
            write(row[0])
        sys.stdout.flush()

    df.select(F.col(column).cast("string")).foreachPartition(emit)


def write_quarantine(decoded: DataFrame, folder: str, mode: str = "append") -> None:
    """Write records that failed to decode, with their raw value and reason."""
    cols = [c for c in ("topic", "partition", "offset", "broker_ts", "key", "value", "error")
            if c in decoded.columns]
    decoded.where(F.col("error").isNotNull()).select(*cols).write.mode(mode).parquet(folder)
