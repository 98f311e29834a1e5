"""Loading the scorer's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under ``tables_dir``. Reads
are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CLICK_RECORDS = "click_records"
CLICK_LOG = "click_log"
SCORE_RECORDS = "score_records"
COUNT_STATE = "count_state"
OFFSET_COMMITS = "offset_commits"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks: seq, cookie, campId, isFake, timestamp."""
    return read_table(spark, tables_dir, CLICK_LOG)


def click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic as exported records: topic, partition, offset, timestamp,
    timestampType, key, value."""
    return read_table(spark, tables_dir, CLICK_RECORDS)


def score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output topic as exported records, with keyed JSON score values."""
    return read_table(spark, tables_dir, SCORE_RECORDS)


def count_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts: campaign, total_clicks, fake_clicks."""
    return read_table(spark, tables_dir, COUNT_STATE)


def offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer commit log: app_id, topic, partition, committed_offset, committed_at."""
    return read_table(spark, tables_dir, OFFSET_COMMITS)
