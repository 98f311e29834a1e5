"""Versioned tables: immutable files plus a commit log.

A state folder holds one or more named tables. Each is a list of Parquet folders,
every one written in full before it is used. A version is one record in ``commits``
that names the folders of all tables, so tables that belong together (counts and
the read positions they were counted up to) change in one step. Readers take the
newest recorded version. Folders of a job that failed before its record are never
read. A record can carry the stream batch that produced it, so a replayed batch is
recognised. One writer at a time commits to a folder.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "version long, tables map<string,array<string>>, batch long"
#: The table of a state folder that has only one.
SINGLE = "versions"


def _commit_log(state_dir: str) -> str:
    return os.path.join(state_dir, "commits")


def _read_commits(spark: SparkSession, state_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT).json(_commit_log(state_dir))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _last_commit(spark: SparkSession, state_dir: str) -> tuple[int, dict[str, list[str]]]:
    log = _read_commits(spark, state_dir)
    last = log.orderBy(F.col("version").desc()).first() if log is not None else None
    return (last["version"], last["tables"]) if last else (0, {})


def current_tables(spark: SparkSession, state_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest version by name; none before the first commit."""
    _, tables = _last_commit(spark, state_dir)
    return {name: reduce(DataFrame.unionByName, map(spark.read.parquet, paths)) for name, paths in tables.items()}


def batch_committed(spark: SparkSession, state_dir: str, batch: int) -> bool:
    """Whether a version recorded for stream batch ``batch`` exists."""
    log = _read_commits(spark, state_dir)
    return log is not None and log.where(F.col("batch") == batch).limit(1).count() > 0


def write_part(df: DataFrame, state_dir: str, table: str) -> str:
    """Write rows for ``table`` that no reader sees until a commit names their folder, which is returned."""
    path = os.path.join(state_dir, table, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(spark: SparkSession, state_dir: str, replace: dict[str, str] | None = None, add: dict[str, str] | None = None,
           batch: int | None = None) -> None:
    """Make one new version: tables in ``replace`` consist of the given folder from now
    on, those in ``add`` have it beside what they held, and all others stay as they are.

    A write that fails leaves an empty record folder; each record has a folder of its
    own, so it does not stand in the way of a later commit."""
    version, tables = _last_commit(spark, state_dir)
    tables = (tables | {name: [path] for name, path in (replace or {}).items()}
              | {name: [*tables.get(name, []), path] for name, path in (add or {}).items()})
    record = spark.createDataFrame([(version + 1, tables, batch)], COMMIT).coalesce(1)
    record.write.mode("errorifexists").json(os.path.join(_commit_log(state_dir), f"v={version + 1:06d}-{uuid.uuid4().hex[:12]}"))


def read_current_version(spark: SparkSession, state_dir: str) -> str | None:
    """Path of the newest version of a state folder's single table, or None."""
    paths = _last_commit(spark, state_dir)[1].get(SINGLE)
    return paths[0] if paths else None


def commit_new_version(spark: SparkSession, state_dir: str, df: DataFrame, batch: int | None = None) -> str:
    """Replace the single table of a state folder by ``df``; returns the new version's path."""
    path = write_part(df, state_dir, SINGLE)
    commit(spark, state_dir, replace={SINGLE: path}, batch=batch)
    return path
