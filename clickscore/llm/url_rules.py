"""Judging URLs by lists of hosts and paths with a cascade of Bloom filters.

A Bloom filter of the listed keys also lets some other keys through. These are
known, as the corpus holds every key that will be asked: the next filter encodes them,
the one after it the listed keys that this one lets through, and so on until no
key is wrong. The cascade is small, answers exactly for every key of the
corpus, and needs no join with the lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.text import BASE, mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Filter:
    """A Bloom filter over keys that are pairs of 64-bit hashes."""

    def __init__(self, keys: np.ndarray, level: int, wrong: float):
        self.level = level
        self.tests = max(1, round(-math.log2(wrong)))
        self.size = max(64, math.ceil(len(keys) * self.tests / math.log(2)))
        self.bits = np.zeros(self.size, bool)
        self.bits[self._places(keys)] = True

    def _places(self, keys: np.ndarray) -> np.ndarray:
        first = mix(keys[:, 0] + np.uint64(self.level) * BASE)
        step = mix(keys[:, 1] ^ first) | np.uint64(1)
        tests = np.arange(self.tests, dtype=np.uint64)
        return ((first[:, None] + tests * step[:, None]) % np.uint64(self.size)).astype(np.int64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=1)


class Cascade:
    """Exact membership in a list, for all keys that it was built for."""

    def __init__(self, first: Filter, listed: np.ndarray, wrong: np.ndarray):
        """``wrong``: every other key that ``first`` lets through."""
        self.filters = [first]
        inside, outside = wrong, listed
        while len(inside):
            if len(self.filters) > 200:
                raise ValueError("two keys have the same hashes")
            self.filters.append(Filter(inside, len(self.filters), 0.5))
            inside, outside = outside[self.filters[-1].passes(outside)], inside

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if the first filter that stops it has an odd place, counted from 0."""
        found = np.full(len(keys), len(self.filters) % 2 == 1)
        left = np.arange(len(keys))
        for place, one in enumerate(self.filters):
            stopped = ~one.passes(keys[left])
            found[left[stopped]] = place % 2 == 1
            left = left[~stopped]
        return found


def _hashes(keys: pa.Array) -> np.ndarray:
    """The two hashes of each key of a list of structs."""
    return np.stack([keys.field(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1)], axis=1)


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict for each row of ``pages`` (page_id, url, more).

    The longest rule (host and path together) that fits decides; rule is its
    host and path, or null where none fits and the verdict is ``otherwise``.
    A URL that is null or has no ``://`` has an empty host and path and fits no rule.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    # a URL's keys: its domains and path beginnings of the sizes that rules have
    sizes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    labels = F.size(F.split("host", r"\."))
    keys = F.array_compact(F.array(*(
        F.when((labels >= n) & (F.length("path") >= m) & (F.col("host") != ""),
               F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m))) for n, m in sizes)))
    ordered = F.transform(F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))), lambda s: s["k"])
    hashed = F.transform("keys", lambda k: F.struct(F.xxhash64(F.lit(1), k).alias("a"), F.xxhash64(F.lit(2), k).alias("b")))
    urls = urls.withColumn("keys", ordered).withColumn("hashes", hashed)

    verdicts = {rule.key: rule.verdict for rule in rules}
    listed_keys = spark.createDataFrame([(k,) for k in verdicts], "key string") \
        .select("key", F.xxhash64(F.lit(1), "key").alias("a"), F.xxhash64(F.lit(2), "key").alias("b")).toArrow()
    listed = np.stack([listed_keys.column(c).to_numpy().view(np.uint64) for c in "ab"], axis=1)
    blocked = np.array([verdicts[k] == "block" for k in listed_keys.column("key").to_pylist()])

    universe = urls.agg(F.sum(F.size("keys"))).first()[0] or 0
    # about as many false keys as there are listed ones, however large the corpus is
    first = Filter(listed, 0, min(0.5, len(listed) / max(1, universe)))

    def let_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _hashes(batch.column("hashes").flatten())
            a, b = np.unique(keys[first.passes(keys)], axis=0).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    passed = urls.select("hashes").mapInArrow(let_through, "a long, b long").distinct().toArrow()
    known = set(map(tuple, listed.tolist()))
    wrong = [pair for pair in zip(*(passed.column(c).to_numpy().view(np.uint64).tolist() for c in "ab"), strict=True)
             if pair not in known]
    members = Cascade(first, listed, np.array(wrong, np.uint64).reshape(-1, 2))
    to_block = Filter(listed[blocked], 0, 0.5)
    allowed = listed[~blocked]
    blocks = Cascade(to_block, listed[blocked], allowed[to_block.passes(allowed)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            keys = _hashes(lists.flatten())
            ends = np.cumsum(lists.value_lengths().to_numpy())
            hits = np.flatnonzero(members.holds(keys))
            owner = np.searchsorted(ends, hits, "right")
            owner, once = np.unique(owner, return_index=True)  # the first key is the longest
            place, block = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, bool)
            starts = np.append(0, ends)[owner]
            place[owner] = hits[once] - starts + 1
            block[owner] = blocks.holds(keys[hits[once]])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path", "keys")),
                                              pa.array(place), pa.array(block)],
                                             ["page_id", "host", "path", "keys", "place", "block"])

    kind = pages.schema["page_id"].dataType.simpleString()
    judged = urls.mapInArrow(judge, f"page_id {kind}, host string, path string, keys array<string>, place int, block boolean")
    fits = F.col("place") > 0
    return judged.select("page_id", "host", "path", F.when(fits, F.get("keys", F.col("place") - 1)).alias("rule"),
                         F.when(~fits, otherwise).when(F.col("block"), "block").otherwise("allow").alias("verdict"))
