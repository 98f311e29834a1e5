"""Mining hard negatives: rows of other labels that score high for an anchor, but well below its positives.

A batch of vectors is stored by dimension. For each anchor its dimensions are read in
descending order of the anchor's own numbers, for these decide most of a score. After
every few dimensions the least and most that the remaining ones can still add
bound each candidate's score. Candidates that can no longer be among those asked for are
dropped, until the scores of those left are exact.

All vectors are read once for the positives and once for the negatives of each
group of anchors. Only the best of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscore.llm.vectors import by_length, finite_vectors, whole
from clickscore.session import new_work_dir, stored

#: Most anchors that are sent to all tasks at once. Dimensions between two looks at the bounds.
MOST_ANCHORS, STEP = 8192, 8
LOWEST, HIGHEST = -(1 << 62), 1 << 62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Wanted(NamedTuple):
    """An anchor with the score ranges in which candidates are wanted."""
    vec_id: int
    label: int
    numbers: np.ndarray
    ranges: list[tuple[int, int]]


def scan(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, ranges: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores the rows with the ``k`` highest scores in it and
    all rows that tie with them, and their scores.

    ``columns`` has one row per dimension; ``rows`` are the candidates.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[:, None] * np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
    rest = np.cumsum(np.sort(ends[order], axis=1)[::-1], axis=0)[::-1]
    rest = np.vstack([rest, np.zeros((1, 2), rest.dtype)])
    score = np.zeros(len(rows), columns.dtype)
    for start in range(0, len(order), STEP):
        some = order[start:start + STEP]
        score += anchor[some] @ columns[some[:, None], rows]
        least, most = score + rest[min(start + STEP, len(order)), 0], score + rest[min(start + STEP, len(order)), 1]
        open_ = np.zeros(len(rows), bool)
        for low, high in ranges:
            inside = least[(least >= low) & (most <= high)]
            bar = np.partition(inside, -k)[-k] if len(inside) >= k else low
            open_ |= (most >= bar) & (least <= high)
        if not open_.all():
            rows, score = rows[open_], score[open_]
    found = []
    for low, high in ranges:
        inside = np.flatnonzero((score >= low) & (score <= high))
        if len(inside) > k:
            inside = inside[score[inside] >= np.partition(score[inside], -k)[-k]]
        found.append((rows[inside], score[inside]))
    return found


def _best(vectors: DataFrame, wanted: list[Wanted], scale: int, k: int, same_label: bool) -> DataFrame:
    """anchor, part, rank, vec_id, score: the ``k`` best rows for each range of each
    of ``wanted``, of the anchor's own label or of all others. Ties go to the smaller vec_id."""
    shared = vectors.sparkSession.sparkContext.broadcast(wanted)
    largest = max((float(np.abs(w.numbers).max(initial=0)) for w in wanted), default=0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            for rows, numbers in by_length(batch.column("embedding")):
                columns = np.ascontiguousarray(whole(numbers, scale).T)
                # sums below 2**53 are exact in floating point, which is faster
                kind = np.float64 if max(largest, float(np.abs(columns).max())) ** 2 * len(columns) < 2 ** 52 else np.int64
                columns = columns.astype(kind)
                for anchor, (vec_id, label, own, ranges) in enumerate(shared.value):
                    if len(own) != len(columns):
                        continue
                    candidates = np.flatnonzero((labels[rows] == label) & (ids[rows] != vec_id) if same_label else labels[rows] != label)
                    known = [best.get((anchor, part), nothing) for part in range(len(ranges))]
                    # once k are known, only scores from the least of them on matter
                    left = [(int(scores[-1]) if len(scores) == k else low, high) for (_, scores), (low, high) in zip(known, ranges, strict=True)]
                    for part, (chosen, score) in enumerate(scan(own.astype(kind), columns, candidates, left, k)):
                        found = np.append(known[part][0], ids[rows[chosen]]), np.append(known[part][1], score.astype(np.int64))
                        first = np.lexsort((found[0], -found[1]))[:k]
                        best[anchor, part] = found[0][first], found[1][first]
        sizes = [len(known) for known, _ in best.values()]
        keys = np.repeat(np.array(list(best), np.int32).reshape(-1, 2), sizes, axis=0)
        joined = [np.concatenate([np.zeros(0, np.int64), *(pair[i] for pair in best.values())]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), *map(pa.array, joined)], ["anchor", "part", "vec_id", "score"])

    found = vectors.mapInArrow(search, "anchor int, part int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "vec_id"))
    return found.select("anchor", "part", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have vec_id, embedding and label. A score is the inner product of two vectors whose
    numbers are taken as ``floor(scale * x)``, so it is exact. An anchor's positives are the
    ``positives`` highest scoring rows of its label, without its own vec_id. For each of them the
    ``negatives`` highest scoring rows of other labels follow whose score is from ``least`` to
    ``most`` percent of the positive's; a negative positive score leaves none. Ties go to the smaller vec_id.

    Rows with a null id or label, or with a vector that is null, empty or has a null or a number
    that is not finite, take no part. Only vectors of equal length are compared. An anchor that is
    repeated whole is used once; among the candidates each repeated row counts.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows.where("vec_id is not null and label is not null and size(embedding) > 0")
                              .select("vec_id", "embedding", F.xxhash64("label").alias("label")), "label")

    rows = usable(vectors)
    asked = stored(usable(anchors).distinct(), "hard_negatives")
    # a hash deals anchors evenly, so groups of half the size on average stay within it
    groups = max(1, math.ceil(2 * asked.count() / MOST_ANCHORS))
    folder = new_work_dir(spark, "hard_negatives")
    for group in range(groups):
        table = asked.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(groups)) == group).toArrow()
        wanted = [Wanted(vec_id, label, whole(np.array(numbers), scale), [(LOWEST, HIGHEST)])
                  for vec_id, label, numbers in zip(*(table[c].to_pylist() for c in ("vec_id", "label", "embedding")), strict=True)]
        near = sorted(tuple(row) for row in _best(rows, wanted, scale, positives, True).select("anchor", "rank", "vec_id", "score").collect())
        ranges: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for anchor, _, _, score in near:
            ranges[anchor].append((-(-least * score // 100), most * score // 100))
        negative = _best(rows, [w._replace(ranges=r) for w, r in zip(wanted, ranges, strict=True)], scale, negatives, False)
        pairs = spark.createDataFrame([(anchor, rank - 1, wanted[anchor].vec_id, vec_id, score) for anchor, rank, vec_id, score in near],
                                      "anchor int, part int, anchor_id long, positive_id long, positive_score long")
        (negative.join(F.broadcast(pairs), ["anchor", "part"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    return spark.read.schema(RESULT).parquet(folder)
