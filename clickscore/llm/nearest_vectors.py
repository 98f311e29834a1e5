"""Exact nearest neighbours by cosine, as a join of matrix blocks.

Vectors are packed into blocks. Each block keeps its unit vectors as int8 codes
with a scale, and how far each code is from its vector. The product of two
blocks' codes gives all cosines of the tile, with a proven bound of their error.
Only pairs that may still be among a query's nearest by that bound are computed
from the vectors themselves, in double precision, and go to the query's heap.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscore.session import materialize

#: Numbers in a block, and its most rows. Blocks that one task compares with a block of queries.
BLOCK_NUMBERS, BLOCK_ROWS, STRIPE_BLOCKS = 1 << 18, 4096, 8
BLOCK = "size int, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length, from the rows of one partition."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(size: int) -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(size), strict=True))
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                                           pa.array([vectors.tobytes()], pa.binary())], ["size", "ids", "vectors"])

    for batch in batches:
        lists = batch.column("vector")
        ids, numbers = batch.column("id").to_numpy(), lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().to_numpy())
        sizes = np.diff(np.append(0, ends))
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            most = max(1, min(BLOCK_ROWS, BLOCK_NUMBERS // size))
            for start in range(0, len(rows), most):
                chosen = rows[start:start + most]
                vectors = numbers[(ends[chosen] - size)[:, None] + np.arange(size)]
                waiting.setdefault(size, []).append((ids[chosen], vectors))
                if sum(len(i) for i, _ in waiting[size]) >= most:
                    yield block(size)
    for size in list(waiting):
        yield block(size)


class Block:
    """Vectors with their int8 codes and the error of each code."""

    def __init__(self, size: int, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(vectors, np.float64).reshape(-1, size)
        # a power of two changes no cosine, and keeps squares in range
        self.vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        unit = self.vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.codes * self.scale[:, None], axis=1)


def products(queries: Block, others: Block) -> tuple[np.ndarray, np.ndarray]:
    """All cosines of the tile from its codes, and how far they can be off.

    The integer products run as float32 matrix products, which are exact as
    long as sums stay below 2**24; longer vectors are cut into pieces.
    """
    total = np.zeros((len(queries.ids), len(others.ids)))
    for start in range(0, queries.codes.shape[1], 1024):
        total += queries.codes[:, start:start + 1024].astype(np.float32) @ others.codes[:, start:start + 1024].astype(np.float32).T
    a, b = queries.error[:, None], others.error[None, :]
    return total * queries.scale[:, None] * others.scale[None, :], a + b + 3 * a * b + 1e-12


def search(queries: Block, blocks: Iterator[Block], k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its ``k`` best (cosine, -id), without its own id."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for block in blocks:
        cosine, error = products(queries, block)
        own = queries.ids[:, None] == block.ids[None, :]
        least = np.where(own, -np.inf, cosine - error)
        bar = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        if least.shape[1] > k:
            bar = np.maximum(bar, np.partition(least, -k, axis=1)[:, -k])
        x, y = np.nonzero(~own & (cosine + error >= bar[:, None]))
        score = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", queries.vectors[x[i:i + 65536]], block.vectors[y[i:i + 65536]])
            / (queries.norms[x[i:i + 65536]] * block.norms[y[i:i + 65536]]) for i in range(0, len(x), 65536))])
        ids = block.ids[y]
        order = np.lexsort((ids, -score, x))
        x, score, ids = x[order], score[order], ids[order]
        best = np.arange(len(x)) - np.searchsorted(x, x) < k
        for query, cos, other in zip(x[best].tolist(), score[best].tolist(), ids[best].tolist(), strict=True):
            if len(heaps[query]) < k:
                heapq.heappush(heaps[query], (cos, -other))
            else:
                heapq.heappushpop(heaps[query], (cos, -other))
    return heaps


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both have vec_id and embedding (an array of numbers). score is the cosine;
    ties go to the smaller vec_id. Rows with the query's own vec_id are not its
    neighbours, and of other rows that are repeated each counts. A vec_id asks once:
    of several rows in ``queries`` the one whose vector is least in order asks. Only vectors of equal length are compared. Null ids, and vectors that are null, empty, zero or
    hold a null or a number that is not finite, take no part.
    """

    def usable(rows: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
                .where(finite & F.exists(numbers, lambda x: x != 0))
                .select(F.col("vec_id").cast("long").alias("id"), numbers.alias("vector")))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = materialize(asked.repartition(max(1, math.ceil(asked.count() / BLOCK_ROWS))).mapInArrow(_pack, BLOCK))
    blocks = materialize(usable(vectors).mapInArrow(_pack, BLOCK))
    stripes = max(1, math.ceil(blocks.count() / STRIPE_BLOCKS))
    number = F.xxhash64("ids")
    left = asked.withColumn("query", number).withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    right = (blocks.withColumn("stripe", F.pmod(number, F.lit(stripes)).cast("int"))
             .join(asked.select("size", number.alias("query")), "size"))

    def compare(questions: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        read = lambda table: (Block(*row) for row in zip(*(table.column(c).to_pylist() for c in ("size", "ids", "vectors"))))
        for asking in read(questions) if len(others) else ():
            for query, heap in zip(asking.ids.tolist(), search(asking, read(others), k), strict=True):
                found += [(query, -other, cosine) for cosine, other in heap]
        ids, near, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    key = ("size", "query", "stripe")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
