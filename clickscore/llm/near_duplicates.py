"""Near-duplicate documents by their word shingles, found with MinHash bands and odd sketches.

1. Each text's shingle set gives MinHash samples. Bands of samples are bucket
   keys; an odd sketch folds all samples into a parity bitmap.
2. Texts with equal sets are one representative from here on. Representatives
   that meet in a bucket, directly or through others, are a family. Only texts
   of one family can be similar.
3. Each family is cut into blocks of a bounded number of shingles, and every
   pair of blocks is one task's tile. In a tile the population count of two
   sketches' XOR tells which pairs may be similar, and their full sets decide.
   A tile returns at most one link for each of its texts, never all pairs.
4. Connected components over these links name the groups.

The number of bands follows from the threshold: a pair at it shares no bucket
with a probability of at most one in a million, and less if it is more similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.text import BASE, mix, shingle_sets, slices, sequence_hash
from clickscore.operators.graph import components
from clickscore.session import materialize

#: Samples in a band.
ROWS = 6
#: How likely a pair at the threshold may be missed.
MISSED = 1e-6
SKETCH_BITS = 512
#: Shingles in a block, which bounds a tile's memory.
BLOCK_SHINGLES = 300_000
#: Columns of a dense piece of the set matrix.
PIECE = 4096


def band_count(percent: int) -> int:
    """The bands with which a pair at the threshold shares no bucket with a probability of at most ``MISSED``."""
    met = (percent / 100) ** ROWS
    return 1 if met == 1 else math.ceil(math.log(MISSED) / math.log1p(-met))


def min_hashes(sets: list[np.ndarray], samples: int) -> np.ndarray:
    """A row of ``samples`` MinHash values for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, samples + 1, dtype=np.uint64) * BASE) | np.uint64(1)
    return np.stack([np.minimum.reduceat(joined * factor, starts) for factor in factors], axis=1)


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity bitmaps: each sample with its position flips one bit."""
    places = mix(samples + np.arange(samples.shape[1], dtype=np.uint64) * BASE) % np.uint64(bits)
    parity = np.zeros((len(samples), bits), np.uint8)
    np.add.at(parity, (np.arange(len(samples))[:, None], places.astype(np.int64)), 1)
    return np.packbits(parity & 1, axis=1)


def most_odd_bits(percent: int, bits: int = SKETCH_BITS) -> int:
    """The XOR population count that a pair at the threshold exceeds with a
    probability below one in ten million."""
    samples, apart = band_count(percent) * ROWS, 1 - percent / 100
    differing = samples * apart + 5.5 * math.sqrt(samples * apart * (1 - apart))
    odd = bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing))
    return math.ceil(odd + 3 * math.sqrt(bits) / 2)


def _signatures(bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            buckets: list = [None] * len(sets)
            sketches: list = [None] * len(sets)
            if full:
                samples = min_hashes([sets[i] for i in full], bands * ROWS)
                starts = np.arange(len(full) * bands) * ROWS
                keys = sequence_hash(samples.reshape(-1), starts, range(ROWS)).reshape(-1, bands).view(np.int64)
                for i, key, sketch in zip(full, keys, odd_sketches(samples), strict=True):
                    buckets[i], sketches[i] = key, sketch.tobytes()
            digests = [(int(s.sum(dtype=np.uint64)).to_bytes(8) + int(mix(s ^ BASE).sum(dtype=np.uint64)).to_bytes(8))
                       if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(map(len, sets), pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands", "sketch"])

    return sign


def similar_pairs(sets: list[np.ndarray], sketches: np.ndarray, left: np.ndarray, right: np.ndarray,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``left``, in ``right``) of the pairs whose intersection is at
    least ``percent`` of their union. The sketches choose, the full sets decide."""
    limit = most_odd_bits(percent)
    near = np.zeros((len(left), len(right)), bool)
    other = sketches[right]
    for i, place in enumerate(left):
        near[i] = np.bitwise_count(other ^ sketches[place]).sum(axis=1, dtype=np.int64) <= limit
    near &= left[:, None] != right[None, :]
    rows, columns = near.any(axis=1), near.any(axis=0)
    if not rows.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right, near = left[rows], right[columns], near[rows][:, columns]
    sizes = np.array([len(s) for s in sets])
    used = np.union1d(left, right)
    joined = np.concatenate([sets[i] for i in used])
    owner = np.repeat(np.arange(len(used)), sizes[used])
    _, code, count = np.unique(joined, return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle of one text is in no intersection
    code, owner = (np.cumsum(shared) - 1)[code][shared[code]], owner[shared[code]]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    a, b = np.searchsorted(used, left), np.searchsorted(used, right)
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(shared.sum()), PIECE):
        lo, hi = np.searchsorted(code, [start, start + PIECE])
        piece = np.zeros((len(used), min(PIECE, int(shared.sum()) - start)), np.float32)
        piece[owner[lo:hi], code[lo:hi] - start] = 1
        common += piece[a] @ piece[b].T
    common = np.rint(common).astype(np.int64)
    union = sizes[left][:, None] + sizes[right][None, :] - common
    x, y = np.nonzero(near & (100 * common >= percent * union))
    return left[x], right[y]


def _tile_links(percent: int):
    def links(tile: pa.Table) -> pa.Table:
        block, low, high = (tile.column(c).to_numpy() for c in ("block", "low", "high"))
        ids = tile.column("doc_id").to_numpy()
        sets = shingle_sets(tile.column("text").combine_chunks())
        sketches = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        left, right = similar_pairs(sets, sketches, np.flatnonzero(block == low), np.flatnonzero(block == high), percent)
        root = {int(i): int(i) for i in ids}

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for a, b in zip(ids[left].tolist(), ids[right].tolist(), strict=True):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
        found = [(i, top(i)) for i in root if top(i) != i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for each row of ``docs`` (doc_id, text, more).

    Two documents are linked if the intersection of their sets of distinct
    5-word shingles is at least ``percent`` % (50 to 100) of the union. component_id is the
    least doc_id that links lead to, itself included, and kept marks that one.
    Texts that are null or without words are linked with nothing. Rows with the
    same doc_id are the same document. Without a doc_id a row is in no
    component and is kept.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100: the less similar texts may be, the more bands they need")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = materialize(docs.mapInArrow(
        _signatures(band_count(percent)), "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>, sketch binary"))
    known = signed.where("doc_id is not null and digest is not null")
    texts = materialize(known.groupBy("digest")
                        .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands", "sketch")).alias("_"))
                        .select("digest", "_.*"))

    buckets = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    centres = buckets.groupBy("band", "key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")) \
        .where("centre != last").drop("last")
    meetings = buckets.join(centres, ["band", "key"]).where("doc_id != centre").select("doc_id", "centre").distinct()
    families = components(meetings).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "family")

    members = materialize(texts.join(families, "doc_id")
                          .select("doc_id", "text_hash", "family", "n_shingles", "sketch"))
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "family").select(
        "doc_id", "text_hash", "family", "sketch", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    tiles = (placed.join(docs, ["doc_id", "text_hash"])
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other"))
             .select("doc_id", "text", "sketch", "block", "family",
                     F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")))
    links = tiles.groupBy("family", "low", "high").applyInArrow(_tile_links(percent), "a long, b long")
    equal = known.select("doc_id", "digest").join(texts.select("digest", F.col("doc_id").alias("first")), "digest")
    repeated = equal.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
    groups = components(links.union(repeated.select("a", "b")))

    labels = equal.join(groups, equal["first"] == groups["node"], "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return (signed.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` whose document is the kept one of its group."""
    gone = near_duplicate_groups(docs, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
