"""Finding test passages in training documents, also if a few of their words were replaced.

A spaced seed is the hash of some words of a short stretch; the words at the
other places may differ. The three masks below together meet every stretch of
16 words of which any 13 agree. Seeds of the documents that a bitmap of the
test items' seeds lets through are joined with the items' seeds, and the words
around each hit decide. Items of 8 to 11 words have shorter masks, which meet all of
them with as many replaced words as their length allows. Still shorter items must agree word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.text import MARKS, sequence_hash, slices, small, split_words, word_hashes
from clickscore.session import materialize

#: Places of the words that each seed reads.
MASKS = ((0, 2, 3, 4, 6, 7), (0, 1, 2, 3, 7, 8), (0, 1, 4, 8, 9, 10))
SHORT_MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
STRETCH, AGREEING = 16, 13
#: Items with fewer words have short masks; with still fewer, their only seed is the whole item; and with the
#: fewest, which any text may hold by chance, they are found only in texts that have no other words.
SHORT, WHOLE, ALONE = 12, 8, 5
#: Each mask with the least and the most words of the items that it is for.
ALL_MASKS = [*((mask, SHORT, None) for mask in MASKS), *((mask, WHOLE, SHORT - 1) for mask in SHORT_MASKS),
             *((tuple(range(n)), n, n) for n in range(1, WHOLE))]
#: Words kept on each side: every stretch with a seed at place 0 lies within them.
BEFORE, AFTER = 8, 16
BITS = 1 << 26

SEEDS = "id long, seed long, mask int, around binary, words int"


def needed(words: np.ndarray) -> np.ndarray:
    """How many words of a stretch must agree with an item of so many words."""
    return np.where(words < WHOLE, words, np.ceil(np.minimum(words, STRETCH) * AGREEING / STRETCH))


def _seeds(bitmap: np.ndarray | None, masks: list[int]):
    """An Arrow function from (id, text) to the seeds of some of ``ALL_MASKS``. Without a bitmap texts are
    items and have the seeds for their length; with one, only those are found that it lets through."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = split_words(batch.column("text"))
            hashes = word_hashes(pc.utf8_trim(words, MARKS))
            length = np.diff(bounds)
            owner = np.repeat(np.arange(batch.num_rows), length)
            place = np.arange(len(hashes)) - bounds[:-1][owner]
            found = []
            for number in masks:
                mask, least, most = ALL_MASKS[number]
                fits = place + mask[-1] < length[owner]
                if bitmap is None:
                    fits &= (length[owner] >= least) & (length[owner] <= (most or length.max(initial=0)))
                elif len(mask) < ALONE:
                    fits &= length[owner] == len(mask)
                starts = np.flatnonzero(fits)
                seeds = sequence_hash(hashes, starts, mask) + np.uint64(number)
                if bitmap is not None:
                    bit = seeds % np.uint64(BITS)
                    there = (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
                    starts, seeds = starts[there], seeds[there]
                found.append((starts, seeds, np.full(len(starts), number, np.int32)))
            starts, seeds, numbers = (np.concatenate(x) for x in zip(*found, strict=True))
            around = np.arange(-BEFORE, AFTER)
            at = starts[:, None] + around
            inside = (at >= bounds[:-1][owner[starts], None]) & (at < bounds[1:][owner[starts], None])
            near = np.where(inside, hashes[np.clip(at, 0, max(0, len(hashes) - 1))] | np.uint64(1), np.uint64(0)) \
                if len(starts) else np.zeros((0, len(around)), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner[starts])), pa.array(seeds.view(np.int64)), pa.array(numbers),
                 pa.array([row.tobytes() for row in near], pa.binary()),
                 pa.array(length[owner[starts]], pa.int32())], ["id", "seed", "mask", "around", "words"])

    return find


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, item_id, agreeing for the hits with a stretch that agrees enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                        for c in ("around", "item_around"))
        sums = np.cumsum(np.pad((ours == theirs) & (ours != 0), ((0, 0), (1, 0))), axis=1, dtype=np.int64)
        best = (sums[:, STRETCH:] - sums[:, :-STRETCH]).max(axis=1)
        enough = best >= needed(batch.column("item_words").to_numpy())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").filter(pa.array(enough)), batch.column("item_id").filter(pa.array(enough)),
             pa.array(best[enough])], ["id", "item_id", "agreeing"])


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The seeds as a bitmap of fixed size, put together by Spark."""
    bit = F.pmod(F.col("seed"), F.lit(BITS))
    rows = seeds.groupBy(F.shiftright(bit, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {BITS}) & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(BITS // 64, np.uint64)
    found[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return found


def contaminated_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """text_hash, item_id, agreeing: each text of ``docs`` that holds a passage of
    an item (item_id, text), with the most words that agree in a stretch of 16.

    Of items with 8 to 15 words the same share must agree, of shorter ones all words.
    Items of fewer than 5 words are found only in texts without other words, and items
    without words in none. Items without an id are read as well.
    """
    every = list(range(len(ALL_MASKS)))
    seeds = materialize(items.select(F.col("item_id").alias("id"), "text").mapInArrow(_seeds(None, every), SEEDS)
                        .groupBy("seed", "mask", F.col("around").alias("item_around"), F.col("words").alias("item_words"))
                        .agg(F.min("id").alias("item_id")))
    masks = sorted(row["mask"] for row in seeds.select("mask").distinct().collect()) or every[:1]
    hits = docs.select(F.xxhash64("text").alias("id"), "text").where("text is not null") \
        .mapInArrow(_seeds(_bitmap(seeds), masks), SEEDS).drop("words").distinct()
    return (hits.join(seeds, ["seed", "mask"]).select("id", "around", "item_id", "item_around", "item_words")
            .mapInArrow(_agreeing, "id long, item_id long, agreeing long")
            .groupBy(F.col("id").alias("text_hash"), "item_id").agg(F.max("agreeing").alias("agreeing")))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, contaminated, agreeing, item_id for every row of ``docs``: whether
    it holds a test passage, and of which item it holds most (the least id of
    several). Null and empty texts hold none."""
    best = materialize(contaminated_texts(docs, items).groupBy("text_hash")
                       .agg(F.min(F.struct((-F.col("agreeing")).alias("less"), "item_id")).alias("best")))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(small(best), "text_hash", "left")
            .select("doc_id", F.col("best").isNotNull().alias("contaminated"),
                    F.coalesce(-F.col("best.less"), F.lit(0)).alias("agreeing"), F.col("best.item_id").alias("item_id")))


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a passage of a test item."""
    found = materialize(contaminated_texts(docs, items).select("text_hash").distinct())
    return docs.join(small(found), F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")
