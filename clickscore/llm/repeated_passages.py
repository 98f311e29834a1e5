"""Removing every word of passages that occur more than once, first copies included.

A window is ``window_words`` words in a row of one text. It is repeated if the
same words also start anywhere else. Most text has no repeated window, so not
all windows are hashed:

1. An anchor is a shorter run of words at a cover position: one whose place
   modulo ``PERIOD`` is in ``COVER``. Any two places differ by some number
   modulo the period, and for each such number two cover positions differ by it.
   So two equal windows always hold equal anchors at the same distance from
   their starts, wherever they lie.
2. Anchors that occur once are left behind. The others are extended to all words
   that their windows can reach. If all places of an anchor agree on these words,
   all its windows are repeated.
3. Otherwise, as at both ends of a copied passage, the windows around the anchor
   are compared themselves.

The texts are read once per step. Only hashes are shuffled, and counts are taken
before the shuffle. Bit tables of a fixed size keep hashes that cannot match
from being shuffled; they change no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.llm.text import BASE, ROW_BITS, TABLE_BITS, bit_table, mix, slices, split_as_written, with_likely, word_hashes
from clickscore.session import stored

#: Differences of these positions give every number modulo the period.
PERIOD, COVER = 13, (0, 1, 3, 9)
OTHER_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of some texts, with hashes of any run of them."""

    def __init__(self, texts: pa.Array):
        words, self.bounds = split_as_written(texts)
        self.sizes = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.sums = [self._sums(word_hashes(words), base) for base in (BASE, OTHER_BASE)]

    @staticmethod
    def _sums(hashes: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Sums of hashes times powers of an odd base, and the inverse powers, all modulo 2**64."""
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(hashes), b))) for b in (base, inverse))
        return np.append(np.uint64(0), np.cumsum(hashes * powers[:-1])), inverses

    def hash(self, start: np.ndarray, stop: np.ndarray, which: int = 0) -> np.ndarray:
        """A hash of the words from ``start`` to before ``stop``."""
        sums, inverses = self.sums[which]
        return mix((sums[stop] - sums[start]) * inverses[start])

    def anchors(self, size: int, window: int) -> np.ndarray:
        """First words of the anchors of ``size`` words, in texts that have a window."""
        place = np.arange(len(self.owner)) - self.bounds[self.owner]
        length = self.sizes[self.owner]
        return np.flatnonzero(np.isin(place % PERIOD, COVER) & (place + size <= length) & (length >= window))


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _bits(keys: DataFrame) -> np.ndarray:
    """The bit table of ``keys`` (column key) in one piece."""
    rows = bit_table(keys, "key").toArrow()
    table = np.zeros((TABLE_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, bits in zip(rows["row"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        table[row] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the keys of the table."""
    bit = (hashes % np.uint64(TABLE_BITS)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _covered(words: Words, anchors: np.ndarray, size: int, window: int) -> np.ndarray:
    """First words of all windows that hold one of ``anchors``, each once."""
    edge = np.zeros(len(words.owner) + 1, np.int64)
    begin, end = words.bounds[words.owner[anchors]], words.bounds[words.owner[anchors] + 1]
    np.add.at(edge, np.maximum(anchors + size - window, begin), 1)
    np.add.at(edge, np.minimum(anchors, end - window) + 1, -1)
    return np.flatnonzero(np.cumsum(edge)[:-1])


def _scan(docs: DataFrame, rows: Callable[[Words, pa.RecordBatch], dict], schema: str) -> DataFrame:
    """What ``rows`` makes of all texts, a few at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 19):
            yield pa.RecordBatch.from_pydict(rows(Words(batch.column("text")), batch))

    return docs.mapInArrow(read, schema)


def repeated_ranges(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """doc_id, text_hash, ranges: for every text with repeated windows, the first
    and last words of runs that such windows cover. Ranges can overlap."""
    size = window_words - PERIOD + 1
    if size < 1:
        raise ValueError(f"a window needs {PERIOD} words or more")
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select("text")

    def anchors(words: Words, _: pa.RecordBatch) -> dict:
        at = words.anchors(size, window_words)
        return {"key": _signed(words.hash(at, at + size))}

    frequent = share(_bits(_scan(texts, anchors, "key long").groupBy("key").count().where("count > 1")))

    def contexts(words: Words, _: pa.RecordBatch) -> dict:
        at = words.anchors(size, window_words)
        key = words.hash(at, at + size)
        chosen = _may_hold(frequent.value, key)
        at, key = at[chosen], key[chosen]
        start = np.maximum(at + size - window_words, words.bounds[words.owner[at]])
        stop = np.minimum(at + window_words, words.bounds[words.owner[at] + 1])
        return {"key": _signed(key), "context": _signed(mix(words.hash(start, stop) + (at - start).astype(np.uint64)))}

    kinds = stored(_scan(texts, contexts, "key long, context long").groupBy("key")
                   .agg(F.count("*").alias("places"), (F.min("context") != F.max("context")).alias("mixed"))
                   .where("places > 1").select("key", "mixed"), "repeated_passages")
    mixed = share(_bits(kinds.where("mixed")))

    def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows around mixed anchors, with a hash of 64 bits and one of 31."""
        at = words.anchors(size, window_words)
        start = _covered(words, at[_may_hold(mixed.value, words.hash(at, at + size))], size, window_words)
        return start, words.hash(start, start + window_words), (words.hash(start, start + window_words, 1) >> np.uint64(33)).astype(np.int32)

    def window_keys(words: Words, _: pa.RecordBatch) -> dict:
        _, key, check = windows(words)
        return {"key": _signed(key), "check": pa.array(check)}

    same = _scan(texts, window_keys, "key long, check int").groupBy("key", "check").count().where("count > 1")
    keys = stored(kinds.where("not mixed").select("key", F.lit(-1).alias("check")).union(same.select("key", "check")), "repeated_passages")
    wanted = share(_bits(keys))

    def places(words: Words, batch: pa.RecordBatch) -> dict:
        at = words.anchors(size, window_words)
        start, window, check = windows(words)
        begin, end = words.bounds[words.owner[at]], words.bounds[words.owner[at] + 1]
        key = np.append(words.hash(at, at + size), window)
        check = np.append(np.full(len(at), -1, np.int32), check)
        first = np.append(np.maximum(at + size - window_words, begin), start)
        last = np.append(np.minimum(at + window_words, end), start + window_words) - 1
        chosen = np.flatnonzero(_may_hold(wanted.value, key))
        owner = words.owner[first[chosen]]
        origin = words.bounds[owner]
        row = pa.array(owner)
        return {"key": _signed(key[chosen]), "check": pa.array(check[chosen]), "doc_id": batch.column("doc_id").take(row),
                "text_hash": batch.column("text_hash").take(row), "first": pa.array((first[chosen] - origin).astype(np.int32)),
                "last": pa.array((last[chosen] - origin).astype(np.int32))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _scan(docs.select("doc_id", "text", F.hash("text").alias("text_hash")), places,
                  f"key long, check int, doc_id {kind}, text_hash int, first int, last int")
    return (found.join(keys, ["key", "check"]).groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))


def _outside(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The words outside of the ranges, with one space between them."""
    words, bounds = split_as_written(texts)
    edge = np.zeros(bounds[-1] + 1, np.int64)
    owner = np.repeat(bounds[:-1], pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False))
    runs = ranges.flatten()
    np.add.at(edge, owner + runs.field("first").to_numpy(zero_copy_only=False), 1)
    np.add.at(edge, owner + runs.field("last").to_numpy(zero_copy_only=False) + 1, -1)
    kept = np.cumsum(edge)[:-1] == 0
    ends = np.append(0, np.cumsum(kept))[bounds]
    lists = pa.LargeListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept)))
    text = pc.if_else(pc.is_valid(texts), pc.binary_join(lists, " ").cast(pa.string()), pa.scalar(None, pa.string()))
    return pa.StructArray.from_arrays([text, pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(ends))],
                                      ["text", "n_words", "n_removed"])


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())]))
def _left(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    parts = [_outside(texts.slice(i, 512), ranges.slice(i, 512)) for i in range(0, max(1, len(texts)), 512)]
    return pa.concat_arrays(parts)


def without_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """``docs`` (doc_id, text, more) with ``text`` cut down to the words that no
    repeated window covers, joined by one space; n_words and n_removed (long)
    count the words before and those removed.

    Words are compared as written. What is repeated is judged on the given texts, not on
    what is left of them. Each row is a text of its own, so a repeated row loses all
    its windows. Texts shorter than a window keep all words. Null texts stay null and
    have no words. Columns named n_words or n_removed are replaced; others pass through.
    """
    ranges = stored(repeated_ranges(docs, window_words), "repeated_passages")
    # only texts that may lose words are shuffled to their ranges; found without Python, so that a task needs one Python process, not two
    rows = docs.select(F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns)).alias("document"))
    touched = bit_table(ranges.select(F.xxhash64("doc_id", "text_hash").alias("key")), "key")
    rows = with_likely(rows, F.xxhash64("document.doc_id", F.hash("document.text")), touched, "touched")
    joined = rows.where("touched").join(
        ranges, rows["document.doc_id"].eqNullSafe(ranges["doc_id"]) & (F.hash("document.text") == ranges["text_hash"]), "left").select("document", "ranges")
    whole = rows.where("not touched").select("document", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    left = joined.union(whole).select("document", _left("document.text", "ranges").alias("left"))
    names = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    return left.select(*(F.col("left.text") if name == "text" else F.col("document").getField(name).alias(name) for name in names),
                       "left.n_words", "left.n_removed")
