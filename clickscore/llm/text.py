"""Words of whole Arrow batches of texts, and their hashes.

A word is a longest run of characters other than space and the ASCII controls
from tab to carriage return; A to Z are lower-cased. Nulls are empty texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Signs that are not part of the word they stand beside.
MARKS = string.punctuation + "¡¿«»„“”‘’…–—"
#: Lengths of word beginnings that are features of their own.
BEGINNINGS = (4, 5, 6, 7)


def word_count(text: Column) -> Column:
    """The number of words as a column expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of at most ``rows`` rows and about ``size`` bytes
    (a single longer row stays whole)."""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def split_as_written(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order and unchanged, and where each text's words
    start (with the total at the end)."""
    plain = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(plain)
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
    if empty.any():
        counts[empty] = 0
        words = words.filter(pc.not_equal(words, ""))
    return words, np.concatenate([[0], np.cumsum(counts)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """As ``split_as_written``, in lower case."""
    return split_as_written(pc.ascii_lower(texts))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hash(hashes: np.ndarray, starts: np.ndarray, places: tuple[int, ...] | range) -> np.ndarray:
    """A hash of the words at ``places`` after each of ``starts``, in order."""
    total = np.full(len(starts), len(places), np.uint64)
    for place in places:
        total = total * BASE + hashes[starts + place]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text of fewer than
    ``width`` words has its whole sequence as one shingle, one without words has none."""
    words, bounds = split_words(texts)
    hashes = word_hashes(words)
    runs = sequence_hash(hashes, np.arange(max(0, len(hashes) - width + 1)), range(width))
    found = []
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        if stop - start >= width:
            found.append(np.unique(runs[start:stop - width + 1]))
        elif stop > start:
            found.append(sequence_hash(hashes, np.array([start]), range(stop - start)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def feature_counts(texts: pa.Array, columns: int, shapes: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed bag of words: text, column and count of every distinct column of
    every text, by text. Words lose the punctuation around them. Columns count
    the words and their beginnings, or with ``shapes`` the words, the ways they
    are written (case, digits, signs) and how often a word follows itself."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    coded = lists.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    index = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary
    kinds = [pc.utf8_trim(pc.utf8_lower(distinct), MARKS)]
    if shapes:
        shape = distinct
        for pattern, sign in ((r"\p{Ll}+", "x"), (r"\p{Lu}+", "X"), (r"\p{N}+", "9")):
            shape = pc.replace_substring_regex(shape, pattern, sign)
        kinds.append(pc.binary_join_element_wise("shape", shape, " "))
    else:
        for size in BEGINNINGS:
            longer = pc.greater(pc.utf8_length(kinds[0]), size)
            kinds.append(pc.if_else(longer, pc.binary_join_element_wise(pc.utf8_slice_codeunits(kinds[0], 0, size), "", "-"), ""))
    keys = []
    if shapes:
        again = (index[1:] == index[:-1]) & (owner[1:] == owner[:-1])
        keys.append(owner[1:][again] * columns)
    for kind in kinds:
        there = pc.not_equal(kind, "").to_numpy(zero_copy_only=False)[index]
        column = (word_hashes(kind) % np.uint64(columns)).astype(np.int64)
        keys.append((owner * columns + column[index])[there])
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    return key // columns, key % columns, count


def with_score(docs: DataFrame, score, name: str, kind: str = "double") -> DataFrame:
    """``docs`` with the column ``name`` that ``score`` appends to Arrow batches."""
    rest = docs.drop(name)
    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(score, f"{kinds}, {name} {kind}")


def small(side: DataFrame, most: int = 100_000) -> DataFrame:
    """A materialized join side, to be broadcast if it has at most ``most`` rows;
    otherwise Spark joins it by a shuffle."""
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side


#: Size of a bit table, and the bits in one of its rows, which Spark's bitmap functions fix.
TABLE_BITS, ROW_BITS = 1 << 27, 1 << 15


def bit_table(keys: DataFrame, key: str) -> DataFrame:
    """row, bits: a table of ``TABLE_BITS`` bits with those of all ``keys`` set. Its size does not depend on theirs."""
    bit = F.pmod(F.col(key), F.lit(TABLE_BITS)) + 1  # Spark's bitmaps count from 1
    return (keys.groupBy((F.bitmap_bucket_number(bit) - 1).cast("int").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))


def with_likely(rows: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """``rows`` with the column ``name``: false where ``key`` is surely not among the keys of the bit table."""
    bit = F.pmod(key, F.lit(TABLE_BITS))
    place = bit % ROW_BITS
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(table), F.floor(bit / ROW_BITS).cast("int") == table["row"], "left")
    return joined.select(*(rows[c] for c in rows.columns), is_set.alias(name))
