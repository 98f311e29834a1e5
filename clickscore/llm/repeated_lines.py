"""Deleting runs of words that an earlier document, or an earlier part of the same one, already has.

A run may begin and end anywhere, also inside a sentence. White space between
its words does not matter. A window is ``run_words`` words in a row, so a word is
part of a repeated run exactly if a window over it is repeated:

1. Each window picks the word with the least hash among those that ``gram_words``
   words of it begin with. Neighbouring windows with the same pick are a stretch,
   which has a hash of all its words and one of the gram at its pick.
2. Equal windows have equal grams, so only stretches whose gram occurs again go on.
   They are grouped by their words. All copies but the first are repeated.
3. Where stretches with different words share a gram, as at the ends of a repeated
   run, their windows are compared one by one.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.text import bit_table, small, with_likely
from clickscore.operators.once import with_column_once
from clickscore.session import stored

#: Low bits of a pick, which hold the word's place; the others are of its hash.
PLACE = (1 << 31) - 1
#: Bytes of a word's hash as text. Its first bit is always set, so that all have the same length.
DIGITS = 16


def words_of(text: Column) -> Column:
    """The words with the white space after them; joined they are the text."""
    return F.regexp_extract_all(text, F.lit(r"[\x09-\x0D\x20]*[^\x09-\x0D\x20]+[\x09-\x0D\x20]*"), F.lit(0))


def _hashes(text: Column) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x09-\x0D\x20]+"), lambda word: F.xxhash64(word))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _least(items: Column, width: int) -> Column:
    """The least of each item and the ``width - 1`` after it."""
    if width == 1:
        return items
    half = (width + 1) // 2
    return _let(_least(items, half), lambda a: F.zip_with(a, F.slice(a, width - half + 1, F.size(a)), lambda x, y: F.least(x, y)))


def _digits(hashes: Column) -> Column:
    """All hashes one after the other in ``DIGITS`` bytes each, so that those of a run of words are one piece."""
    return F.array_join(F.transform(hashes, lambda x: F.hex(x.bitwiseOR(F.lit(-1 << 63)))), "").cast("binary")


def _run(digits: Column, at: Column, words: Column | int) -> Column:
    """A hash of ``words`` words from place ``at`` on."""
    return F.xxhash64(F.substring(digits, at * DIGITS + 1, F.lit(words) * DIGITS))


def stretches(docs: DataFrame, gram_words: int, run_words: int) -> DataFrame:
    """doc_id, text_hash, at, windows, gram, words: every text's stretches with the place of
    their first window, their number of windows, and the hashes of their gram and of all their words."""

    width = run_words - gram_words + 1

    def place(pick: Column) -> Column:
        return pick.bitwiseAND(F.lit(PLACE)).cast("int")

    def found(hashes: Column) -> Column:
        windows = F.size(hashes) - run_words + 1
        # a pick serves windows that follow each other
        picks = F.array_distinct(F.slice(_least(F.transform(hashes, lambda x, i: x.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))),
                                                width), 1, windows))

        def cut(picks: Column, digits: Column) -> Column:
            # the next pick takes over when a window reaches it, if it is less, or else when windows have left the one before
            starts = F.transform(picks, lambda pick, i: F.when(i == 0, 0).when(
                pick < F.get(picks, i - 1), place(pick) - width + 1).otherwise(place(F.get(picks, i - 1)) + 1))
            spans = _let(starts, lambda starts: F.transform(starts, lambda at, i: F.struct(
                at.alias("at"), (F.coalesce(F.get(starts, i + 1), windows) - at).alias("windows"))))
            return F.zip_with(picks, spans, lambda pick, span: F.struct(
                span["at"].alias("at"), span["windows"].alias("windows"), _run(digits, place(pick), gram_words).alias("gram"),
                _run(digits, span["at"], span["windows"] + run_words - 1).alias("words")))

        return F.when(windows > 0, _let(picks, lambda picks: _let(_digits(hashes), lambda digits: cut(picks, digits))))

    # a text's own hash is taken before its stretches become rows, or Spark takes it again for each of them;
    # the outer form keeps Spark from computing everything a second time to see if there are stretches
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")) \
        .select("doc_id", "text_hash", F.inline_outer(_let(_hashes(F.col("text")), found))) \
        .where(F.col("at").isNotNull())


def _first_places(places: DataFrame, key: str, *more: str) -> DataFrame:
    """``key``, first (doc_id, text_hash, at, more) and whether there are other places."""
    place = F.xxhash64("doc_id", "text_hash", "at")
    return places.groupBy(key).agg(F.min(F.struct("doc_id", "text_hash", "at", *more)).alias("first"),
                                   (F.min(place) < F.max(place)).alias("several"))


def _later(places: DataFrame, firsts: DataFrame, key: str, size: Column) -> DataFrame:
    """doc_id, text_hash, from, to: the words of all places but the first. Where a
    copy overlaps the first place itself, that one stays whole."""
    first = firsts.where("several").select(key, F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"),
                                           F.col("first.at").alias("_at"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    return (places.join(small(first), key).where(~same | (F.col("at") != F.col("_at")))
            .select("doc_id", "text_hash", F.when(same, F.greatest(F.col("at"), F.col("_at") + size)).otherwise(F.col("at")).alias("from"),
                    (F.col("at") + size - 1).alias("to")))


def _touched(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` with the column touched: false where ``others`` surely has nothing for
    their doc_id and text_hash, so that these texts need no shuffle."""
    table = bit_table(others.select(F.xxhash64("doc_id", "text_hash").alias("key")), "key")
    return with_likely(rows, F.xxhash64("doc_id", "text_hash"), table, "touched")


def repeated_runs(docs: DataFrame, gram_words: int = 20, run_words: int = 50) -> DataFrame:
    """doc_id, text_hash, runs: for every text with repeated runs, their first
    and last words as a sorted array of structs, which may overlap."""
    # what is joined is written out, for Spark can split the rows of a frequent key only if no grouping by it is part of the join's stage
    every = stored(stretches(docs, gram_words, run_words), "repeated_runs")
    again = stored(every.groupBy("gram").count().where("count > 1").select("gram"), "repeated_runs")
    found = stored(every.join(small(again), "gram", "left_semi"), "repeated_runs")
    kinds = stored(_first_places(found, "words", "windows", "gram"), "repeated_runs")
    whole = _later(found, kinds, "words", F.col("windows") + run_words - 1)

    kind = kinds.select("first.*")
    shared = stored(kind.groupBy("gram").count().where("count > 1").select("gram"), "repeated_runs")
    parts = stored(kind.join(small(shared), "gram").groupBy("doc_id", "text_hash")
                   .agg(F.collect_list(F.struct("at", "windows")).alias("parts")), "repeated_runs")
    texts = _touched(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), parts).where("touched")
    texts = texts.join(parts.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}),
                       (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))

    def single(digits: Column) -> Column:
        return F.flatten(F.transform("parts", lambda part: F.transform(
            F.sequence(part["at"], part["at"] + part["windows"] - 1),
            lambda at: F.struct(at.alias("at"), _run(digits, at, run_words).alias("window")))))

    windows = stored(texts.select("doc_id", "text_hash", F.inline_outer(_let(_digits(_hashes(F.col("text"))), single))), "repeated_runs")
    partly = _later(windows, stored(_first_places(windows, "window"), "repeated_runs"), "window", F.lit(run_words))
    return (whole.union(partly).where(F.col("from") <= F.col("to")).groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("runs")))


def _without(words: Column, runs: Column) -> Column:
    """The text of the words outside of sorted ``runs``, and how many words are in them."""
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<from:int,to:int>>").alias("kept"))
    end = F.struct(F.size(words).alias("from"), F.size(words).alias("to"))

    def skip(done: Column, run: Column) -> Column:
        gap = F.struct(done["next"].alias("from"), run["from"].alias("to"))
        return F.struct(F.greatest(done["next"], run["to"] + 1).alias("next"),
                        F.when(run["from"] > done["next"], F.concat(done["kept"], F.array(gap))).otherwise(done["kept"]).alias("kept"))

    kept = F.aggregate(F.concat(runs, F.array(end)), start, skip)["kept"]
    return _let(F.transform(kept, lambda gap: F.slice(words, gap["from"] + 1, gap["to"] - gap["from"])), lambda parts: F.struct(
        F.array_join(F.flatten(parts), "").alias("text"), (F.size(words) - F.size(F.flatten(parts))).cast("long").alias("deleted")))


def without_repeated_runs(docs: DataFrame, gram_words: int = 20, run_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, more) with later copies of repeated runs deleted
    from ``text``, and ``deleted_words`` (long) added.

    A run is repeated if two places share ``run_words`` words or more, letter for letter; all
    of them are found. The copy with the least (doc_id, place) stays; a null doc_id comes
    first. ``gram_words`` changes only the speed. Rows that are repeated whole count as one
    document and are all left as they are. Null and empty texts stay what they are. A column
    named deleted_words is replaced; others pass through.
    """
    runs = stored(repeated_runs(docs, gram_words, run_words), "repeated_runs")
    rows = docs.select(F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns)).alias("row"),
                       "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = _touched(rows, runs)
    joined = rows.where("touched").join(runs.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}),
                                        (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    text, nothing = F.col("row.text"), F.lit(0).cast("long")
    rest = F.when(F.col("runs").isNull(), F.struct(text.alias("text"), nothing.alias("deleted"))).otherwise(
        _let(words_of(text), lambda words: _without(words, F.col("runs"))))
    left = with_column_once(joined, "rest", rest).select("row", F.col("rest.text").alias("rest"), F.col("rest.deleted").alias("deleted"))
    left = left.union(rows.where("not touched").select("row", text, nothing))
    names = [name for name in docs.columns if name != "deleted_words"]
    return left.select(*(F.col("rest").alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in names),
                       F.col("deleted").alias("deleted_words"))
