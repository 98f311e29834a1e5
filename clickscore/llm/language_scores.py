"""How likely texts are for a language model learned from the corpus.

Subwords come from a ready SentencePiece tokenizer. Their counts, and those of
all words, are taken over the whole training part of the corpus in Spark. A
small attention model learns the order of subwords. Its first weights come from a
bounded sample. It then learns from every window of every training text, in a few
rounds: each Spark task goes on from the same weights over its own texts, and the
changes are averaged for the next round. The model is then run over every text, in
overlapping windows that score each subword once.

Rare strings fall into many subwords, each of which costs the attention model's text
dearly, while word frequencies know one price for all unseen words. A text's score is
therefore that of an even mixture of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm import attention
from clickscore.llm.labelled import some
from clickscore.llm.text import slices, split_words
from clickscore.session import materialize, new_work_dir

#: Ends every text and counts as one of its words. No word holds white space.
END = "\n"
#: Learning from all texts goes through them in so many parts, at this rate.
ROUNDS, RATE = 4, 0.002
#: Neighbouring windows of a text are learned from this many turns apart.
EVERY = 8
#: Words whose totals are broadcast, so that only rarer ones are shuffled.
FREQUENT = 20_000
#: Weights that travel in one row when changes are summed.
PART = 512


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _pieces(words: list[str], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All subwords of the words, and where each word's begin (with the total at the end)."""
    tokenizer = _tokenizer(model)
    # a word of signs that the tokenizer drops still needs a subword
    found = [[tokenizer.eos_id()] if w == END else ids or [tokenizer.unk_id()]
             for w, ids in zip(words, tokenizer.encode(words, num_threads=1), strict=True)]
    return np.array([i for ids in found for i in ids], np.int64), np.append(0, np.cumsum([len(ids) for ids in found])).astype(np.int64)


def _coded(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words and END; each text's words and its end as places among them; where texts begin."""
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    distinct = [*coded.dictionary.to_pylist(), END]
    index = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds[1:], len(distinct) - 1)
    return distinct, index, bounds + np.arange(len(bounds))


def _subwords(texts: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of all texts with their ends, and where texts begin."""
    distinct, index, bounds = _coded(texts)
    pieces, starts = _pieces(distinct, model)
    sizes = np.diff(starts)[index]
    ends = np.append(0, np.cumsum(sizes))
    return pieces[np.arange(ends[-1]) + np.repeat(starts[index] - ends[:-1], sizes)], ends[bounds]


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct word of a slice of texts: the texts that have it, how often, and its count in training texts."""
    for batch in slices(batches, rows=4096, size=1 << 24):
        distinct, index, bounds = _coded(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        pair, count = np.unique(index * batch.num_rows + text, return_counts=True)
        word, text = np.divmod(pair, batch.num_rows)
        ends = np.searchsorted(word, np.arange(len(distinct) + 1)).astype(np.int32)
        learned = np.bincount(word, count * batch.column("learn").to_numpy(zero_copy_only=False)[text], len(distinct))
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct), pa.ListArray.from_arrays(ends, batch.column("key").take(pa.array(text))),
             pa.ListArray.from_arrays(ends, pa.array(count, pa.int32())), pa.array(learned.astype(np.int64))],
            ["word", "texts", "counts", "learned"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the values of each part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, values in zip(batch.column("part").to_pylist(), batch.column("values").to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(values)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                     ["part", "values"])


def learn_from_all(network: attention.AttentionModel, texts: DataFrame, place: np.ndarray, model: bytes) \
        -> tuple[attention.AttentionModel, int]:
    """The model after learning from all windows of all ``texts`` (text), and the number of these windows.

    Every task starts from ``network``. Its change counts by the windows it has seen.
    """
    start = attention.flattened(network.weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = attention.moved(network, np.zeros(len(start))), 0
        for batch in slices(batches, rows=512, size=1 << 20):
            pieces, bounds = _subwords(batch.column("text"), model)
            inputs, targets, scored, _ = attention.windowed(place[pieces], bounds)
            rows = attention.spread(scored, EVERY)
            attention.learn(own, inputs[rows], targets[rows], scored[rows], RATE)
            seen += len(rows)
        if seen:
            change = np.append((attention.flattened(own.weights).astype(np.float64) - start) * seen, seen)
            parts = np.pad(change, (0, -len(change) % PART)).reshape(-1, PART)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                             ["part", "values"])

    kind = "part int, values binary"
    sums = texts.select("text").mapInArrow(learn, kind).repartition("part").mapInArrow(_summed, kind).toArrow().sort_by("part")
    if not len(sums):
        return network, 0
    change = np.frombuffer(b"".join(sums.column("values").to_pylist()))[:len(start) + 1]
    return attention.moved(network, change[:-1] / change[-1]), int(change[-1])


def mixture(first: Column, second: Column) -> Column:
    """log10 of the mean of two probabilities that are given as log10."""
    return F.greatest(first, second) + F.log10((1 + F.pow(F.lit(10.0), -F.abs(first - second))) / 2)


def language_scores(docs: DataFrame, learn: Column, tokenizer_file: str, sample: int = 2500) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score for each row of ``docs`` (doc_id, text, more).

    ``learn`` marks the training texts (null: not one). Tokens are words and each text's end.
    base_score is the text's log10 probability by add-one word frequencies,
    n_known its tokens that training texts have, train_tokens the number of all theirs. score is the
    log10 probability by an even mixture of these frequencies and the attention model, whose first weights
    come from at most ``sample`` training texts, chosen by a hash of doc_id, and which then learns from all windows of all of them. Null texts are empty and have their end only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.xxhash64("doc_id", "text").alias("key"))
    path = new_work_dir(spark, "language_scores") + "/words"
    texts.select("key", "learn", "text").mapInArrow(
        _word_lists, "word string, texts array<long>, counts array<int>, learned long").write.parquet(path)
    lists = spark.read.parquet(path)
    totals = materialize(lists.where("learned > 0").groupBy("word").agg(F.sum("learned").alias("total")))
    n, v = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pieces, starts = _pieces(batch.column("word").to_pylist(), model)
                each = np.bincount(pieces, np.repeat(batch.column("total").to_numpy(), np.diff(starts)))
                there = np.flatnonzero(each)
                yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(each[there].astype(np.int64))], ["piece", "n"])

    found = totals.mapInArrow(count_pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_tokenizer(model).get_piece_size())
    counts[found.column("piece").to_numpy()] = found.column("n").to_numpy()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pieces, bounds = _subwords(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(pieces, pa.int32()))], ["doc_id", "pieces"])

    chosen = some(texts.where("learn").select("doc_id"), sample).distinct()
    sampled = (texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
               .mapInArrow(read, "doc_id long, pieces array<int>").toArrow().sort_by("doc_id").column("pieces").combine_chunks())
    pieces, bounds = sampled.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(pc.list_value_length(sampled).to_numpy(zero_copy_only=False))).astype(np.int64)

    # the most frequent subwords have an id; the rest share the last one, and their chances there by frequency
    frequent = np.argsort(-counts, kind="stable")[:attention.KNOWN - 1]
    place = np.full(len(counts), attention.KNOWN - 1)
    place[frequent] = np.arange(len(frequent))
    rest = place == attention.KNOWN - 1
    chance = np.where(rest, np.log((counts + 1) / (counts[rest].sum() + rest.sum())), 0)
    ids = place[pieces]
    order = attention.grouped(ids[:-1], ids[1:])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    place = rank[place]
    network = attention.train(place[pieces], bounds)
    for part in range(ROUNDS):
        network, _ = learn_from_all(network, texts.where(F.col("learn") & (F.pmod("key", F.lit(ROUNDS)) == part)), place, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=256, size=1 << 20):
            pieces, bounds = _subwords(batch.column("text"), model)
            inputs, targets, scored, at = attention.windowed(place[pieces], bounds)
            total = chance[pieces]
            for start in range(0, len(inputs), attention.BATCH):
                rows = np.s_[start:start + attention.BATCH]
                total[at[rows][scored[rows]]] += network.log_probabilities(inputs[rows], targets[rows], scored[rows])
            sums = np.add.reduceat(total, bounds[:-1]) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sums)], ["doc_id", "key", "score"])

    scores = texts.select("doc_id", "key", "text").mapInArrow(score, "doc_id long, key long, score double")
    frequent = materialize(totals.orderBy(F.desc("total"), "word").limit(FREQUENT))
    found = lists.join(F.broadcast(frequent), "word", "left")
    rare = found.where("total is null").drop("total").join(totals, "word", "left")
    known = F.coalesce("total", F.lit(0))
    words = (found.where("total is not null").unionByName(rare)
             .select((F.col("word") == END).alias("ends"), known.alias("total"), F.inline(F.arrays_zip("texts", "counts"))))
    # rows that are repeated whole have one key, and as many ends as there are rows
    ends = F.sum(F.when(F.col("ends"), F.col("counts")))
    base = words.groupBy(F.col("texts").alias("key")).agg(
        (F.sum("counts") / ends).cast("long").alias("n_tokens"),
        (F.coalesce(F.sum(F.when(F.col("total") > 0, F.col("counts"))), F.lit(0)) / ends).cast("long").alias("n_known"),
        (F.sum(F.col("counts") * F.log10((F.col("total") + 1) / F.lit(float(n + v + 1)))) / ends).alias("base_score"))
    return scores.join(base, "key").select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                                           "base_score", mixture(F.col("score"), F.col("base_score")).alias("score"))
