"""Bounded samples of labelled documents, as hashed word counts on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.llm.text import feature_counts, slices


def id_remainder(doc_id: str, by: int) -> Column:
    """crc32 of the id's decimal text, modulo ``by``; null for null."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(by))


def known_labels(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """doc_id, label: the labels 0 and 1 of ``docs``; 1 where a document has both.
    Labels of other documents say nothing about these and would use up a bounded sample."""
    return (labels.where(F.col(name).isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.max(name).cast("int").alias("label")))


def some(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of doc_id, so runs agree."""
    return ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *ids.columns).limit(most)


def counted_features(docs: DataFrame, chosen: DataFrame, columns: int, shapes: bool = False) -> DataFrame:
    """doc_id, label, columns, counts: the hashed words of the documents in
    ``chosen`` (doc_id long, label int; a bounded number of rows), and how often each has them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, column, number = feature_counts(batch.column("text"), columns, shapes)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.ListArray.from_arrays(ends, pa.array(column, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(number, pa.int32()))],
                ["doc_id", "label", "columns", "counts"])

    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
            .mapInArrow(count, "doc_id long, label int, columns array<int>, counts array<int>"))


def texts_by_column(features: DataFrame, labels: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """For each label from 0 to ``labels`` - 1: its number of texts, and of those that have each column."""
    column = F.explode(F.concat("columns", F.array(F.lit(columns))))  # one more, which every text has
    found = features.select("label", column.alias("column")).groupBy("label", "column").agg(F.count("*").cast("int").alias("n")).toArrow()
    texts = np.zeros((labels, columns + 1), np.int32)
    texts[found.column("label").to_numpy(), found.column("column").to_numpy()] = found.column("n").to_numpy()
    return texts[:, -1], texts[:, :-1]


def with_columns_of(features: DataFrame, kept: np.ndarray) -> DataFrame:
    """``features`` without the columns that are false in ``kept``. Texts stay, also those that lose all."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, counts = batch.column("columns"), batch.column("counts").flatten()
            inside = kept[lists.flatten().to_numpy(zero_copy_only=False)]
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(inside))[np.append(0, np.cumsum(sizes))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), *(pa.ListArray.from_arrays(ends, values.filter(pa.array(inside)))
                                                                  for values in (lists.flatten(), counts))], batch.schema.names)

    return features.mapInArrow(cut, features.schema)


def collected(features: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The labels of ``counted_features``, and text, column and count of each hashed word, by doc_id."""
    found = features.toArrow().sort_by("doc_id")
    lists = found.column("columns").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(found) else np.zeros(0, np.int64)
    return (found.column("label").to_numpy(), np.repeat(np.arange(len(found), dtype=np.int32), sizes),
            lists.flatten().to_numpy(zero_copy_only=False),
            found.column("counts").combine_chunks().flatten().to_numpy(zero_copy_only=False))


def sampled_features(docs: DataFrame, chosen: DataFrame, columns: int, shapes: bool = False) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the documents in ``chosen`` (doc_id long, label int; a bounded number
    of rows): their labels, and text, column and count of each hashed word."""
    return collected(counted_features(docs, chosen, columns, shapes))
