"""Text quality by the votes of the nearest labelled documents in a latent-semantic space.

Texts are bags of words and of the ways words are written, weighted by tf-idf.
The leading singular vectors of a labelled sample span the latent space. A text
is compared with every labelled vector of the sample, in blocks, and the labels
of the most similar ones are averaged with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.labelled import known_labels, sampled_features, some
from clickscore.llm.text import feature_counts, slices, with_score

COLUMNS = 1 << 18
#: Most frequent columns that the latent space is made from, its dimensions, and voters for a text.
TERMS, DIMENSIONS, VOTERS = 2048, 48, 25


@dataclass
class QualityModel:
    """place: a term's row in ``axes`` or -1 for each column; vectors and labels of the voters; their mean label."""

    place: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def latent(self, owner: np.ndarray, column: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
        """Unit vectors of the texts; zero without a known term."""
        inside = self.place[column] >= 0
        owner, term, count = owner[inside], self.place[column[inside]], count[inside]
        found = np.zeros((texts, self.axes.shape[1]), np.float32)
        there, first = np.unique(owner, return_index=True)
        if len(there):
            weight = (1 + np.log(count)).astype(np.float32)
            found[there] = np.add.reduceat(self.axes[term] * weight[:, None], first)
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """The weighted vote for label 1; the mean label for a zero vector."""
        near = np.maximum(vectors @ self.vectors.T, 0)
        if near.shape[1] > VOTERS:
            chosen = np.argpartition(-near, VOTERS, axis=1)[:, :VOTERS]
        else:
            chosen = np.broadcast_to(np.arange(near.shape[1]), near.shape)
        weight = np.take_along_axis(near, chosen, axis=1).astype(np.float64) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[chosen]).sum(axis=1) / np.maximum(total, 1e-300), self.share)


def train(docs: DataFrame, labels: DataFrame, most: int = 2000) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``most`` labelled documents of each label, chosen by a hash of their
    ids, are voters; this bounds what is broadcast. Without labels every score is 0.
    """
    known = known_labels(docs, labels, "quality")
    share = float(known.agg(F.avg("label")).first()[0] or 0)
    chosen = some(known.where("label = 0"), most).unionAll(some(known.where("label = 1"), most))
    found, owner, column, count = sampled_features(docs, chosen, COLUMNS, shapes=True)
    frequency = np.bincount(column, minlength=COLUMNS) if len(column) else np.zeros(COLUMNS, np.int64)
    terms = np.flatnonzero(frequency > 1)
    terms = np.sort(terms[np.argsort(-frequency[terms], kind="stable")[:TERMS]])
    place = np.full(COLUMNS, -1)
    place[terms] = np.arange(len(terms))
    rarity = np.log((1 + len(found)) / frequency[terms]).astype(np.float32)
    matrix = np.zeros((len(found), len(terms)), np.float32)
    inside = place[column] >= 0 if len(column) else np.zeros(0, bool)
    matrix[owner[inside], place[column[inside]]] = (1 + np.log(count[inside])) * rarity[place[column[inside]]]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    _, axes = np.linalg.eigh(matrix.T @ matrix) if len(terms) else (None, np.zeros((0, 1)))
    model = QualityModel(place, axes[:, -DIMENSIONS:].astype(np.float32) * rarity[:, None],
                         np.zeros((0, 1), np.float32), found.astype(float), share)
    model.vectors = model.latent(owner, column, count, len(found))
    return model


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, the vote for label 1. Null
    and empty texts get the mean label."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors = model.latent(*feature_counts(batch.column("text"), COLUMNS, shapes=True), batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(vectors), pa.float64())],
                                             [*batch.schema.names, "quality_score"])

    return with_score(docs, score, "quality_score")
