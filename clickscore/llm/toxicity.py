"""Toxicity of texts, learned from confirmed toxic examples and unlabelled text.

Nobody can confirm that a text is harmless as cheaply as that it is toxic, so
the fit takes no clean examples; only the cut uses them. The classifier minimises the non-negative
positive-unlabelled risk: the loss of positives as positive, weighted with the
share of toxic text (the prior), plus the loss of unlabelled text as negative
less the part that the toxic texts among it account for. That difference can't
be negative for a true classifier; where it falls below zero the step is
reversed, which stops overfitting.

How high a text must score to count as toxic follows from labelled texts that
the fit did not use, so it does not depend on how much toxic text there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.labelled import collected, counted_features, known_labels, some, texts_by_column, with_columns_of
from clickscore.llm.text import feature_counts, slices, with_score
from clickscore.session import stored

COLUMNS = 1 << 18
#: The score from which a text counts as toxic.
CUT = 0.3
#: Parts of the texts, each of which one fit leaves out.
PARTS = 4


@dataclass
class ToxicityModel:
    """A weight for each hashed word and word beginning, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, owner: np.ndarray, column: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
        used = self.weights[column] != 0
        return _sigmoid(self.bias + np.bincount(owner[used], self.weights[column[used]] * _value(count[used]), texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _value(count: np.ndarray) -> np.ndarray:
    return np.log2(1 + count)


def _telling(in_toxic: np.ndarray, toxic: int, in_unlabelled: np.ndarray, unlabelled: int) -> np.ndarray:
    """Which columns several toxic texts have, clearly more often than unlabelled ones."""
    return (in_toxic > 2) & (in_toxic / toxic > 1.5 * in_unlabelled / unlabelled)


def fit(toxic: tuple[np.ndarray, np.ndarray, np.ndarray, int],
        unlabelled: tuple[np.ndarray, np.ndarray, np.ndarray, int], prior: float,
        steps: int = 300, rate: float = 0.1, sparsity: float = 2e-4) -> ToxicityModel:
    """Train on (text, column, count, number of texts) of both samples with Adam
    and a soft threshold that keeps words without evidence at zero.

    Only columns that several toxic texts have, and that are clearly more
    frequent in them than in unlabelled text, can speak for toxicity.
    """
    p, u = toxic[-1], unlabelled[-1]
    in_p, in_u = (np.bincount(sample[1], minlength=COLUMNS) for sample in (toxic, unlabelled))
    known = np.flatnonzero(_telling(in_p, p, in_u, u))
    place = np.full(COLUMNS, -1, np.int32)
    place[known] = np.arange(len(known))
    rows = []
    for owner, column, count, _ in (toxic, unlabelled):
        inside = (place >= 0)[column]
        rows.append((owner[inside], place[column[inside]], _value(count[inside])))
    (p_owner, p_column, p_value), (u_owner, u_column, u_value) = rows
    n = len(known)
    weights, bias = np.zeros(n), np.log(prior / (1 - prior))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        sp = _sigmoid(bias + np.bincount(p_owner, weights[p_column] * p_value, p))
        su = _sigmoid(bias + np.bincount(u_owner, weights[u_column] * u_value, u))
        negative = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
        on_p, on_u = -prior * sp / p, su / u  # slope of the negative part
        if negative < 0:
            on_p, on_u = -on_p, -on_u
        else:
            on_p = on_p + prior * (sp - 1) / p
        slope = np.append(np.bincount(p_column, on_p[p_owner] * p_value, n)
                          + np.bincount(u_column, on_u[u_owner] * u_value, n),
                          on_p.sum() + on_u.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
        pull = rate * sparsity / (np.sqrt(second[:-1] / (1 - 0.999**step)) + 1e-6)
        weights = weights - move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pull, 0)
        bias -= move[-1]
    full = np.zeros(COLUMNS)
    full[known] = weights
    return ToxicityModel(full, float(bias))


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds between those of labelled texts that part the toxic ones from
    the others best. A missed toxic text weighs ``(1 - CUT) / CUT`` times as much as a wrong alarm."""
    odds = np.log(np.clip(scores, 1e-12, 1 - 1e-12))
    odds -= np.log1p(-np.clip(scores, 1e-12, 1 - 1e-12))
    order = np.argsort(odds, kind="stable")
    odds, toxic = odds[order], toxic[order].astype(np.int64)
    missed = np.concatenate([[0], np.cumsum(toxic)])
    alarms = np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    edges = np.concatenate([odds[:1] - 1, odds, odds[-1:] + 1])
    gaps = np.diff(edges)
    cost = np.where(gaps > 0, (1 - CUT) * missed + CUT * alarms, np.inf)
    best = np.lexsort((-gaps, cost.round(6)))[0]
    return float(edges[best:best + 2].mean())


def _without_part(parts: np.ndarray, part: int, owner: np.ndarray, column: np.ndarray, count: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """A sample for ``fit`` without the texts of one part."""
    kept = parts != part
    inside = kept[owner]
    return (np.cumsum(kept, dtype=np.int32) - 1)[owner[inside]], column[inside], count[inside], int(kept.sum())


def _telling_in_any_fit(toxic: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The columns that the fit to all texts or one without a part of them can use, from the
    texts of each part and those with each column."""
    found = np.zeros(COLUMNS, bool)
    for left_out in range(-1, PARTS):
        (p, in_p), (u, in_u) = ((texts[kept].sum(), having[kept].sum(axis=0))
                                for texts, having in (toxic, unlabelled) for kept in [np.arange(PARTS) != left_out])
        if p and u:
            found |= _telling(in_p, p, in_u, u)
    return found


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_unlabelled: int = 6000) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    ``labels`` give the toxic examples and the prior. At most ``most_toxic`` of
    them and ``most_unlabelled`` documents, chosen by a hash of their ids, are used for training.
    For the cut, up to ``most_toxic`` labelled texts of each kind are scored by fits without their part of the texts.
    Without any toxic label every score is below 1e-9.
    """
    known = known_labels(docs, labels, "toxic")
    share = known.agg(F.avg("label")).first()[0]
    if not share:
        return ToxicityModel(np.zeros(COLUMNS), -np.inf)
    part = F.pmod(F.hash("doc_id"), F.lit(PARTS)).cast("int")
    chosen = some(known.where("label = 1"), most_toxic)
    positive = stored(counted_features(docs, chosen.select("doc_id", part.alias("label")), COLUMNS), "toxicity")
    other = some(docs.select("doc_id", part.alias("label")).distinct(), most_unlabelled)
    mixed = stored(counted_features(docs, other, COLUMNS), "toxicity")
    # most words tell nothing, so only the others are collected
    telling = _telling_in_any_fit(texts_by_column(positive, PARTS, COLUMNS), texts_by_column(mixed, PARTS, COLUMNS))
    toxic, *positive = collected(with_columns_of(positive, telling))
    if not len(toxic):
        return ToxicityModel(np.zeros(COLUMNS), -np.inf)
    unlabelled, *mixed = collected(with_columns_of(mixed, telling))
    prior = float(np.clip(share, 0.001, 0.9))
    fits = [fit(_without_part(toxic, k, *positive), _without_part(unlabelled, k, *mixed), prior)
            for k in range(PARTS) if (toxic != k).any() and (unlabelled != k).any()]
    model = fit((*positive, len(toxic)), (*mixed, len(unlabelled)), prior)
    if len(fits) < PARTS:
        return model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counted = feature_counts(batch.column("text"), COLUMNS)
            scores = np.stack([f.scores(*counted, batch.num_rows) for f in fits])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(scores[batch.column("part").to_numpy(), np.arange(batch.num_rows)])], ["label", "score"])

    judges = chosen.union(some(known.where("label = 0"), most_toxic)).withColumn("part", part)
    judged = (docs.select("doc_id", "text").join(F.broadcast(judges), "doc_id").select("text", "label", "part")
              .mapInArrow(judge, "label int, score double").toArrow())
    # a text without known words is never toxic
    cut = max(best_cut(judged.column("score").to_numpy(), judged.column("label").to_numpy()), model.bias + 1e-6)
    model.bias += float(np.log(CUT / (1 - CUT))) - cut
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that ``text`` is toxic. Null
    and empty texts have the score of a text without known words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.scores(*feature_counts(batch.column("text"), COLUMNS), batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return with_score(docs, score, "toxicity")
