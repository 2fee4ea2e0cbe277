"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: one weight vector over hashed text features is shared
by all grades, and ordered thresholds cut its score into them.  It gives each
document an expected grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import labelled_sample
from cellscope.llm.words import shingle_sets, small_batches, split_words, text_bytes

#: Rated documents that the model is fitted on.
SAMPLE_ROWS = 6_000
FEATURES = 2_048

_SHAPES = 1_024  # features of character shapes; the others are for byte trigrams and repetition
_STEPS = 16
# Letters and digits count by their kind, other characters as they are.
_KIND = np.arange(256, dtype=np.uint32)
_KIND[[9, 10, 11, 12, 13, 32]] = 32
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 97


def text_features(column: pa.Array) -> np.ndarray:
    """One row of hashed features for each text; empty texts have zeros.

    They are the shares of character-kind quadruples and of byte trigrams, and
    the share of distinct three-word sequences among all.
    """
    data, offsets = text_bytes(column)
    words = split_words(column)
    sets = shingle_sets(words, 3)
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    raw, kind = data.astype(np.uint32), _KIND[data]
    shape = ((kind[:-3] * 7919 + kind[1:-2]) * 7919 + kind[2:-1]) * 7919 + kind[3:] if len(data) > 3 else kind[:0]
    shape = (shape * np.uint32(2654435761)) >> np.uint32(22)
    tri = (raw[:-2] * 31 + raw[1:-1]) * 1009 + raw[2:] if len(data) > 2 else raw[:0]
    rest = FEATURES - _SHAPES - _STEPS
    tri = ((tri * np.uint32(2246822519)) >> np.uint32(8)) % np.uint32(rest)
    for i, (a, b, own, first, last) in enumerate(zip(offsets, offsets[1:], sets, words.first, words.first[1:])):
        if last > first:
            out[i, :_SHAPES] = np.bincount(shape[a:max(a, b - 3)], minlength=_SHAPES) / max(1, b - a - 3)
            out[i, _SHAPES:_SHAPES + rest] = np.bincount(tri[a:max(a, b - 2)], minlength=rest) / max(1, b - a - 2)
            out[i, FEATURES - 1 - min(_STEPS - 1, int(_STEPS * len(own) / max(1, last - first - 2)))] = 0.5
    return np.sqrt(out)


class QualityModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each row."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - (features @ self.weights)[:, None], -30, 30)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> QualityModel:
    """Maximum likelihood of the cumulative logit model by Adam steps.

    The thresholds are a first one and positive gaps, which keeps their order.
    """
    top = int(grades.max(initial=1))
    w, cut = np.zeros(features.shape[1]), np.concatenate(([0.0], np.zeros(top - 1)))
    m, v = np.zeros(len(w) + top), np.zeros(len(w) + top)
    n, at_least = max(1, len(grades)), grades[:, None] >= np.arange(1, top + 1)[None, :]
    for step in range(1, steps + 1):
        gaps = np.exp(cut[1:])
        theta = np.cumsum(np.concatenate((cut[:1], gaps)))
        tail = 1 / (1 + np.exp(np.clip(theta[None, :] - (features @ w.astype(features.dtype))[:, None], -30, 30)))
        # P(grade) is the difference of two neighbouring tails; slope has the derivative of its logarithm by each tail's logit.
        upper = np.concatenate((np.ones((len(tail), 1)), tail), axis=1)
        lower = np.concatenate((tail, np.zeros((len(tail), 1))), axis=1)
        own = np.take_along_axis(upper - lower, grades[:, None], 1).clip(1e-9)
        edge = tail * (1 - tail) / own
        k = np.arange(1, top + 1)[None, :]
        slope = edge * ((grades[:, None] == k).astype(float) - (grades[:, None] == k - 1)) * (at_least | (grades[:, None] == k - 1))
        by_theta = -slope.sum(axis=0) / n
        by_cut = np.concatenate(([by_theta.sum()], [by_theta[i:].sum() * gaps[i - 1] for i in range(1, top)]))
        gradient = np.concatenate((features.T @ slope.sum(axis=1).astype(features.dtype) / n - penalty * w, by_cut))
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, cut = w + move[:len(w)], cut + move[len(w):]
    return QualityModel(w, np.cumsum(np.concatenate((cut[:1], np.exp(cut[1:])))))


def fit_quality(documents: DataFrame, ratings: DataFrame, grade: str, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` rated documents; ``grade`` is 0 for the worst and rises in steps of 1."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            x = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary()), batch.column("label")], names=["x", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, pa.schema([("x", pa.binary()), ("label", pa.int32())]))
        x = np.frombuffer(b"".join(sample.column("x").to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
        model = fit_ordinal(x, sample.column("label").to_numpy().astype(int))
        yield pa.RecordBatch.from_arrays([pa.array([column]) for column in model], names=["weights", "thresholds"])

    # One task holds the sample, whose size is bounded; the driver gets the model only.
    sample = labelled_sample(documents, ratings, grade, rows).mapInArrow(features, "x binary, label int")
    model = sample.repartition(1).mapInArrow(fit, "weights array<double>, thresholds array<double>").first()
    return QualityModel(*map(np.array, model)) if model else fit_ordinal(np.zeros((0, FEATURES)), np.zeros(0, int))


def score_quality(documents: DataFrame, model: QualityModel, wanted: int = 1, least: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, probability, kept`` for every row of ``documents``.

    ``probability`` is that of at least grade ``wanted``, and ``kept`` tells
    whether it reaches ``least``.  Null texts and texts without a word have the
    grade 0 and are not kept.  Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            x = text_features(batch.column("text"))
            tails = model.tails(x) * x.any(axis=1)[:, None]
            chance = tails[:, wanted - 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(chance), pa.array(chance >= least)],
                                             names=["doc_id", "expected_grade", "probability", "kept"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, expected_grade double, probability double, kept boolean")
