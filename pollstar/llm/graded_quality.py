"""Quality grades by ordinal regression on hashed words.

All grades share one weight per hashed word; ordered thresholds cut the score into grades.
That gives each document an expected grade and the probability of a grade or better. Words
count once per document, so one telling word weighs as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored
from pollstar.llm.texts import LOWER, NOT_SPACE, pieces, text_bytes, word_hashes, word_spans

BITS = 18
RATED_ROWS = 20_000
PASSES = 200
LEAST_PROBABILITY = 0.5


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of all texts end to end, and where each text's begin (one more entry: all)."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, NOT_SPACE)
    words = (word_hashes(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    distinct = np.unique(text << BITS | words)
    return distinct & (1 << BITS) - 1, np.searchsorted(distinct, np.arange(len(texts) + 1) << BITS)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[first])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def below(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade or a lower one; the last column is 1."""
    return np.column_stack([*(_logistic(t - scores) for t in thresholds), np.ones(len(scores))])


def fit(features: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by proximal gradient descent on the likelihood.

    A word's weight leaves 0 only if its documents' residuals add up to more than chance explains.
    """
    n = max(len(grades), 1)
    rows = np.repeat(np.arange(len(grades)), np.diff(first))
    seen = np.bincount(features, minlength=1 << BITS)
    chance = 1.2 * np.sqrt(seen) / n
    share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1) / (n + n_grades)
    thresholds = np.log(share[:-1] / (1 - share[:-1]))
    weights, speed = np.zeros(1 << BITS), np.full(1 << BITS, 1e-12)
    threshold_speed = np.full(n_grades - 1, 1e-12)
    for _ in range(PASSES):
        cumulated = np.column_stack([np.zeros(len(grades)), below(row_sums(weights[features], first), thresholds)])
        density = cumulated * (1 - cumulated)
        at = np.arange(len(grades)), grades
        above = at[0], grades + 1
        likely = np.maximum(cumulated[above] - cumulated[at], 1e-9)
        slope = np.bincount(features, (density[above] - density[at])[rows] / likely[rows], 1 << BITS) / n
        speed += slope**2
        step = 0.3 / np.sqrt(speed)
        moved = weights - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * chance, 0)
        pull = np.array([(density[above] / likely)[grades == k].sum() - (density[at] / likely)[grades == k + 1].sum() for k in range(n_grades - 1)]) / n
        threshold_speed += pull**2
        thresholds = np.maximum.accumulate(thresholds + 0.1 * pull / np.sqrt(threshold_speed))
    return weights.astype(np.float32), thresholds


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            values, first = word_features(piece["text"])
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([piece["grade"], lists], names=["grade", "words"])


def train(documents: DataFrame, ratings: DataFrame, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """The model of ``ratings`` (doc_id, grade from 0), of which :data:`RATED_ROWS` at most are used, picked by a hash of the id."""
    valid = ratings.where(F.col("grade").between(0, n_grades - 1)).select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int").alias("grade"))
    some = stored(valid.orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(RATED_ROWS), "ratings")
    rated = documents.select("doc_id", "text").join(some, F.col("doc_id") == F.col("rated_id")).select("text", "grade")
    rows = rated.mapInArrow(_features, "grade int, words array<int>").toArrow().combine_chunks()
    lengths = np.asarray(pa.compute.list_value_length(rows["words"]), np.int64)
    words = np.asarray(pa.compute.list_flatten(rows["words"]), np.int64)
    return fit(words, np.concatenate(([0], np.cumsum(lengths))), np.asarray(rows["grade"], np.int64), n_grades)


def document_grades(documents: DataFrame, ratings: DataFrame, n_grades: int) -> DataFrame:
    """One row per document: expected grade, probability of the best grade, and whether it is kept.

    A null or empty text has no words and gets what the thresholds alone say. Repeated rows
    get equal grades; without ratings all documents get the same.
    """
    return graded(documents, train(documents, ratings, n_grades))


def graded(documents: DataFrame, trained: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The grades of :func:`document_grades` by a model trained before, maybe on other documents."""
    model = documents.sparkSession.sparkContext.broadcast(trained)

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.value
        for batch in batches:
            for piece in pieces(batch):
                values, first = word_features(piece["text"])
                lower = below(row_sums(weights[values], first), thresholds)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array((1 - lower[:, :-1]).sum(axis=1)), pa.array(1 - lower[:, -2])], names=["doc_id", "expected_grade", "p_best"]
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(grade, "doc_id long, expected_grade double, p_best double")
    return rows.withColumn("kept", F.col("p_best") >= LEAST_PROBABILITY)
