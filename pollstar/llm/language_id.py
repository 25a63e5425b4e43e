"""Names the language of texts by the nearest of several centroids per language.

A text becomes a vector of its runs of one to three bytes. Letters count in lower case, and all other ASCII
characters count as spaces. A run weighs more the oftener the text has it and the fewer
texts have it (TF-IDF), and the vector has length 1. The vectors of a language are clustered
by k-means on the sphere, so that a language written in several manners has a centroid for each.

A text gets the language of the centroid with the greatest cosine. If it lies much further away
than the texts that this language was learned from, it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored
from pollstar.llm.texts import pieces, text_bytes

UNDETERMINED = "und"
FEATURES = 1 << 12
LONGEST_RUN = 3
# Labelled texts that the centroids are learned from, over all languages.
MOST_TEXTS = 4000
CENTROIDS = 4
ROUNDS = 12
# Texts whose vectors are made at once.
ROWS = 256
# A text may lie this much further from its centroid than all but a few of the language's own texts.
SLACK, OUTSIDE = 1.2, 0.002

_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` and ``bounds`` (least cosines) by centroid; ``centroids`` and ``weights`` by feature."""

    languages: list[str]
    bounds: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray


def run_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has each hashed run of bytes, one row per text."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    letters = _LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, np.diff(bounds))
    runs, places = np.zeros(len(letters), np.uint32), []
    for k in range(LONGEST_RUN):
        n = max(0, len(letters) - k)
        runs = runs[:n] + letters[k:] * _MULTIPLIERS[k]
        hashed = (runs * np.uint32(0x27D4EB2F)) >> np.uint32(33 - FEATURES.bit_length())
        # Runs that begin in one text and end in another don't count.
        places.append((row[:n] + hashed)[row[:n] == row[k:]])
    return np.bincount(np.concatenate(places), minlength=len(texts) * FEATURES).reshape(-1, FEATURES)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, as each takes a whole vector."""
    for batch in batches:
        for piece in pieces(batch):
            for at in range(0, piece.num_rows, ROWS):
                yield piece.slice(at, ROWS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts, dtype=np.float32) * weights)


def _text_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and how many texts have each feature; counted over all of ``documents``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, having = 0, np.zeros(FEATURES, np.int64)
        for block in _blocks(batches):
            n += block.num_rows
            having += (run_counts(block["text"]) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([*range(FEATURES), FEATURES]), pa.array([*having, n], pa.int64())], names=["feature", "n"])

    rows = documents.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    totals = np.zeros(FEATURES + 1, np.int64)
    for feature, n in rows.collect():
        totals[feature] = n
    return int(totals[-1]), totals[:-1]


def _clusters(vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of ``vectors`` by k-means with cosines, and how near each vector is to them.

    A vector is held against its own cluster without itself, as an unseen text would be.
    """
    # Each start is the vector that is furthest from the ones before.
    starts, nearest = [0], vectors @ vectors[0]
    while len(starts) < min(n, len(vectors)):
        starts.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[starts[-1]])
    sums = vectors[starts]
    for _ in range(ROUNDS):
        own = (vectors @ _unit(sums).T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in np.unique(own)])
    cosines = vectors @ _unit(sums).T
    own = cosines.argmax(axis=1)
    cosines[np.arange(len(vectors)), own] = (vectors * _unit(sums[own] - vectors)).sum(axis=1)
    return _unit(sums), cosines.max(axis=1)


def _sample(labelled: DataFrame, most: int) -> DataFrame:
    """(doc_id, lang) of ``most`` rows at the most, chosen by a hash; each language has an equal share, or all its rows.

    A language's share only depends on its number of rows, so no task needs to see all of them.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = most / max(1, sizes.count())
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.select("doc_id", "lang").join(sizes, "lang").where(chance * F.col("n") <= share)
    return chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(most).select("doc_id", "lang").distinct()


def train(labelled: DataFrame, most_texts: int = MOST_TEXTS, n_centroids: int = CENTROIDS) -> LanguageModel:
    """Learns the languages of ``labelled`` (doc_id, text, lang).

    Weights come from all its texts, centroids from ``most_texts`` of them. Rows without
    doc_id, text or lang teach nothing; without any other the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    n, having = _text_frequencies(labelled)
    weights = (np.log((1 + n) / (1 + having)) + 1).astype(np.float32)

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            rows = [x.tobytes() for x in _vectors(run_counts(block["text"]), weights).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([block["lang"], pa.array(rows, pa.binary())], names=["lang", "vector"])

    some = stored(_sample(labelled, most_texts), "languages")
    rows = labelled.join(F.broadcast(some), ["doc_id", "lang"]).select("lang", "text").limit(most_texts)
    sample = rows.mapInArrow(vectors, "lang string, vector binary").toPandas().sort_values(["lang", "vector"])
    languages, bounds, centroids = [], [], []
    for language, group in sample.groupby("lang"):
        own = np.frombuffer(b"".join(group["vector"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
        found, cosines = _clusters(own, n_centroids)
        languages += [language] * len(found)
        bounds += [1 - SLACK * np.quantile(1 - cosines, 1 - OUTSIDE)] * len(found)
        centroids.append(found)
    centroids = np.concatenate([np.zeros((0, FEATURES), np.float32), *centroids])
    return LanguageModel(languages, np.array(bounds), centroids, weights)


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, nearest, similarity, language) of each row of ``documents`` (doc_id, text).

    ``nearest`` is the language of the nearest centroid and ``similarity`` its cosine, from 0 to 1.
    ``language`` is the same, but ``und`` for a text that lies outside the centroid's bound. A
    text that is null or has no letter has ``und`` for both and similarity 0. Equal texts get equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNDETERMINED], object)
        for block in _blocks(batches):
            known = np.asarray(pc.fill_null(pc.match_substring_regex(block["text"], r"\p{L}"), False)) & bool(model.languages)
            nearest, similarity = np.full(block.num_rows, -1), np.zeros(block.num_rows)
            if known.any():
                cosines = _vectors(run_counts(block["text"].filter(pa.array(known))), model.weights) @ model.centroids.T
                nearest[known], similarity[known] = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
            inside = known & (similarity >= np.append(model.bounds, 2)[nearest])
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(languages[nearest], pa.string()), pa.array(similarity), pa.array(languages[np.where(inside, nearest, -1)], pa.string())],
                names=["doc_id", "nearest", "similarity", "language"],
            )

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {kind}, nearest string, similarity double, language string")
