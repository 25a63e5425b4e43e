"""Document scores by a masked word model.

A small network predicts each word from two words on either side. The sum of the words'
conditional log-probabilities, a pseudo-likelihood, scores a document: natural text scores
high, word salad low.

The network's vocabulary holds the most frequent words by counts over the whole corpus; all
others are one word to it. Which of them stands there is charged apart, by how often the corpus
holds it elsewhere and by its spelling, so that random strings score low: a word's own occurrence
doesn't vouch for it. Counts of common words are looked up, those of all others joined.

Every partition trains the network on all words of its texts, each hidden in its turn, from the
same start, and the networks are averaged, weighted by what they saw. A word is predicted in two
steps, its class and its place in the class, which needs 128 outputs instead of 4096.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored
from pollstar.llm.texts import LOWER, NOT_SPACE, pieces, text_bytes, word_hashes, word_spans

CLASSES = 64
WORDS = CLASSES * CLASSES  # number 0 stands for all words outside the vocabulary
SIDE, WIDTH, HIDDEN = 2, 16, 32
BATCH = 2048
RATE = 0.05
HELD_WORDS = 1 << 20
COMMON_WORDS = 1 << 18  # counts that every task holds
SPELLINGS = 1 << 21  # a byte, the one before it, and five bits of the one before that

SHAPES = {
    "words": (WORDS + 1, WIDTH), "hidden": (2 * SIDE * WIDTH, HIDDEN), "hidden_bias": (HIDDEN,), "class": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,), "in_class": (CLASSES, HIDDEN), "member": (HIDDEN, CLASSES), "member_bias": (CLASSES, CLASSES),
}
SIZE = sum(int(np.prod(x)) for x in SHAPES.values())


def parts(values: np.ndarray) -> dict[str, np.ndarray]:
    """The network's matrices as views of one vector."""
    ends = np.cumsum([np.prod(x) for x in SHAPES.values()])
    return {k: x.reshape(shape) for (k, shape), x in zip(SHAPES.items(), np.split(values, ends[:-1]), strict=True)}


def start(counts: np.ndarray) -> np.ndarray:
    """A network that predicts every word by its frequency, whatever stands around it."""
    values = np.random.default_rng(7).normal(0, 0.1, SIZE).astype(np.float32)
    own = parts(values)
    share = (counts + 1.0).reshape(CLASSES, CLASSES)
    own["class_bias"][:] = np.log(share.sum(axis=1) / share.sum())
    own["member_bias"][:] = np.log(share / share.sum(axis=1, keepdims=True))
    return values


class Words:
    """The words of some texts: ``hashes``, and ``first``, where each text's begin."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        self.data = LOWER[data]
        self.starts, self.ends, self.first = word_spans(self.data, bounds, NOT_SPACE)
        self.hashes = word_hashes(self.data, self.starts, self.ends)

    def numbered(self, vocabulary: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts with marks between them, and the places of the words."""
        n = len(self.first) - 1
        places = np.arange(len(self.hashes)) + SIDE * (1 + np.repeat(np.arange(n), np.diff(self.first)))
        line = np.full(len(self.hashes) + SIDE * (n + 1), WORDS)
        line[places] = looked_up(self.hashes, vocabulary, numbers)
        return line, places

    def spelled(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each byte of the chosen words with the two before it, as one number, and where each word's begin.

        A space stands before and after each word.
        """
        starts = self.starts[chosen]
        lengths = self.ends[chosen] - starts + 1
        first = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
        own = np.append(self.data, np.uint8(32))[at].astype(np.int32)
        own[first + lengths - 1] = 32
        before = np.concatenate(([32], own[:-1])).astype(np.int32)[: len(own)]
        earlier = np.concatenate(([32], before[:-1])).astype(np.int32)[: len(own)]
        earlier[first] = 32
        return (earlier & 31) << 16 | before << 8 | own, first


def looked_up(hashes: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each hash by the ascending ``known`` ones, 0 for others."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], 0)


def spelling_costs(counts: np.ndarray) -> np.ndarray:
    """The log-probability of each byte after the two before it; rare contexts lean on shorter ones."""
    both = counts.reshape(32, 256, 256)
    one = both.sum(axis=0)
    none = (one.sum(axis=0) + 1) / (one.sum() + 256)
    one = (one + 8 * none) / (one.sum(axis=1, keepdims=True) + 8)
    costs = both.astype(np.float32)
    costs += 8 * one.astype(np.float32)
    costs /= both.sum(axis=2, keepdims=True).astype(np.float32) + 8
    return np.log(costs, out=costs).reshape(-1)


def _softmax(x: np.ndarray) -> np.ndarray:
    np.clip(x, -80, 80, out=x)  # single precision holds sums of these powers
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def predict(own: dict[str, np.ndarray], line: np.ndarray, places: np.ndarray) -> tuple:
    """The log-probability of the word at each place given its neighbours, and what leads to it."""
    around = line[places[:, None] + np.array([x for x in range(-SIDE, SIDE + 1) if x])]
    kind, member = np.divmod(line[places], CLASSES)
    near = own["words"][around].reshape(len(places), -1)
    hidden = np.tanh(near @ own["hidden"] + own["hidden_bias"])
    classes = _softmax(hidden @ own["class"] + own["class_bias"])
    inner = hidden + own["in_class"][kind]
    members = _softmax(inner @ own["member"] + own["member_bias"][kind])
    row = np.arange(len(places))
    likely = np.log(np.maximum(classes[row, kind], 1e-12)) + np.log(np.maximum(members[row, member], 1e-12))
    return likely, around, kind, member, near, hidden, classes, inner, members


def learn(values: np.ndarray, speed: np.ndarray, line: np.ndarray, places: np.ndarray) -> None:
    """One step of gradient descent with a pace for each weight."""
    own, slope = parts(values), np.zeros_like(values)
    to = parts(slope)
    _, around, kind, member, near, hidden, classes, inner, members = predict(own, line, places)
    row = np.arange(len(places))
    classes[row, kind] -= 1
    members[row, member] -= 1
    to["class"][:], to["class_bias"][:] = hidden.T @ classes, classes.sum(axis=0)
    to["member"][:] = inner.T @ members
    of_kind = (kind == np.arange(CLASSES)[:, None]).astype(values.dtype)
    to["member_bias"][:] = of_kind @ members
    back = members @ own["member"].T
    to["in_class"][:] = of_kind @ back
    back = (back + classes @ own["class"].T) * (1 - hidden**2)
    to["hidden"][:], to["hidden_bias"][:] = near.T @ back, back.sum(axis=0)
    cells = around.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    to["words"][:] = np.bincount(cells.reshape(-1), (back @ own["hidden"].T).reshape(-1), to["words"].size).reshape(-1, WIDTH)
    slope /= len(places)
    speed += slope**2
    values -= RATE * slope / np.sqrt(speed)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    more: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate([*more, words[:0]]), return_counts=True)
        both, at = np.unique(np.concatenate([words, new]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in batches:
        for piece in pieces(batch):
            data, bounds = text_bytes(piece["text"])
            data = LOWER[data]
            more.append(word_hashes(data, *word_spans(data, bounds, NOT_SPACE)[:2]))
            if sum(map(len, more)) > HELD_WORDS:
                (words, counts), more = merged(), []
                if len(words) > HELD_WORDS:
                    yield rows()
                    words, counts = words[:0], counts[:0]
    words, counts = merged()
    yield rows()


def _spellings(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, numbers, _ = model.value
        counts = np.zeros(SPELLINGS, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                words = Words(piece["text"])
                codes, _ = words.spelled(looked_up(words.hashes, vocabulary, numbers) == 0)
                counts += np.bincount(codes, minlength=SPELLINGS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["code", "n"])

    return run


def _averaged(networks: DataFrame, *by: str) -> DataFrame:
    """The mean of each part of the networks, weighted by ``n``, over all rows with equal ``by``."""

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        n = rows["n"].sum()
        total = sum(np.frombuffer(v, np.float32) * (w / n) for v, w in zip(rows["value"], rows["n"], strict=True))
        first = rows.iloc[0]
        return pd.DataFrame({"part": [first["part"]], "shard": [first["shard"]], "n": [n], "value": [total.astype(np.float32).tobytes()]})

    return networks.groupBy(*by).applyInPandas(mean, "part int, shard int, n long, value binary")


class Model(NamedTuple):
    vocabulary: np.ndarray  # word hashes, ascending
    numbers: np.ndarray
    network: np.ndarray
    spelling: np.ndarray
    common: np.ndarray  # hashes of common words outside the vocabulary, ascending
    common_counts: np.ndarray
    unknown: int  # words outside the vocabulary, and distinct ones
    unknown_distinct: int


def train(documents: DataFrame) -> tuple[Model, DataFrame]:
    """The model, and (word, n) of the words that are neither in its vocabulary nor common."""
    spark = documents.sparkSession
    texts = documents.select("text")
    counts = stored(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS - 1).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    # One row for each count that occurs.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()
    n_unknown = int((sizes["n"] * sizes["words"]).sum() - top["n"].sum())
    frequency = np.zeros(WORDS)
    frequency[1 : len(top) + 1] = top["n"]
    frequency[0] = n_unknown
    order = np.argsort(words)
    vocabulary, numbers = words[order], order + 1
    model = spark.sparkContext.broadcast((vocabulary, numbers, start(frequency)))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, numbers, values = model.value
        values, speed, n = values.copy(), np.full(SIZE, 1e-6, np.float32), 0
        rng = np.random.default_rng(3)
        for batch in batches:
            for piece in pieces(batch):
                line, places = Words(piece["text"]).numbered(vocabulary, numbers)
                n += len(places)
                places = rng.permutation(places)
                for at in range(0, len(places), BATCH):
                    learn(values, speed, line, places[at : at + BATCH])
        if n:
            own = np.array_split(values, 16)
            shard = int(np.abs(values[0]) * 1e6) % 256
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(16), pa.int32()), pa.array([shard] * 16, pa.int32()), pa.array([n] * 16, pa.int64()), pa.array([x.tobytes() for x in own])],
                names=["part", "shard", "n", "value"],
            )

    networks = stored(texts.mapInArrow(fit, "part int, shard int, n long, value binary"), "networks")
    mean = _averaged(_averaged(networks, "part", "shard"), "part").orderBy("part").toPandas()
    values = np.frombuffer(b"".join(mean["value"]), np.float32) if len(mean) else model.value[2]

    spelling = np.zeros(SPELLINGS, np.int64)
    seen = texts.mapInArrow(_spellings(model), "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    spelling[seen["code"]] = seen["n"]

    least = int(sizes["n"][sizes["words"].cumsum() <= COMMON_WORDS].min()) if len(sizes) and sizes["words"][0] <= COMMON_WORDS else None
    common = counts.where(F.col("n") >= least if least else F.lit(False)).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    by_hash = np.argsort(hashes)
    rare = counts.where(F.col("n") < least) if least else counts
    return Model(
        vocabulary, numbers, values, spelling_costs(spelling), hashes[by_hash], common["n"].to_numpy(np.int64)[by_hash],
        n_unknown, int(sizes["words"].sum()) - len(top),
    ), rare


def document_scores(documents: DataFrame) -> DataFrame:
    """One row per document: words, their summed log-probability, and its mean per word.

    A text without words has the sum 0 and no mean. Repeated rows get equal scores.
    """
    trained, rare = train(documents)
    model = documents.sparkSession.sparkContext.broadcast(trained)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = parts(model.value.network)
        for batch in batches:
            for piece in pieces(batch):
                yield _scored(piece, model.value, own)

    schema = "doc_id long, n_words long, log_probability double, rare array<struct<word: long, spelling: double>>"
    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # Of a word's probability among the unknown ones, see _scored.
    chance = F.when(F.col("n") == 1, F.col("spelling")).otherwise(F.log(F.col("n") - 1 + F.exp("spelling")))
    rest = scored.select("row", F.inline("rare")).join(rare, "word").groupBy("row").agg(F.sum(chance).alias("rest"))
    rows = scored.join(rest, "row", "left").select("doc_id", "n_words", (F.col("log_probability") + F.coalesce("rest", F.lit(0.0))).alias("log_probability"))
    return rows.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))


def _scored(piece: pa.RecordBatch, model: Model, own: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Scores of the piece's texts, but for the counts of their ``rare`` words.

    An unknown word that occurs n times has the share (n - 1 + d * s) / u of all u unknown words,
    where d of them are distinct and s is the probability of its spelling. ``spelling`` is log(d * s).
    """
    words = Words(piece["text"])
    line, places = words.numbered(model.vocabulary, model.numbers)
    likely = np.concatenate([*(predict(own, line, places[at : at + BATCH])[0] for at in range(0, len(places), BATCH)), np.zeros(0)])
    unknown = np.flatnonzero(line[places] == 0)
    rare, spelling = unknown, np.zeros(0)
    if len(unknown):
        codes, first = words.spelled(unknown)
        spelling = np.add.reduceat(model.spelling[codes], first, dtype=np.float64) + np.log(model.unknown_distinct)
        n = looked_up(words.hashes[unknown], model.common, model.common_counts)
        others = np.log(np.maximum(n - 1, 1))
        likely[unknown] += np.where(n > 1, np.logaddexp(others, spelling), np.where(n == 1, spelling, 0)) - np.log(model.unknown)
        rare, spelling = unknown[n == 0], spelling[n == 0]
    total = np.concatenate(([0.0], np.cumsum(likely, dtype=np.float64)))[words.first]
    pairs = pa.StructArray.from_arrays([pa.array(words.hashes[rare].view(np.int64)), pa.array(spelling)], names=["word", "spelling"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.first), pa.int32()), pairs)
    return pa.RecordBatch.from_arrays(
        [piece["doc_id"], pa.array(np.diff(words.first)), pa.array(np.diff(total)), lists], names=["doc_id", "n_words", "log_probability", "rare"]
    )
