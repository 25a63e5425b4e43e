"""Secret scan: a random forest tells real secrets from strings that only look like them.

Every long string with a digit is a candidate, and so is whatever a password, key or token is
set to, short or without digits as it may be. The forest judges its length, how often
letters, digits and marks alternate, how much of it is made of dictionary words, the path it was
found under and the words next to it, and learns from findings that people have labelled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored
from pollstar.llm.texts import pieces

CANDIDATE = re.compile(r"[A-Za-z0-9_/+=\-]{16,}")
KEYED = re.compile(
    r"""(?:pass|pwd|secret|token|key|credential|auth)\w{0,24}["']?\s{0,8}(?::=|=>|[:=])\s{0,8}["']?([^\s"'<>,;(){}\[\]]{6,})""", re.I
)
WORD = re.compile(r"[^\W\d_]+")
DICTIONARY_WORDS = 20_000
LABELLED_ROWS = 20_000
WORD_BUCKETS, PATH_BUCKETS = 32, 8
NEAR = 48  # characters on either side in which the neighbouring words are looked for


def dictionary(documents: DataFrame) -> list[str]:
    """The corpus's most frequent words of four ASCII letters or more, in lower case."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def _one_of(word: str, buckets: int) -> list[float]:
    out = [0.0] * buckets
    if word:
        out[zlib.crc32(word.lower().encode()) % buckets] = 1.0
    return out


def described(text: str, path: str, begin: int, end: int, known: frozenset[str]) -> list[float]:
    """The measures of the candidate at ``text[begin:end]``."""
    value = text[begin:end]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "m" for c in value]
    covered = sum(len(w) for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", value) if w.lower() in known)
    before, after = WORD.findall(text[max(0, begin - NEAR) : begin]), WORD.search(text[end : end + NEAR])
    return [
        float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value), len(set(value)) / len(value),
        kinds.count("d") / len(value), covered / len(value), float(text[max(0, begin - 1) : begin] in ('"', "'")), float(text[max(0, begin - 4) : begin].count("=")),
        *_one_of(before[-1] if before else "", WORD_BUCKETS), *_one_of(after[0] if after else "", WORD_BUCKETS), *_one_of(path, PATH_BUCKETS),
    ]


def spans(text: str) -> list[tuple[int, int]]:
    """Begin and end of each candidate in turn. Of those that overlap, the value of a key counts."""
    keyed = [m.span(1) for m in KEYED.finditer(text)]
    found, k = list(keyed), 0
    for m in CANDIDATE.finditer(text):
        while k < len(keyed) and keyed[k][1] <= m.start():
            k += 1
        if (k == len(keyed) or keyed[k][0] >= m.end()) and any(map(str.isdigit, m[0])):
            found.append(m.span())
    return sorted(found)


def candidates(texts: DataFrame, known: list[str]) -> DataFrame:
    """(key, begin, value, measures) of every candidate in ``texts`` (key, path, text)."""
    words = texts.sparkSession.sparkContext.broadcast(frozenset(known))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows = [
                    (key, begin, text[begin:end], described(text, path or "", begin, end, words.value))
                    for key, path, text in zip(*(piece[c].to_pylist() for c in ("key", "path", "text")), strict=True)
                    for begin, end in spans(text or "")
                ]
                types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "begin", "value", "measures"])

    return texts.select("key", "path", "text").mapInArrow(find, "key long, begin long, value string, measures array<double>")


def scanned(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per candidate in ``documents`` (doc_id, path, text), with its probability to be a secret.

    ``findings`` (path, text, real) are labelled excerpts; all candidates in one have its label. At
    most :data:`LABELLED_ROWS` are used, picked by a hash. ``begin`` counts characters. The
    secret itself is only shown as a digest. A null or empty text has no candidates, repeated rows have
    theirs each. If the findings lack either label, nothing is told apart: every probability is 1.
    """
    known = dictionary(documents)
    labelled = findings.where("real is not null").select(F.col("real").cast("long").alias("key"), "path", "text")
    some = labelled.orderBy(F.xxhash64("text", "path", "key"), "text", "path", "key").limit(LABELLED_ROWS)
    examples = stored(candidates(some, known).select(F.col("key").cast("double").alias("label"), array_to_vector("measures").alias("features")), "findings")
    found = candidates(documents.select(F.col("doc_id").cast("long").alias("key"), "path", "text"), known)
    found = found.withColumn("features", array_to_vector("measures"))
    if examples.select("label").distinct().count() == 2:
        forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1, featureSubsetStrategy="onethird").fit(examples)
        found = forest.transform(found).withColumn("p_secret", vector_to_array("probability")[1])
    else:
        found = found.withColumn("p_secret", F.lit(1.0))
    return found.select(
        F.col("key").alias("doc_id"), "begin", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "p_secret",
        (F.col("p_secret") >= 0.5).alias("is_secret"),
    )
