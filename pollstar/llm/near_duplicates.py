"""Near-duplicate documents: MinHash candidates, verified, in connected components.

A document is the set of its five-word shingles. Documents are linked when the sets'
similarity (intersection over union) reaches a bound, and every chain of links is one
component.

1. Each text yields universal hash minima, banded into bucket keys. Texts with equal sets
   are one from here on.
2. All documents of a bucket are tied to its smallest one, and components of these ties
   are the candidate groups: linked documents share a group, but for a chance of about
   one in a million per link.
3. Within groups, signatures are compared; documents without a promising partner leave.
   The rest form smaller groups, in which whole sets are compared.

Comparisons never emit the pairs of a group. Groups are cut into blocks, a task compares
two blocks in memory and reports only enough links to connect what is connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.components import components
from pollstar.llm.storage import free_name, stored
from pollstar.llm.texts import LOWER, NOT_SPACE, mixed, pieces, run_hashes, text_bytes, word_hashes, word_spans

SHINGLE_WORDS = 5
PERCENT = 85
HASHES = 400  # at most, for all bands together
MISSED = 3.1e-6  # probability that no band finds a link at the bound
BLOCK = 512

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def bands_and_rows(percent: int) -> tuple[int, int]:
    """How many bands of how many minima find links of this similarity; of all choices, the one with the longest bands."""
    shapes = [(int(np.ceil(np.log(MISSED) / np.log1p(-min(percent / 100, 0.99) ** rows))), rows) for rows in range(1, 17)]
    return max((x for x in shapes if x[0] * x[1] <= HASHES), key=lambda x: x[1])


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; texts with fewer words have one, empty ones none."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, NOT_SPACE)
    hashes = word_hashes(data, starts, ends)
    runs = run_hashes(hashes, words)
    out = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= words:
            own = np.sort(runs[begin : end - words + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(run_hashes(hashes[begin:end], end - begin) if end > begin else hashes[:0])
    return out


def signatures(sets: list[np.ndarray], n: int) -> np.ndarray:
    """Minima of ``n`` universal hash functions over each set, none of which is empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *(len(x) for x in sets[:-1])])
    out = np.empty((len(sets), n), np.uint32)
    values = np.empty_like(flat)
    for k, (factor, shift) in enumerate(zip(_FACTORS[:n], _SHIFTS[:n], strict=True)):
        np.multiply(flat, factor, out=values)
        values += shift
        out[:, k] = np.minimum.reduceat(values, first)
    return out


def _sign(n_bands: int, n_rows: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            sets = shingle_sets(piece["text"])
            full = [k for k, x in enumerate(sets) if len(x)]
            digest = np.zeros((len(sets), 2), np.uint64)
            bands: list = [None] * len(sets)
            bits: list = [None] * len(sets)
            if full:
                chosen = [sets[k] for k in full]
                minima = signatures(chosen, n_bands * n_rows)
                keys = minima.astype(np.uint64).reshape(len(full), n_bands, n_rows)
                hashed = np.zeros((len(full), n_bands), np.uint64)
                for row in range(n_rows):
                    hashed = mixed(hashed ^ keys[:, :, row])
                hashed = mixed(hashed + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                low = (minima & np.uint32(0xFF)).astype(np.uint8)
                for at, k in enumerate(full):
                    digest[k] = sets[k].sum(), mixed(sets[k]).sum()
                    bands[k], bits[k] = hashed[at], low[at].tobytes()
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(digest[:, 0].view(np.int64)),
                 pa.array(digest[:, 1].view(np.int64)), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )


def _forest(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the pairs (left[i], right[j]) with close[i, j] to connect all that they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for i in np.flatnonzero(close.any(axis=1)):
        for j in np.flatnonzero(close[i]):
            a, b = root(int(left[i])), root(int(right[j]))
            if a != b:
                parent[b] = a
                links.append((int(left[i]), int(right[j])))
    return links


def _alike(percent: int, left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Pairs whose signatures agree as often as linked documents' do, less six standard deviations."""
    n = int(np.prod(bands_and_rows(percent)))
    share = percent / 100
    least = n * (share - 6 * (share * (1 - share) / n) ** 0.5)
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, n) for x in (left, right))
    return np.stack([(row == b).sum(axis=1) >= least for row in a])


def _linked(percent: int, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Pairs whose whole sets reach the similarity, from a product of membership matrices."""
    sizes = [np.array([len(x) for x in sets]) for sets in (left, right)]
    everywhere = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), np.int64)
    places = [[np.searchsorted(everywhere, x[np.isin(x, everywhere)]) for x in sets] for sets in (left, right)]
    for at in range(0, len(everywhere), 4096):
        a, b = (np.zeros((len(p), 4096), np.float32) for p in places)
        for matrix, own in ((a, places[0]), (b, places[1])):
            for k, x in enumerate(own):
                matrix[k, x[np.searchsorted(x, at) : np.searchsorted(x, at + 4096)] - at] = 1
        common += (a @ b.T).astype(np.int64)
    return 100 * common >= percent * (sizes[0][:, None] + sizes[1][None, :] - common)


def _compared(members: DataFrame, compare: Callable) -> DataFrame:
    """Links (a, b) within each group of ``members`` (group, id, value) by ``compare`` of two lists of values.

    A group is dealt at random into blocks; each pair of its blocks is one piece of work.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    dealt = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    work = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "value"
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = int(rows["i"].iat[0]), int(rows["j"].iat[0])
        left, right = (rows[rows["block"] == k] for k in (i, j))
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        close = compare(left["value"].tolist(), right["value"].tolist())
        return pd.DataFrame(_forest(close, left["id"].to_numpy(), right["id"].to_numpy()), columns=["a", "b"], dtype="int64")

    return work.groupBy("group", "i", "j").applyInPandas(run, "a long, b long")


def _compare_sets(percent: int, left: list[bytes], right: list[bytes]) -> np.ndarray:
    return _linked(percent, *([np.frombuffer(x, np.uint64) for x in values] for values in (left, right)))


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            sets = pa.array([x.tobytes() for x in shingle_sets(piece["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([piece["group"], piece["id"], sets], names=["group", "id", "value"])


def near_duplicate_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked from a similarity of ``percent`` on.
    The component is the smallest doc_id that links reach. A null or empty text has no
    shingles and is linked with nothing. Rows that share a doc_id are one document in
    every component that any of them is in. A row without doc_id has no component.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(documents.mapInArrow(partial(_sign, *bands_and_rows(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    keys = ["set_a", "set_b", "n_shingles"]
    equal = full.groupBy(*keys).agg(F.min("doc_id").alias("id"))
    same = stored(full.join(equal, keys).select("doc_id", "id").distinct(), "equal-sets")

    one_each = signed.join(equal.select(F.col("id").alias("doc_id"), *keys), ["doc_id", *keys])
    one_each = stored(one_each.select(F.col("doc_id").alias("id"), "bands", "signature"), "distinct-sets")
    buckets = one_each.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    ties = buckets.join(shared, "bucket").select(F.col("least").alias("a"), F.col("id").alias("b"))
    groups = components(ties)

    signs = groups.join(one_each, F.col("node") == F.col("id")).select(F.col("component").alias("group"), "id", F.col("signature").alias("value"))
    groups = components(_compared(signs, partial(_alike, percent))).select(F.col("component").alias("group"), F.col("node").alias("id"))
    texts = documents.join(groups, F.col("doc_id") == F.col("id")).select("group", "id", "text")
    sets = stored(texts.mapInArrow(_sets, "group long, id long, value binary"), "sets")
    links = _compared(sets, partial(_compare_sets, percent))

    found = components(links.union(same.where("doc_id <> id")))
    return signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components with the verdict ``kept``: a document stays if it gives its component the id."""
    return near_duplicate_components(documents, percent).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each component, with all its columns; repeated rows of it stay."""
    removed = document_components(documents, percent).where(~F.col("kept")).select(F.col("doc_id").alias(free_name(documents, "removed_id"))).distinct()
    removed = stored(removed, "removed")
    return documents.join(removed, documents["doc_id"] == removed[removed.columns[0]], "left_anti")
