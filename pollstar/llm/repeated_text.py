"""Verbatim passages that occur more than once in a corpus, found with suffix arrays.

Two equal passages must meet in one suffix array, and no array can hold the corpus. So
texts are cut by content: of all short strings in a window as long as a passage, the one
with the smallest hash is the window's anchor. Equal windows have equal anchors. Windows
that follow each other and share an anchor form a segment, and each shard's suffix array
holds all segments of its anchors. Every window lies in exactly one segment.

Equal segments are counted first and enter an array once; segments whose anchor occurs in
no other segment never enter one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollstar.llm.storage import stored
from pollstar.llm.suffix_arrays import common_prefixes, suffix_array
from pollstar.llm.texts import mixed, pieces, text_bytes

LENGTH = 200
ANCHOR = 24
SLICE = 4 << 20
SHARD = 2 << 20

_FACTOR = 0x9E3779B97F4A7C15 - 2
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def segments(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First and last window of each segment of ``data``, its anchor's hash and its own."""
    n = len(data)
    powers, back = (np.cumprod(np.full(n, x, np.uint64)) for x in (_FACTOR, _INVERSE))
    total = np.concatenate(([np.uint64(0)], np.cumsum(_CODES[data] * powers)))
    # Sums grow by a factor with each place; without it, they compare.
    hashes = mixed((total[anchor:] - total[:-anchor]) * back[: n - anchor + 1])
    # The smallest hash of each window, the leftmost of equal ones: hash above, place below.
    places = np.uint64((1 << 24) - 1)
    least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, length - anchor + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & places).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    last = np.append(first[1:], len(at)) - 1
    ends = last + length
    own = mixed((total[ends] - total[first]) * back[first] + (ends - first).astype(np.uint64))
    return first, last, hashes[at[first]], own


def _cut(length: int, anchor: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, bounds = text_bytes(piece["text"])
                parts = []
                for k in np.flatnonzero(np.diff(bounds) >= length):
                    for at in range(bounds[k], bounds[k + 1] - length + 1, SLICE):
                        first, last, key, own = segments(data[at : min(at + SLICE + length - 1, bounds[k + 1])], length, anchor)
                        at -= bounds[k]
                        parts.append((np.full(len(first), piece["id"][k].as_py()), first + at, last + at + length, key.view(np.int64), own.view(np.int64)))
                if parts:
                    columns = [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "begin", "end", "anchor", "content"])

    return run


def _excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments."""
    for batch in batches:
        for piece in pieces(batch):
            data, bounds = text_bytes(piece["text"])
            rows = [(i, s["begin"], s["anchor"], data[at + s["begin"] : at + s["end"]].tobytes())
                    for i, at, own in zip(piece["id"].to_pylist(), bounds, piece["segments"].to_pylist(), strict=False) for s in own]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "begin", "anchor", "content"])


def repeated_windows(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each of ``contents``, the places from which ``length`` bytes also occur at another place of any."""
    marked = b"\0".join(contents) + b"\0"
    is_mark = np.zeros(len(marked), bool)
    ends = np.cumsum([len(x) + 1 for x in contents])
    is_mark[ends - 1] = True
    text = np.frombuffer(marked, np.uint8).astype(np.uint16) + np.uint16(2)
    text[is_mark] = 1
    text = np.append(text, np.uint16(0))
    order = suffix_array(text)
    alike = common_prefixes(text, order, 1) >= length
    repeated = alike.copy()
    repeated[order[:-1][alike[order[1:]]]] = True
    found = np.flatnonzero(repeated)
    cuts = np.searchsorted(found, ends - 1)
    return [found[a:b] - (e - 1 - len(x)) for a, b, e, x in zip(np.append(0, cuts[:-1]), cuts, ends, contents, strict=True)]


def _search(length: int):
    """Reads rows in the order of their anchors; a suffix array takes whole anchors, up to about a shard's size."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        ids, begins, ends = [], [], []
        for (row, begin, _, _), places in zip(rows, repeated_windows([x[3] for x in rows], length), strict=True):
            if len(places):
                new = np.flatnonzero(np.append(True, np.diff(places) > 1))
                ids += [row] * len(new)
                begins += (begin + places[new]).tolist()
                ends += (begin + places[np.append(new[1:], len(places)) - 1] + length).tolist()
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, begins, ends)], names=["id", "begin", "end"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("id", "begin", "anchor", "content")), strict=True):
                if size >= SHARD and row[2] != rows[-1][2]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield spans(rows)

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, begin, end) of stretches of UTF-8 bytes covered by passages of ``length`` that start elsewhere too.

    ``texts`` (id, text) may hold rows with equal ids only if their texts are equal too.
    Stretches of one text can overlap.
    """
    anchor = min(ANCHOR, length)
    cut = texts.mapInArrow(_cut(length, anchor), "id long, begin long, end long, anchor long, content long")
    by_anchor, by_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    counted = stored(
        cut.withColumn("alike", F.count("*").over(by_content)).withColumn("number", F.row_number().over(by_content.orderBy("id", "begin")))
        .withColumn("all", F.count("*").over(by_anchor)).where(F.col("all") > 1), "segments",
    )
    single = counted.where("number = 1 and all > alike")
    listed = single.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("begin", "end", "anchor")).alias("segments"))
    excerpts = texts.join(listed, F.col("id") == F.col("of")).select("id", "text", "segments")
    shards = excerpts.mapInArrow(_excerpts, "id long, begin long, anchor long, content binary").repartition("anchor").sortWithinPartitions("anchor")
    return counted.where("alike > 1").select("id", "begin", "end").union(shards.mapInArrow(_search(length), "id long, begin long, end long"))


def _rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and how much went."""
    for batch in batches:
        for piece in pieces(batch):
            data, bounds = text_bytes(piece["text"])
            sizes, runs, rest = [], [], []
            for at, to, spans in zip(bounds, bounds[1:], piece["spans"].to_pylist(), strict=False):
                gone = np.zeros(to - at + 2, np.int8)
                edge = np.zeros(to - at + 1, np.int64)
                for s in spans or ():
                    edge[s["begin"]] += 1
                    edge[s["end"]] -= 1
                gone[1:-1] = np.cumsum(edge)[:-1] > 0
                runs.append(int((np.diff(gone) == 1).sum()))
                rest.append(data[at:to][gone[1:-1] == 0].tobytes())
                sizes.append(int(to - at))
            columns = [piece["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, pa.int64()), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_spans", "rest"])


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_spans, rest): each text's size, the removed runs, and the bytes that remain.

    Bytes go if a passage of ``length`` bytes that covers them also starts at any other place of
    the corpus, its own text included. All copies go, repeated rows too. A null or empty
    text has no bytes. ``rest`` may cut through a character.
    """
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("id"))
    spans = repeated_spans(named.select("id", "text"), length)
    listed = spans.groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    joined = named.join(stored(listed, "spans"), F.col("id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_rest, "doc_id long, n_bytes long, n_spans long, rest binary")


def document_repeats(documents: DataFrame) -> DataFrame:
    """Counts of what :func:`without_repeats` removes from each document, and a digest of what it leaves."""
    return without_repeats(documents).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("rest")).alias("n_removed"), "n_spans", F.sha2("rest", 256).alias("kept_sha256")
    )
