"""Benchmark decontamination with suffix arrays over the training text.

Every task builds suffix arrays over shards of its documents: all suffixes that begin
with a word of the benchmark, sorted by their first words. Every suffix of every
benchmark item is then located by binary search, one word deeper at a time, which gives
all places where whole windows occur. Windows that follow each other in an item and in a text
join into the item's longest verbatim match there. Suffixes whose first three words stand
nowhere in a shard are not searched in it, so a large benchmark costs little more than a small one.

The benchmark is read in blocks of bounded size. Each block is sent to the tasks and
matched against all documents; the marks of earlier blocks travel with the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.texts import ALPHANUMERIC, LOWER, pieces, text_bytes, word_hashes, word_spans

WINDOW = 13
BLOCK_BYTES = 8 << 20
HEAD = 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Windows:
    """The windows of a block of benchmark items, as rows of word numbers.

    ``words`` holds the hashes of the block's words in ascending order; word ``i`` has the
    number ``i + 1``, and 0 stands for every other word. ``at`` holds the window at each place of
    each item, one item after the other, and ``first`` where each item's begin.
    """

    words: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str | None]]
    ids: list[str | None]
    at: np.ndarray
    first: np.ndarray

    def __post_init__(self):
        self.heads, self.head_of = np.unique(_heads(self.rows.T), return_inverse=True)

    def possible(self, numbers: np.ndarray) -> np.ndarray:
        """The windows whose first words stand somewhere in ``numbers``, and all of fewer words than that."""
        if not len(self.heads):
            return np.zeros(0, np.int64)
        own = _heads([numbers[k : len(numbers) - HEAD + 1 + k] for k in range(HEAD)]) if len(numbers) >= HEAD else np.zeros(0, np.uint64)
        own = own[numbers[: len(own)] > 0]
        place = np.minimum(np.searchsorted(self.heads, own), len(self.heads) - 1)
        seen = np.zeros(len(self.heads), bool)
        seen[place[self.heads[place] == own]] = True
        return np.flatnonzero(seen[self.head_of] | (self.lengths < HEAD))


def _heads(columns) -> np.ndarray:
    """One number for the first words of each row; different words rarely share one."""
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns[:HEAD]:
        out = (out + column.astype(np.uint64)) * MULTIPLIER
        out ^= out >> np.uint64(32)
    return out


def item_windows(item_ids: list[str | None], texts: list[str | None], window: int = WINDOW) -> Windows:
    """All distinct windows of ``window`` words; an item with fewer words, but not none, is one window."""
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
    hashes = word_hashes(data, starts, ends)
    words = np.unique(hashes)
    numbers = np.searchsorted(words, hashes) + 1
    known: dict[tuple[int, ...], int] = {}
    items: list[set] = []
    places: list[int] = []
    begins = [0]
    for item, begin, end in zip(item_ids, first[:-1], first[1:], strict=True):
        own = numbers[begin:end].tolist()
        for at in range(max(len(own) - window, 0) + 1 if own else 0):
            k = known.setdefault(tuple(own[at : at + window]), len(items))
            if k == len(items):
                items.append(set())
            items[k].add(item)
            places.append(k)
        begins.append(len(places))
    rows = np.zeros((len(items), window), np.int64)
    lengths = np.zeros(len(items), np.int64)
    for k, key in enumerate(known):
        rows[k, : len(key)] = key
        lengths[k] = len(key)
    return Windows(words, rows, lengths, [sorted(x, key=str) for x in items], item_ids, np.array(places, np.int64), np.array(begins))


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Positions with a number above 0, sorted by the ``depth`` numbers from there on.

    Ranks of twice as many numbers follow from pairs of ranks. Past the end, and after a
    number 0, nothing distinguishes suffixes.
    """
    at = np.flatnonzero(numbers)
    rank = np.append(numbers, 0)
    last = len(numbers)
    reach = 1
    order = np.argsort(rank[at], kind="stable")
    while reach < depth and len(at):
        pair = rank[at] * (int(rank.max()) + 1) + rank[np.minimum(at + reach, last)]
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank = np.zeros_like(rank)
        rank[at[order]] = np.cumsum(np.append(True, pair[1:] != pair[:-1]))
        reach *= 2
    return at[order]


def _bound(numbers: np.ndarray, array: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int, wanted: np.ndarray) -> np.ndarray:
    """First place in ``array[low:high]`` whose suffix has ``wanted`` or more at ``offset``; for all searches at once."""
    low, high = low.copy(), high.copy()
    while len(busy := np.flatnonzero(low < high)):
        middle = (low[busy] + high[busy]) // 2
        less = numbers[np.minimum(array[middle] + offset, len(numbers) - 1)] < wanted[busy]
        low[busy[less]] = middle[less] + 1
        high[busy[~less]] = middle[~less]
    return low


def search(numbers: np.ndarray, array: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Range of ``array`` whose suffixes begin with each row, and the longest prefix of the row that occurs."""
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(array))
    matched = np.zeros(len(rows), np.int64)
    for offset in range(rows.shape[1]):
        deeper = np.flatnonzero((offset < lengths) & (low < high))
        if not len(deeper):
            break
        wanted = rows[deeper, offset]
        begin = _bound(numbers, array, low[deeper], high[deeper], offset, wanted)
        end = _bound(numbers, array, begin, high[deeper], offset, wanted + 1)
        matched[deeper[begin < end]] = offset + 1
        low[deeper], high[deeper] = begin, end
    return low, high, matched


class Matches:
    """Where the windows occur in some texts.

    ``counts`` holds the words of each text, ``first`` where each text's begin in a line of all
    words, and ``places`` the occurrences of each window that has any, in another line
    with a gap after each text; there, texts begin at ``begins``.
    """

    def __init__(self, texts: pa.Array, windows: Windows):
        data, bounds = text_bytes(texts)
        data = LOWER[data]
        starts, ends, self.first = word_spans(data, bounds, ALPHANUMERIC)
        hashes = word_hashes(data, starts, ends)
        self.counts = np.diff(self.first)
        # A number 0 after each text, so that no match crosses from one to the next.
        numbers = np.zeros(len(hashes) + len(texts) + 1, np.int64)
        self.place = np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), self.counts)
        self.begins = self.first[:-1] + np.arange(len(texts))
        if len(windows.words):
            found = np.minimum(np.searchsorted(windows.words, hashes), len(windows.words) - 1)
            numbers[self.place] = np.where(windows.words[found] == hashes, found + 1, 0)
        self.windows, self.size = windows, len(numbers)
        self.places: dict[int, np.ndarray] = {}
        searched = windows.possible(numbers)
        if len(searched):
            array = suffix_array(numbers, windows.rows.shape[1])
            low, high, matched = search(numbers, array, windows.rows[searched], windows.lengths[searched])
            whole = np.flatnonzero((matched == windows.lengths[searched]) & (low < high))
            self.places = {int(searched[k]): np.sort(array[low[k] : high[k]]) for k in whole}

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, side="right") - 1

    def hit(self) -> np.ndarray:
        """For every word of the texts, whether it lies in an occurrence of a window."""
        cover = np.zeros(self.size + 1, np.int64)
        for k, at in self.places.items():
            cover[at] += 1
            cover[at + self.windows.lengths[k]] -= 1
        return (np.cumsum(cover) > 0)[self.place]

    def items(self) -> list[set]:
        """The ids of the items that have windows in each text."""
        out: list[set] = [set() for _ in self.counts]
        for k, at in self.places.items():
            for text in np.unique(self.text_of(at)):
                out[text].update(self.windows.items[k])
        return out

    def longest(self) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word in the item, first word in the text, words) of the longest match of each pair."""
        windows = self.windows
        occurs = np.zeros(len(windows.rows), bool)
        occurs[list(self.places)] = True
        touched = np.unique(np.searchsorted(windows.first, np.flatnonzero(occurs[windows.at]), side="right") - 1)
        for item in touched:
            best: dict[int, tuple[int, int, int]] = {}
            next_at, next_length = np.zeros(0, np.int64), np.zeros(0, np.int64)
            # From the item's end on: a match is a word longer than the one that starts a word later.
            for k in range(windows.first[item + 1] - 1, windows.first[item] - 1, -1):
                at = self.places.get(int(windows.at[k]), next_at[:0])
                length = np.full(len(at), windows.lengths[windows.at[k]])
                if len(at) and len(next_at):
                    later = np.minimum(np.searchsorted(next_at, at + 1), len(next_at) - 1)
                    length = np.where(next_at[later] == at + 1, next_length[later] + 1, length)
                next_at, next_length = at, length
                text = self.text_of(at)
                order = np.lexsort((at, -length, text))
                for x in order[np.flatnonzero(np.diff(text[order], prepend=-1))]:
                    if length[x] >= best.get(int(text[x]), (0,))[0]:
                        best[int(text[x])] = int(length[x]), int(k - windows.first[item]), int(at[x] - self.begins[text[x]])
            for text, (length, in_item, in_text) in best.items():
                yield text, int(item), in_item, in_text, length


def _runs(hit: np.ndarray) -> np.ndarray:
    """Begin and end of each run of true values, in turn."""
    edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    return np.flatnonzero(edge)


def with_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, prefix: str = "") -> DataFrame:
    """``documents`` with its matches against ``benchmark`` (item_id, text) in new columns.

    ``n_words``: words of the text; ``hit_spans``: first and end word of each run of words
    that lie in an occurrence of a window, in turn; ``items``: ids, as strings, of the items
    with occurring windows, sorted. New names begin with ``prefix``; columns of ``documents``
    with these names are replaced.

    A null or empty text has no words and no matches. An item without words matches
    nothing; the matches of an item without id count, but no id is listed. Repeated rows
    of either table are judged alike; an empty benchmark matches nothing.
    """
    names = [prefix + x for x in ("n_words", "hit_spans", "items")]
    taken = {x.lower() for x in names}
    documents = documents.select([documents[c] for c in documents.columns if c.lower() not in taken])
    documents = documents.withColumns({
        names[0]: F.lit(0).cast("long"), names[1]: F.array().cast("array<long>"), names[2]: F.array().cast("array<string>")
    })
    for ids, texts in _blocks(benchmark, BLOCK_BYTES):
        windows = documents.sparkSession.sparkContext.broadcast(item_windows(ids, texts, window))
        documents = documents.mapInArrow(_marker(windows, names), documents.schema)
    return documents


def longest_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The longest verbatim match of every document and benchmark item that share a window.

    One row per row of ``documents`` (doc_id, text) and of ``benchmark`` (item_id, text): the match begins
    at word ``item_begin`` of the item and ``begin`` of the document, counted from 0, and has
    ``n_words`` words. Of equally long ones, the first in the item counts, then the first in the document.
    Texts without words match nothing; a missing id stays null.
    """
    schema = "doc_id long, item_id string, item_begin long, begin long, n_words long"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = documents.sparkSession.createDataFrame([], schema)
    for ids, items in _blocks(benchmark, BLOCK_BYTES):
        found = found.union(texts.mapInArrow(_locator(documents.sparkSession.sparkContext.broadcast(item_windows(ids, items, window))), schema))
    return found


def _locator(windows):
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows = np.array(list(Matches(piece["text"], windows.value).longest()), np.int64).reshape(-1, 5)
                ids = pa.array([windows.value.ids[k] for k in rows[:, 1]], pa.string())
                columns = [piece["doc_id"].take(pa.array(rows[:, 0])), ids, *(pa.array(rows[:, k]) for k in (2, 3, 4))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "item_begin", "begin", "n_words"])

    return locate


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """The benchmark's ids and texts, in blocks of about ``limit`` characters; one empty block at least."""
    ids: list = []
    texts: list = []
    size = blocks = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= limit:
            yield ids, texts
            ids, texts, size, blocks = [], [], 0, blocks + 1
    if ids or not blocks:
        yield ids, texts


def _marker(windows, names: list[str]):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                matches = Matches(piece["text"], windows.value)
                counts, first, hit, items = matches.counts, matches.first, matches.hit(), matches.items()
                before = zip(piece[names[1]].to_pylist(), piece[names[2]].to_pylist(), strict=True)
                spans, listed = [], []
                for k, (old, known) in enumerate(before):
                    own = hit[first[k] : first[k + 1]].copy() if old else hit[first[k] : first[k + 1]]
                    for begin, end in zip(old[::2], old[1::2], strict=True):
                        own[begin:end] = True
                    spans.append(_runs(own) if own.any() else [])
                    listed.append(sorted({*known, *(x for x in items[k] if x is not None)}))
                new = {names[0]: pa.array(counts, pa.int64()), names[1]: pa.array(spans, pa.list_(pa.int64())), names[2]: pa.array(listed, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([new.get(x, piece[x]) for x in piece.schema.names], names=piece.schema.names)

    return mark


def contamination(matches: DataFrame, prefix: str = "") -> tuple:
    """Columns (n_hit, contaminated) of the result of :func:`with_matches`.

    A document is contaminated if a twentieth or more of its words lie in matches.
    """
    spans = F.col(f"{prefix}hit_spans")
    n_hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return n_hit, (n_hit > 0) & (20 * n_hit >= F.col(f"{prefix}n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    prefix = "match_"
    while any(c.lower().startswith(prefix) for c in documents.columns):
        prefix += "_"
    marked = with_matches(documents, benchmark, prefix=prefix)
    return marked.where(~contamination(marked, prefix)[1]).select([marked[c] for c in documents.columns])


def document_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words in matches, matching items and the verdict.

    ``items_sha256`` is the digest of the matching item ids, sorted as strings and joined by commas.
    """
    marked = with_matches(documents.select("doc_id", "text"), benchmark)
    n_hit, contaminated = contamination(marked)
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated.alias("contaminated"),
    )
