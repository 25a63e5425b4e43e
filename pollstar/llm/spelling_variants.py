"""Groups words with their spelling variants: words one inserted, deleted or replaced character apart.

Two words differ by a single edit if their common prefix and common suffix together cover
the longer word but for one character. Words are compared in dense tiles: the words of one
tile are rows of padded matrices of code points, and every row is held against every other
at once.

Only words that share all but one short slice (two characters; a sixteenth of words over 32) of the longer word
get into a tile together. One edit leaves all other slices as they are, so no pair is lost. Over an alphabet of
k letters a slice of two gives at most k * k + k words, whatever the number of words in all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored

#: Maximal runs of letters of the Latin-1 alphabet.
LETTERS = r"[A-Za-zÀ-ÿ]"
SLICE, MOST_SLICES = 2, 16
# Rows of a tile's side, and bytes that all tiles compared at once may take.
SIDE, TILE_BYTES = 64, 8 << 20
ROWS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(documents: DataFrame, least: int) -> DataFrame:
    """(doc_id, run): every maximal run of ``least`` letters or more in the whole texts, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}+"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def word_counts(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words of ``words`` (word) that are long and frequent enough."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _slices(longer: F.Column) -> F.Column:
    return F.least(F.ceil(longer / SLICE), F.lit(MOST_SLICES)).cast("int")


def _slice_start(longer: F.Column, k: F.Column) -> F.Column:
    return F.floor(longer * k / _slices(longer)).cast("int")


def _candidates(words: DataFrame) -> DataFrame:
    """(key, longer, start, word, n): each word once for every slice that an edit could lie in.

    A word is the longer one of a pair, or as long; or it is one shorter. ``longer`` is the length of
    the pair's longer word, ``start`` where the slice begins in it.
    """
    length = F.length("word")
    roles = words.select("word", "n", length.alias("length"), F.explode(F.array(length, length + 1)).alias("longer"))
    sliced = roles.select("*", F.explode(F.sequence(F.lit(0), _slices(F.col("longer")) - 1)).alias("k"))
    start, end = _slice_start(F.col("longer"), F.col("k")), _slice_start(F.col("longer"), F.col("k") + 1)
    placed = sliced.select("*", start.alias("start"), (F.col("longer") - end).alias("after"))
    before = F.substring("word", F.lit(1), F.col("start"))
    behind = F.substring("word", F.col("length") - F.col("after") + 1, F.col("after"))
    return placed.select(F.xxhash64("longer", "k", before, behind).alias("key"), "longer", "start", "word", "n")


def _matrices(words: list[str], longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of ``longer`` characters or one less: aligned left, and aligned right and reversed."""
    left = np.array(words, f"U{longer}").view(np.uint32).reshape(-1, longer)
    if left.max(initial=0) < 256:
        left = left.astype(np.uint8)
    right = left[:, ::-1].copy()
    short = np.fromiter(map(len, words), np.int64, len(words)) < longer
    right[short, :-1], right[short, -1] = right[short, 1:], 0
    return left, right


def _tiles(firsts: np.ndarray, sizes: np.ndarray, side: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of blocks of rows that cover all pairs within each group, by padded size of a block.

    Yields the size, then where the two blocks begin and end.
    """
    blocks = -(-sizes // side)
    one = blocks == 1
    begin_a, end_a = [firsts[one]], [(firsts + sizes)[one]]
    begin_b, end_b = [firsts[one]], [(firsts + sizes)[one]]
    for first, size, n in zip(firsts[~one], sizes[~one], blocks[~one], strict=True):
        i, j = np.triu_indices(n)
        for block, begin, end in (i, begin_a, end_a), (j, begin_b, end_b):
            begin.append(first + block * side)
            end.append(np.minimum(first + (block + 1) * side, first + size))
    begin_a, end_a, begin_b, end_b = map(np.concatenate, (begin_a, end_a, begin_b, end_b))
    width = np.maximum(end_a - begin_a, end_b - begin_b)
    padded = 1 << np.ceil(np.log2(np.maximum(width, 1))).astype(np.int64)
    for size in np.unique(padded):
        these = padded == size
        yield int(size), begin_a[these], end_a[these], begin_b[these], end_b[these]


def _near_pairs(words: list[str], longer: int, start: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of every two words of one group that are a single edit apart, within the group's slice."""
    left, right = _matrices(words, longer)
    whole = left[:, -1] != 0
    side = max(1, min(SIDE, int((TILE_BYTES / longer) ** 0.5)))
    found = [], []
    for size, begin_a, end_a, begin_b, end_b in _tiles(firsts, sizes, side):
        step = max(1, TILE_BYTES // (size * size * longer))
        for at in range(0, len(begin_a), step):
            part = slice(at, at + step)
            a, b = begin_a[part, None] + np.arange(size), begin_b[part, None] + np.arange(size)
            used = (a < end_a[part, None])[:, :, None] & (b < end_b[part, None])[:, None, :] & (a[:, :, None] < b[:, None, :])
            a, b = np.minimum(a, len(words) - 1), np.minimum(b, len(words) - 1)
            # Words are distinct, so every two rows differ somewhere.
            prefix = (left[a][:, :, None] == left[b][:, None]).argmin(axis=-1)
            suffix = (right[a][:, :, None] == right[b][:, None]).argmin(axis=-1)
            near = used & (whole[a][:, :, None] | whole[b][:, None]) & (prefix + suffix >= longer - 1)
            # An edit in a run of equal letters fits several slices; only the first one counts it.
            near &= longer - 1 - suffix >= start[a][:, :, None]
            tile, i, j = np.nonzero(near)
            found[0].append(a[tile, i])
            found[1].append(b[tile, j])
    return np.concatenate([*found[0], np.zeros(0, np.int64)]), np.concatenate([*found[1], np.zeros(0, np.int64)])


def _compare(ratio: int):
    """Near words of sorted candidates: for each word their number, and those frequent enough to be its form."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        keys, longer, start, n = (rows[c].to_numpy() for c in ("key", "longer", "start", "n"))
        words = rows["word"].to_pylist()
        edges = np.flatnonzero((np.diff(keys, prepend=keys[:1]) != 0) | (np.diff(longer, prepend=longer[:1]) != 0))
        firsts = np.concatenate([[0], edges])
        sizes = np.diff(firsts, append=len(keys))
        firsts, sizes = firsts[sizes > 1], sizes[sizes > 1]
        a, b = [], []
        for length in np.unique(longer[firsts]):
            these = longer[firsts] == length
            rows_of = np.concatenate([np.arange(f, f + s) for f, s in zip(firsts[these], sizes[these], strict=True)])
            begin = np.cumsum(sizes[these]) - sizes[these]
            i, j = _near_pairs([words[k] for k in rows_of], int(length), start[rows_of], begin, sizes[these])
            a += [rows_of[i], rows_of[j]]
            b += [rows_of[j], rows_of[i]]
        a, b = np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)])
        near = np.bincount(a, minlength=len(words))
        seen = np.flatnonzero(near)
        form = n[b] >= ratio * n[a]
        a, b = a[form], b[form]
        none = [None] * len(seen)
        return pa.RecordBatch.from_arrays(
            [pa.array([words[k] for k in (*seen, *a)], pa.string()), pa.array(np.concatenate([near[seen], np.zeros(len(a), np.int64)])),
             pa.array([*none, *n[b].tolist()], pa.int64()), pa.array([*none, *(words[k] for k in b)], pa.string())],
            names=["word", "n_near", "form_n", "form"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < ROWS:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_numpy()
            # The last group may go on.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield compared(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield compared(pa.Table.from_batches(held))

    return run


def near_words(words: DataFrame, ratio: int) -> DataFrame:
    """(word, n_near, form, form_n) of the words of ``words`` (word, n) that have a near word.

    ``form`` is the most frequent near word, the first in order of code points among equals, if
    it is at least ``ratio`` times as frequent as the word.
    """
    rows = _candidates(words).repartition("key").sortWithinPartitions("key")
    found = rows.mapInArrow(_compare(ratio), "word string, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms`` (word, form): the last word on the way from form to form.

    A form is several times as frequent as its word, so ways are short and have no circles. Each
    step doubles the way covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (word, n; each word once) with the form that it is probably a misspelling of.

    Columns: word, form, root (from the word on, the last form's form; the word itself if it has
    none), n, n_near (number of words a single edit away), form_n. An empty table gives no rows.
    Words must not hold the character NUL.
    """
    words = stored(words.select("word", "n"), "words")
    near = stored(near_words(words, ratio), "near-words")
    forms = near.where("form is not null")
    found = near.join(_roots(forms), "word", "left")
    return words.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
