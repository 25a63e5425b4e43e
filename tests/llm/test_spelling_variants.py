"""Spelling variants against a comparison of all words. The words are made up for these tests."""

import random

import pytest

from pollstar.llm import spelling_variants
from pollstar.llm.spelling_variants import letter_runs, word_counts


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain(counts: dict[str, int], ratio: int):
    forms, rows = {}, []
    for w, n in counts.items():
        near = [x for x in counts if _near(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        rows.append((w, len(near)))
    result = []
    for w, n_near in rows:
        root = w
        while forms[root]:
            root = forms[root]
        result.append((w, forms[w], root, counts[w], n_near, counts[forms[w]] if forms[w] else None))
    return sorted(result)


def _words(seed: int, letters: str, lengths: range) -> dict[str, int]:
    r = random.Random(seed)
    words = {"".join(r.choices(letters, k=r.choice(lengths))) for _ in range(250)}
    for w in sorted(words):
        k = r.randrange(len(w))
        words |= {w[:k] + w[k + 1 :], w[:k] + r.choice(letters) + w[k:], w[:k] + r.choice(letters) + w[k + 1 :]}
    return {w: r.choice([2, 2, 3, 20, 30, 200, 2000, 20000]) for w in words if w}


@pytest.mark.parametrize(
    ("letters", "lengths"), [("ab", range(7, 11)), ("aäß÷z", range(7, 14)), ("abc", range(30, 36)), ("x你🙂", range(7, 9)), ("ab", range(1, 7))]
)
def test_variants_equal_a_comparison_of_all_words(spark, letters, lengths):
    counts = _words(5, letters, lengths)
    found = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert sorted(map(tuple, found.collect())) == _plain(counts, 10)


def test_groups_larger_than_a_tile_and_than_a_batch(spark, monkeypatch):
    counts = {f"{x}{y}stück{z}": 2 + 40 * (x == "a") for x in "abcdefgh" for y in "abcdefgh" for z in ("", "e", "s")}
    expected = _plain(counts, 10)
    # Only in this process: the workers keep their sizes, so the tiles are called directly.
    monkeypatch.setattr(spelling_variants, "SIDE", 3)
    import numpy as np

    words = sorted(w for w in counts if len(w) == 7)
    start = np.zeros(len(words), np.int64)
    a, b = spelling_variants._near_pairs(words, 7, start, np.array([0]), np.array([len(words)]))
    assert {(words[i], words[j]) for i, j in zip(a, b)} == {(x, y) for x in words for y in words if x < y and _near(x, y)}
    found = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == expected


def test_runs_and_counts(spark):
    texts = ["Straßen-BAHNHOF bahnhof7Bahnhof", None, "", "short ÀÉÎõüñç x" + "y" * 100_000, "bahnhof"]
    documents = spark.createDataFrame([(k, x, "en") for k, x in enumerate(texts)], "doc_id long, text string, word string")
    runs = letter_runs(documents, 7)
    assert sorted(r.run for r in runs.where("doc_id = 0").collect()) == ["bahnhof", "bahnhof", "bahnhof", "straßen"]
    assert sorted(len(r.run) for r in runs.where("doc_id = 3").collect()) == [7, 100_001]
    assert [r.run for r in runs.where("doc_id = 3 and length(run) = 7").collect()] == ["ÀÉÎõüñç"]
    assert [tuple(r) for r in word_counts(runs.withColumnRenamed("run", "word")).collect()] == [("bahnhof", 4)]


def test_long_words_and_empty_table(spark):
    long = "ab" * 20_000
    counts = {long: 50, long[:-1]: 2, long[:99] + "x" + long[100:]: 2, "another": 3}
    found = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == _plain(counts, 10)
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
