"""Repeated passages against a dictionary of all windows, and suffix arrays against sorted suffixes."""

import random
from collections import Counter

import numpy as np
import pytest

from pollstar.llm.repeated_text import without_repeats
from pollstar.llm.suffix_arrays import common_prefixes, suffix_array


def expected(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for doc_id, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        until = 0
        for k in range(len(t)):
            if k + length <= len(t) and seen[t[k : k + length]] > 1:
                until = k + length
            gone[k] = k < until
        rest = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out.append((doc_id, len(t), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), rest))
    return sorted(out, key=str)


def found(df):
    return sorted(((a, b, c, bytes(d)) for a, b, c, d in df.collect()), key=str)


def test_tables_match_all_windows(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    result = found(without_repeats(documents))
    assert result == expected(documents.collect(), 200)
    assert sum(r[2] for r in result) > 5


@pytest.mark.parametrize("shard", [50, 1 << 20])
def test_odd_rows(spark, monkeypatch, shard):
    monkeypatch.setattr("pollstar.llm.repeated_text.SHARD", shard)
    monkeypatch.setattr("pollstar.llm.repeated_text.SLICE", 64)
    rng = random.Random(2)
    common = "".join(rng.choices("abcdé \0", k=70))
    rows = [(k, "".join(rng.choices("xyz", k=30)) + common[k % 9 :] + "".join(rng.choices("uv", k=20))) for k in range(30)]
    rows += [(50, None), (51, ""), (52, "short"), (53, "a" * 300), (54, "ab" * 100), (None, common), (56, rows[3][1]), (56, rows[3][1]), (57, common[:39]), (58, common[:40])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as begin")
    assert found(without_repeats(documents, 40)) == expected(rows, 40)
    assert without_repeats(documents.limit(0)).count() == 0


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(1000):
        text = [rng.randrange(1, rng.choice([2, 3, 4, 20])) for _ in range(rng.randrange(40))] + [0]
        order = suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        lengths = common_prefixes(np.array(text), order, 1)
        for a, b in zip(order[:-1], order[1:], strict=True):
            n = 0
            while max(a, b) + n < len(text) and text[a + n] == text[b + n] != 1:
                n += 1
            assert lengths[b] == n
