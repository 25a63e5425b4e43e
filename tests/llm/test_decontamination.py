"""Benchmark matches against a word-by-word search."""

import hashlib
import re

import numpy as np

from pollstar.llm.decontamination import document_contamination, longest_matches, search, suffix_array, without_contaminated

DOCUMENTS, ITEMS = "doc_id long, text string", "item_id int, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item)
    lengths = {len(x) for x in windows}
    out = []
    for doc_id, text in documents:
        words, hit, seen = words_of(text), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit |= {*range(k, k + n)}
                    seen |= own
        names = sorted(str(x) for x in seen if x is not None)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_tables_match_a_plain_search(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text")
    result = found(document_contamination(documents, items))
    assert result == expected(documents.collect(), items.collect())
    assert any(r[5] for r in result)


def test_odd_rows_and_several_blocks(spark, monkeypatch):
    long = " ".join(f"w{k}" for k in range(30))
    items = [(1, long), (2, "Short One"), (2, "Short One"), (10, "short"), (3, None), (4, " - "), (None, "nameless item"), (5, "é È 7")]
    documents = [
        (1, f"start, {long} end"), (2, "a SHORT, one b"), (3, None), (4, ""), (5, "..."), (6, "w0 w1 w2"), (7, "nameless item"),
        (8, "é È 7 é È"), (8, "é È 7 é È"), (9, "nameless"), (10, "item " + "x " * 100 + "short"), (11, "short " + long + " short short one"),
        (None, long[:60]), (12, " ".join(["same"] * 500)),
    ]
    tables = spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    assert found(document_contamination(*tables)) == expected(documents, items)
    monkeypatch.setattr("pollstar.llm.decontamination.BLOCK_BYTES", 10)
    assert found(document_contamination(*tables)) == expected(documents, items)


def test_clean_documents_keep_their_columns(spark):
    text = " ".join(f"w{k}" for k in range(13))
    documents = spark.createDataFrame([(1, text, "a", 5), (2, "clean", "b", None), (3, None, None, 7)], DOCUMENTS + ", match_items string, N_WORDS int")
    items = spark.createDataFrame([(1, text)], ITEMS)
    clean = without_contaminated(documents, items)
    assert clean.schema == documents.schema
    assert sorted(map(tuple, clean.collect())) == [(2, "clean", "b", None), (3, None, None, 7)]
    assert without_contaminated(documents, items.limit(0)).count() == 3
    assert without_contaminated(documents.limit(0), items).count() == 0


def test_search_finds_the_longest_prefix():
    numbers = np.array([1, 2, 3, 0, 1, 2, 4, 1, 2, 3, 4, 0])
    rows, lengths = np.array([[1, 2, 3, 4], [1, 2, 5, 0], [4, 1, 0, 0], [6, 0, 0, 0]]), np.array([4, 3, 2, 1])
    array = suffix_array(numbers, 4)
    low, high, matched = search(numbers, array, rows, lengths)
    assert matched.tolist() == [4, 2, 2, 0]
    assert array[low[0] : high[0]].tolist() == [7] and array[low[2] : high[2]].tolist() == [6]


def test_longest_matches(spark, monkeypatch):
    def longest(text, item):
        """(item begin, begin, words) by trying every pair of places."""
        a, b = words_of(item), words_of(text)
        lengths = {}
        for i in range(len(a) - 1, -1, -1):
            for k in range(len(b) - 1, -1, -1):
                lengths[i, k] = 1 + lengths.get((i + 1, k + 1), 0) if a[i] == b[k] else 0
        best = max(lengths.items(), key=lambda x: (x[1], -x[0][0], -x[0][1]), default=((0, 0), 0))
        return (*best[0], best[1]) if best[1] >= min(13, len(a)) and a else None

    rng = np.random.default_rng(5)
    items = [(k, " ".join(f"w{x}" for x in rng.integers(0, 1 + 3 * k, 40))) for k in range(8)] + [(8, "w1 w2"), (9, None), (9, "--"), (None, "w3"), (10, "w4 w5 w6")]
    documents = [(0, None), (1, ""), (2, "w0 " * 60), (None, items[3][1])]
    for k in range(3, 40):
        parts = [items[x][1].split() for x in rng.integers(0, 8, 3)]
        cut = rng.integers(0, 25, 3)
        documents.append((k, " ".join(w for p, c in zip(parts, cut, strict=True) for w in [*p[c : c + 20], "other"])))
    documents.append(documents[-1])
    tables = spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    wanted = [(d, None if i is None else str(i), *m) for d, text in documents for i, item in items if (m := longest(text, item))]
    assert len(wanted) > 60
    for size in (8 << 20, 10):
        monkeypatch.setattr("pollstar.llm.decontamination.BLOCK_BYTES", size)
        assert found(longest_matches(*tables)) == sorted(wanted, key=str)
