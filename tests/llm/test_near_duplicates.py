"""Near-duplicate components against a brute-force comparison of all pairs."""

import re
from itertools import combinations

import pytest

import corpus_pipeline
from pollstar.llm.components import components
from pollstar.llm.near_duplicates import bands_and_rows, document_components, without_near_duplicates

SCHEMA = "doc_id long, text string"


def expected(rows):
    """{doc_id: (n_shingles, component)} by comparing all pairs of texts."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {x: x for x in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    by_text = {}
    for doc_id in sorted(sets):
        if sets[doc_id]:
            component[doc_id] = by_text.setdefault(frozenset(sets[doc_id]), doc_id)
    for a, b in combinations(by_text.items(), 2):
        if 100 * len(a[0] & b[0]) >= 85 * len(a[0] | b[0]):
            x, y = sorted((root(a[1]), root(b[1])))
            component[y] = x
    return {x: (len(sets[x]), root(x)) for x in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01"])
def test_tables_match_all_pairs(spark, data_root, table):
    documents = spark.read.parquet(f"{data_root}/{table}/documents.parquet").where("doc_id < 600")
    rows = documents.select("doc_id", "text").distinct().collect()
    result = document_components(documents)
    assert found(result) == expected(rows)
    assert result.count() == documents.count()


def test_links_at_the_bound_and_chains(spark):
    words = [f"w{k}" for k in range(104)]

    def changed(*at):
        return " ".join("x" if k in at else w for k, w in enumerate(words))

    rows = [
        (9, changed()), (8, changed(3)), (7, changed(3, 50)), (6, changed(3, 50, 80)), (5, changed(3, 20, 50, 80)),
        (20, "A b  c"), (21, "a B\tc\n"), (22, "a b c d"), (23, None), (24, ""), (25, " \n "), (26, None), (27, "é " * 300), (28, "É " * 300),
    ]
    result = found(document_components(spark.createDataFrame(rows, SCHEMA)))
    assert result == expected(rows)
    assert result[9][1] == 5 and result[21][1] == 20 and result[26] == (0, 26)


def test_one_document_of_each_component_stays(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text, "a"), (2, text, "b"), (3, "other words", "c"), (3, "other words", "c"), (4, None, "d"), (None, text, "e")]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA + ", component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r["component_id"] for r in kept.collect()) == ["a", "c", "c", "d", "e"]
    assert without_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{k}" for k in range(94)]
    rows = [(1, " ".join(words)), (2, " ".join("x" if k in (20, 60) else w for k, w in enumerate(words))), (3, " ".join("y" if k in (10, 30, 50, 70) else w for k, w in enumerate(words)))]
    documents = spark.createDataFrame(rows, SCHEMA)  # similarity of 1 and 2: 80 of 100; of 1 and 3: 70 of 110
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, documents, "").collect()) == [1, 3]
    assert without_near_duplicates(documents).count() == 3


def test_bands_miss_few_links_at_any_bound():
    assert bands_and_rows(85) == (40, 8)
    for percent in (50, 80, 85, 95, 100):
        bands, rows = bands_and_rows(percent)
        assert (1 - (percent / 100) ** rows) ** bands < 4e-6


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (101, 100)]
    result = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert result == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("pollstar.llm.near_duplicates.BLOCK", 4)
    words = [f"w{k}" for k in range(120)]
    rows = [(k, " ".join([*words, *([f"own{k}"] if k % 3 else [f"own{k}-{n}" for n in range(30)])])) for k in range(40)]
    assert found(document_components(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
