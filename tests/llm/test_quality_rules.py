"""Quality counts against plain Python, and fences on small corpora."""

import re
from collections import Counter

from pollstar.llm.quality_rules import document_quality, passing_documents

SCHEMA = "doc_id long, text string, lang string, source string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + n for k, w in enumerate(windows) if seen[w] > 1 for n in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_of_whole_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    extra = [(10**6 + k, x, None, None) for k, x in enumerate([None, "", " \n\t", "a b a b a b", "a a a a", "x\x0b\x0cy \x1fz", "😀 é\r\n😀 é\n\n", "a\n b\na \na"])]
    documents = documents.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(extra, SCHEMA))
    texts = dict(documents.select("doc_id", "text").collect())
    result = document_quality(documents).collect()
    assert len(result) == len(texts)
    for row in result:
        assert tuple(row)[1:7] == counts(texts[row["doc_id"]]), texts[row["doc_id"]]
        assert not (row["base_failed"] and row["kept"])


def test_labelled_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = document_quality(documents).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert n[1, True] >= 0.99 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] >= 0.6 * (n[0, False] + n.get((0, True), 0))


def test_fences_follow_language_and_source(spark):
    def text(k, word):
        return " ".join(f"{word}{k}x{n}" for n in range(60))

    rows = [(k, text(k, "ab"), "en", "prose") for k in range(150)] + [(1000 + k, text(k, "<a>"), "en", "markup") for k in range(150)]
    rows += [(5000, text(1, "<a>"), "en", "prose"), (5001, text(1, "ab"), "en", "rare"), (5002, text(2, "<a>"), None, None), (5003, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' as quality_counts", "1 as KEPT")
    kept = passing_documents(documents)
    assert kept.columns == documents.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {r[0] for r in rows} - ids == {5000, 5003}
    assert passing_documents(documents.limit(0)).count() == 0
