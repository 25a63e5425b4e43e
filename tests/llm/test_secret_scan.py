"""Secrets against lookalikes. All credentials here are made up for the test."""

import hashlib
import random
import time

import pytest

from pollstar.llm.secret_scan import scanned, spans


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(3)
    rows = []
    for k in range(400):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append(("conf.py", f'some words token = "{value}" more', True) if k % 2 else ("log.txt", f"merged commit {value} today", False))
        if k % 4 == 0:
            rows.append(("notes.txt", f"read chapter{k}about/garden/flowers now", False))
    return rows + [(None, None, None), ("x", None, True)], spark.createDataFrame(rows, "path string, text string, real boolean")


def test_held_out_findings(spark, findings):
    rng = random.Random(9)
    values = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts = [f'é the token = "{v}" here' if k % 2 else f"see commit {v} there" for k, v in enumerate(values)]
    documents = spark.createDataFrame([(k, "a", t, 0.5) for k, t in enumerate(texts)], "doc_id long, path string, text string, p_secret double")
    rows = scanned(documents, findings[1]).collect()
    assert len(rows) == 40
    assert sum(r["is_secret"] == bool(r["doc_id"] % 2) for r in rows) >= 38
    for r in rows:
        assert texts[r["doc_id"]][r["begin"] : r["begin"] + r["length"]] == values[r["doc_id"]]
        assert r["value_sha256"] == hashlib.sha256(values[r["doc_id"]].encode()).hexdigest()


def test_odd_rows(spark, findings):
    rows = [(1, None, None), (2, "a", ""), (3, None, "key aaaaaaaaaaaaaaa1"), (3, None, "key aaaaaaaaaaaaaaa1"), (4, "b", "x" * 50), (None, "c", "1" * 5000)]
    documents = spark.createDataFrame(rows, "doc_id long, path string, text string")
    labelled = spark.createDataFrame(findings[0], "path string, text string, real boolean")
    assert sorted(scanned(documents, labelled).toPandas()["doc_id"].dropna()) == [3, 3]
    assert scanned(documents, labelled.where("real")).where("is_secret").count() == 3
    assert scanned(documents.limit(0), labelled).count() == 0


def test_short_values_of_keys_are_candidates():
    text = """db_password = 'tr0ub!dor&', apiKey: "abcdefghijklmnopqrst" and id 1234567890abcdef; monkey = 5, token=x"""
    assert [text[a:b] for a, b in spans(text)] == ["tr0ub!dor&", "abcdefghijklmnopqrst", "1234567890abcdef"]
    text = "token=1234567890abcdef/x!y passkey=1"
    assert [text[a:b] for a, b in spans(text)] == ["1234567890abcdef/x!y"]


def test_a_short_password_is_found(spark, findings):
    labelled = [("conf.py", f"db password = '{v}' is set", True) for v in ("s3cr!t.pw", "hunter.22", "pa$$w0rd!x", "aB3.dE6_g") for _ in range(60)]
    labelled += [("conf.py", f"sort key = '{v}' is used", False) for v in ("column", "surname", "country", "created") for _ in range(60)]
    documents = spark.createDataFrame([(1, "conf.py", "the password = 'k9!mQ.x2wz' is set"), (2, "conf.py", "the key = 'heading' is used")], "doc_id long, path string, text string")
    rows = {r["doc_id"]: r for r in scanned(documents, spark.createDataFrame(labelled, "path string, text string, real boolean")).collect()}
    assert rows[1]["is_secret"] and rows[1]["length"] == 10 and not rows[2]["is_secret"]


@pytest.mark.parametrize("text", ["key" * 300_000, "key " * 250_000, "key=" * 250_000, "token = 'abcdefgh1234567890' " * 30_000, "key" + " " * 1_000_000])
def test_long_texts_take_seconds(text):
    begin = time.monotonic()
    found = spans(text)
    assert len(found) in (0, 1, 30_000) and time.monotonic() - begin < 10
