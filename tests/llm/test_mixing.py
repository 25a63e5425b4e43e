"""Fitted rates: totals that meet their targets, and the least squares solution by numpy where they can't."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollstar.llm.mixing import document_rates, fitted_rate, mixed_documents, word_shares

TARGETS = {"news": 0.5, "chat": 0.5}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(k, " ".join([f"report{k % 7}", "minister", "vote"] * (5 + k % 9)), "a") for k in range(160)]
    rows += [(1000 + k, " ".join(["lol", "hey", f"mate{k % 5}"] * (5 + k % 4)), "b") for k in range(60)]
    rows += [(5000, None, "c"), (5001, "", None), (5002, "vote lol", "d"), (5002, "vote lol", "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = documents.where("doc_id % 3 = 0 and doc_id < 5000").selectExpr("doc_id", "if(doc_id < 1000, 'news', 'chat') as domain", "text")
    return documents, labelled


def test_totals_meet_the_targets(corpus):
    documents, labelled = corpus
    rates = document_rates(documents, labelled, TARGETS, budget=3000)
    assert rates.count() == documents.count()
    totals = rates.agg(*(F.sum(F.expr(f"rate * n_words * p_{d}")) for d in TARGETS), F.min("rate")).first()
    assert np.allclose(totals[:2], 1500, rtol=0.02) and totals[2] >= 0
    right = rates.where("doc_id < 5000").where("(p_news > 0.5) = (doc_id < 1000)").count()
    assert right == 220


def test_unreachable_targets_give_least_squares(spark):
    rng = np.random.default_rng(3)
    p = np.full((30, 3), 0.1) + 0.7 * np.eye(3)[np.arange(30) % 3]  # no document is news beyond 0.8
    n = rng.integers(1, 200, 30)
    members = spark.createDataFrame([((int(a), b.tolist()),) for a, b in zip(n, p, strict=True)], "m struct<n_words:long,domains:array<double>>")
    rate = fitted_rate(members, "m", {"x": 0.9, "y": 0.05, "z": 0.05}, budget=2000)
    found = np.array([r[0] for r in members.select(rate).collect()])
    wanted = 2000 * np.array([0.9, 0.05, 0.05])

    def loss(r):
        return (((r * n) @ p - wanted) ** 2).sum()

    best = np.ones(30)
    for _ in range(200_000):
        best = np.maximum(0, best - ((best * n) @ p - wanted) @ p.T / n.sum())
    assert found.min() >= 0 and loss(found) <= 1.02 * loss(best) + 1


def test_selection_repeats_nothing_and_keeps_columns(corpus):
    documents, labelled = corpus
    chosen = mixed_documents(documents, labelled, TARGETS)
    assert chosen.columns == documents.columns
    ids = [r["doc_id"] for r in chosen.collect()]
    assert len({x for x in ids if x >= 1000}) > 55 and 15 < len([x for x in ids if x < 1000]) < 110
    assert mixed_documents(documents.limit(0), labelled, TARGETS).count() == 0
    assert mixed_documents(documents, labelled.limit(0), TARGETS).count() > 0


def test_a_domain_almost_absent_does_not_thin_the_others(spark):
    members = [(0.99, 0.01, 100)] * 50 + [(0.02, 0.98, 100)] * 50
    rows = [((n, [a, 0.0, b]),) for a, b, n in members] + [((1, [0.0, 1.0, 0.0]),)]
    frame = spark.createDataFrame(rows, "m struct<n_words:long,domains:array<double>>")
    rates = [r[0] for r in frame.select(fitted_rate(frame, "m", {"x": 0.9, "y": 0.05, "z": 0.05}, repeats=False)).collect()]
    assert min(rates[:50]) > 0.99 and max(rates[50:100]) < 0.15 and rates[100] > 0.99


def test_only_telling_words_differ_between_domains():
    shares = word_shares({"x": [1000, 990, 0], "y": [100, 105, 60]})
    ratios = [b - a for a, b in zip(shares["x"], shares["y"], strict=True)]
    assert ratios[2] > 3 and abs(ratios[0] - ratios[1]) < 1e-9
    assert all(abs(sum(math.exp(v) for v in x) - 1) < 1e-9 for x in shares.values())


def test_small_memberships_count_towards_their_target(spark):
    # A domain that every document belongs to by 0.4 % has 0.4 % of the words, just what is wanted.
    rows = spark.createDataFrame([((100 + k, [0.996, 0.004]),) for k in range(50)], "m struct<n_words:long,domains:array<double>>")
    rates = [r[0] for r in rows.select(fitted_rate(rows, "m", {"x": 0.996, "y": 0.004})).collect()]
    assert np.allclose(rates, 1, atol=0.01)
    words = spark.createDataFrame([(1, "report minister"), (2, "lol hey")], "doc_id long, text string")
    labelled = spark.createDataFrame([(1, "news"), (2, "chat")], "doc_id long, domain string")
    members = document_rates(spark.createDataFrame([(3, "report " * 400 + "lol")], words.schema).union(words), labelled, TARGETS).collect()
    assert all(0 < r["p_chat"] < 1 and abs(r["p_chat"] + r["p_news"] - 1) < 1e-9 for r in members if r["doc_id"] < 3)
