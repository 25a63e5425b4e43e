"""Ordinal grades: held-out accuracy on the labelled documents, and odd rows."""

import numpy as np

from pollstar.llm.graded_quality import below, document_grades


def test_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").selectExpr("doc_id", "if(toxic = 1, 0, 1 + quality) as grade")
    grades = document_grades(documents, labels.where("doc_id % 4 > 0"), 3)
    assert grades.count() == documents.count()
    held = grades.join(labels.where("doc_id % 4 = 0"), "doc_id").select("grade", "kept", "expected_grade").toPandas()
    best = held["grade"] == 2
    assert held["kept"][best].mean() > 0.95
    assert held["kept"][held["grade"] == 1].mean() < 0.3 and held["kept"][held["grade"] == 0].mean() < 0.3
    assert held["expected_grade"].between(0, 2).all()


def test_odd_rows(spark):
    rows = [(k, x) for k, x in enumerate(["good fine", "bad", None, "", "good fine", "word " * 9000])] + [(0, "good fine")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as grade")
    ratings = spark.createDataFrame([(0, 1), (1, 0), (2, None), (3, 9), (99, 1)], "doc_id long, grade int")
    for given in (ratings, ratings.limit(0)):
        result = {r["doc_id"]: r["p_best"] for r in document_grades(documents, given, 2).collect()}
        assert len(result) == 6 and result[0] == result[4] and result[2] == result[3]
    assert document_grades(documents.limit(0), ratings, 2).count() == 0


def test_probabilities_ascend_with_the_grade():
    lower = below(np.linspace(-50, 50, 9), np.array([-1.0, 0.5]))
    assert (np.diff(lower, axis=1) >= 0).all() and (lower[:, -1] == 1).all()
