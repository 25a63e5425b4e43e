"""The stages in order: each keeps the documents' columns and drops what it should."""

import corpus_pipeline
from pollstar.llm.decontamination import document_contamination
from pollstar.llm.near_duplicates import document_components


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = documents = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == documents.columns, name
        left.append(docs.count())
    assert all(0.5 * a < b < a for a, b in zip(left, left[1:], strict=False)), left
    assert docs.exceptAll(documents).isEmpty()
    assert document_components(docs).where("not kept").isEmpty()
    assert document_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").isEmpty()
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == left[-1]
    assert good.join(docs, "doc_id").count() > 0.75 * good.join(document_components(documents).where("kept and n_shingles > 45"), "doc_id").count()
