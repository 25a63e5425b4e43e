"""The corpus pipeline: from raw documents to token files, in stages that build on each other.

Each stage is a function of (spark, documents, folder of tables) and returns a DataFrame.
All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollstar.llm.decontamination import without_contaminated
from pollstar.llm.mixing import mixed_documents
from pollstar.llm.near_duplicates import without_near_duplicates
from pollstar.llm.quality_rules import passing_documents
from pollstar.llm.queries import DOMAIN_SHARES, labelled_domains, table
from pollstar.llm.storage import stored
from pollstar.llm.token_files import encoded_documents

# Shared shingles from which two documents are near duplicates.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs, NEAR_PERCENT)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark texts."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins domains that exceed their share of the mix."""
    return mixed_documents(docs, labelled_domains(spark, sf_dir), DOMAIN_SHARES)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns what they hold: each document's place, length and checksum."""
    return encoded_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
