"""The operators applied to a folder of tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollstar.llm import (
    decontamination,
    graded_quality,
    host_reputation,
    language_id,
    masked_words,
    mixing,
    near_duplicates,
    page_text,
    quality_rules,
    repeated_text,
    token_alignment,
    token_files,
)

# Shares of the words of a training mix, by domain.
DOMAIN_SHARES = {"prose": 0.95, "noise": 0.04, "toxic": 0.01}

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from the documents."""
    return token_files.encoded_documents(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and whether that spoils it."""
    return decontamination.document_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates, and whether it is the one to keep."""
    return near_duplicates.document_components(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and the verdict of the quality rules."""
    return quality_rules.document_quality(table(spark, folder, "documents"))


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic ones, noise of low quality, and prose."""
    domain = "case when toxic = 1 then 'toxic' when quality = 1 then 'prose' when quality = 0 then 'noise' end"
    return table(spark, folder, "labels").selectExpr("doc_id", f"{domain} as domain")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domains and the rate at which a mix with the wanted shares uses it."""
    return mixing.document_rates(table(spark, folder, "documents"), labelled_domains(spark, folder), DOMAIN_SHARES)


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, bad) of every page with text, judged by what labelled documents of low quality or toxic ones read like."""
    ratings = table(spark, folder, "labels").selectExpr("doc_id", "cast(not (quality = 0 or toxic = 1) as int) as grade")
    model = graded_quality.train(table(spark, folder, "documents"), ratings, 2)
    texts = page_text.page_texts(table(spark, folder, "pages")).where("text <> ''")
    return graded_quality.graded(texts, model).selectExpr("doc_id as page_id", "not kept as bad")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address and verdict, by rules and the reputation of its host."""
    return host_reputation.judged_urls(table(spark, folder, "pages"), page_outcomes(spark, folder), URL_RULES)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade: toxic, poor or good."""
    ratings = table(spark, folder, "labels").selectExpr("doc_id", "if(toxic = 1, 0, 1 + quality) as grade")
    return graded_quality.document_grades(table(spark, folder, "documents"), ratings, 3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes that lie in passages which also occur elsewhere, and a digest of the rest."""
    return repeated_text.document_repeats(table(spark, folder, "documents"))


def masked_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How natural every document reads to a masked word model of the corpus."""
    return masked_words.document_scores(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text.

    A quarter of the documents is held out of training, by a checksum of the id. The score
    is the similarity to what the language's texts look like, or 0 if it is too low to trust.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    documents = table(spark, folder, "documents")
    found = language_id.identified(documents, language_id.train(documents.where(~held_out)))
    return found.select("doc_id", held_out, F.col("nearest").alias("lang_pred"), F.when(F.col("language") == F.col("nearest"), F.col("similarity")).otherwise(0.0).alias("score"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where two tokenizers cut every document alike, and how usual the tokens are that end there together."""
    return token_alignment.linked_tokens(table(spark, folder, "documents"))
