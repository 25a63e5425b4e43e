"""Entry tables: one Parquet table per snapshot section, one row per landed entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollstar.schemas import ENTRY_TABLES


def entry_table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_entry_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The entry table ``name`` under ``source_dir``; column pruning reaches the Parquet scan."""
    if name not in ENTRY_TABLES:
        raise ValueError(f"unknown entry table: {name}")
    return spark.read.parquet(entry_table_path(source_dir, name))


def read_entry_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six entry tables, by table name."""
    return {name: read_entry_table(spark, source_dir, name) for name in ENTRY_TABLES}


def read_parliament_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats, threshold and seat method of each parliament."""
    return spark.read.parquet(entry_table_path(source_dir, "parliament_seats"))


def read_election_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote shares of past elections; copies of a row count once."""
    return spark.read.parquet(entry_table_path(source_dir, "election_results")).distinct()
