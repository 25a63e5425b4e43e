"""Runs of the load and transform jobs over a folder of entry tables.

Each run writes its zones into a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``, shared by the cluster) and returns what it published,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollstar.operators.changes import store_history
from pollstar.plans import jobs, outlook, queries
from pollstar.schemas import SURVEY_ENTRIES
from pollstar.session import shared_folder
from pollstar.sources import publication, zones
from pollstar.sources.entries import read_entry_table, read_entry_tables, read_parliament_seats


def job_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the entry tables into a new trusted zone; returns the trusted surveys table read back."""
    z = jobs.Zones(shared_folder(spark, "load"))
    jobs.load(spark, read_entry_tables(spark, source_dir), z)
    return zones.read_trusted(spark, z.trusted, "surveys")


def job_transform(
    spark: SparkSession, source_dir: str, serving_table: str = jobs.SERVING_TABLE
) -> DataFrame:
    """Loads the entry tables, then publishes curated extracts and the serving table; returns it."""
    z = jobs.Zones(shared_folder(spark, "transform"))
    jobs.load(spark, read_entry_tables(spark, source_dir), z)
    jobs.transform(spark, z, serving_table)
    return publication.read_serving_table(spark, serving_table)


def job_survey_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores every landed version of each poll result with its period of validity; returns the table."""
    return store_history(
        spark, read_entry_table(spark, source_dir, SURVEY_ENTRIES), shared_folder(spark, "survey-history")
    )


def job_outlook_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes an election outlook per parliament; returns a summary of the reports read back."""
    folder = shared_folder(spark, "outlook")
    outlook.publish_outlooks(
        queries.seat_projection(spark, source_dir),
        read_parliament_seats(spark, source_dir),
        queries.dim_parliaments(spark, source_dir),
        folder,
    )
    return outlook.outlook_summary(outlook.read_outlooks(spark, folder))
