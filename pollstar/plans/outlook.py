"""Election outlooks: one JSON report per parliament with its projected seats and possible majorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollstar.operators.elections import coalition_majorities

REPORT = """
parliament_id bigint, parliament_name string,
projection array<struct<party_id: bigint, party_name: string, avg_percent: double, seats: int>>,
majorities array<struct<coalition: string, parties: int, seats: int, minimal: boolean>>
"""


def publish_outlooks(projection: DataFrame, parliament_seats: DataFrame, parliaments: DataFrame, folder: str) -> None:
    """Writes ``<folder>/report=<parliament id>`` for each parliament of ``projection``, nulls included.

    The reports of the previous run are replaced as a whole, so a parliament that has
    left the projection keeps none. The small projection is computed once for both parts.
    """
    projection = projection.persist()
    try:
        parties = projection.groupBy("parliament_id").agg(
            F.sort_array(F.collect_list(F.struct("party_id", "party_name", "avg_percent", "seats"))).alias("projection")
        )
        majorities = (
            coalition_majorities(projection, parliament_seats)
            .groupBy("parliament_id")
            .agg(F.sort_array(F.collect_list(F.struct("coalition", "parties", "seats", "minimal"))).alias("majorities"))
        )
        reports = (
            parties.join(majorities, "parliament_id", "left")
            .join(parliaments.select("parliament_id", "parliament_name"), "parliament_id", "left")
            .select(
                F.col("parliament_id").alias("report"),
                "parliament_id",
                "parliament_name",
                "projection",
                F.coalesce("majorities", F.array()).alias("majorities"),
            )
        )
        writer = reports.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.option("ignoreNullFields", "false").partitionBy("report").json(folder)
    finally:
        projection.unpersist()


def read_outlooks(spark: SparkSession, folder: str) -> DataFrame:
    """The published reports, one row each."""
    return spark.read.schema(REPORT).option("mode", "FAILFAST").json(folder).drop("report")


def outlook_summary(reports: DataFrame) -> DataFrame:
    """Per report: parties, seats, majorities and how many of them are minimal."""
    return reports.select(
        "parliament_id",
        "parliament_name",
        F.size("projection").cast("bigint").alias("parties"),
        F.aggregate("projection", F.lit(0).cast("bigint"), lambda total, p: total + p["seats"]).alias("seats"),
        F.size("majorities").cast("bigint").alias("majorities"),
        F.size(F.filter("majorities", lambda m: m["minimal"])).cast("bigint").alias("minimal_majorities"),
    )
