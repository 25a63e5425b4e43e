"""How the trusted fact changed over time: since a refresh, and over every landing."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollstar.operators import facts
from pollstar.operators.latest import latest_survey_entries
from pollstar.schemas import FACT_COLUMNS, SURVEY_ENTRY_COLUMNS

KEY = ("survey_id", "party_id")
PERCENT = "survey_result_by_percent"


def changes_since(entries: DataFrame, refreshed_at: datetime.datetime) -> DataFrame:
    """Poll results added, changed or removed by the entries landed at or after ``refreshed_at``.

    Only surveys that landed again can differ, so the older state is built for those
    alone. Values compare as typed; a result landed again unchanged gives no row.
    """
    since = F.lit(refreshed_at.isoformat(sep=" ")).cast("timestamp_ntz")
    landed = entries.where(F.col("landed_at") >= since)
    before = entries.where(F.col("landed_at") < since).join(landed.select("entry_key").distinct(), "entry_key", "left_semi")
    new, old = (facts.fact_rows(facts.surveys_nested(latest_survey_entries(e))) for e in (landed, before))
    values = [c for c in FACT_COLUMNS if c not in KEY]
    states = new.select(*KEY, F.struct(*values).alias("new")).join(
        old.select(*KEY, F.struct(*values).alias("old")), list(KEY), "full"
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    )
    return states.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *KEY, change.alias("change"), F.col(f"old.{PERCENT}").alias("old_percent"), *[F.col(f"new.{c}") for c in values]
    )


def result_versions(entries: DataFrame) -> DataFrame:
    """The fact rows of every landed version, with ``valid_from`` and ``valid_to``.

    A version ends when its key lands again, whatever that landing holds; a version that
    cannot be loaded gives no row. Copies of one landing count once.
    """
    of_key = Window.partitionBy("entry_key").orderBy("landed_at")
    versions = (
        entries.select(*SURVEY_ENTRY_COLUMNS)
        .withColumn("_before", F.lag("landed_at").over(of_key))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("landed_at")))
        .withColumn("valid_to", F.lead("landed_at").over(of_key))
        .withColumn("valid_from", F.col("landed_at"))
        .drop("_before")
    )
    period = ("valid_from", "valid_to")
    return facts.fact_rows(facts.surveys_nested(versions, period), period)


def store_history(spark: SparkSession, entries: DataFrame, folder: str) -> DataFrame:
    """Writes the history of all landings to ``folder`` and returns it as read back.

    The table is replaced as a whole, so storing the same landings again changes nothing.
    """
    result_versions(entries).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
