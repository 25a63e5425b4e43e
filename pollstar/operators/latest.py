"""Current version of every landed survey entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollstar.schemas import SURVEY_ENTRY_COLUMNS


def latest_landing(entries: DataFrame, key: str = "entry_key", landed: str = "landed_at") -> DataFrame:
    """One row per ``key`` (exact text): the row with the greatest ``landed``.

    Rows equal in key and landing time are copies of one landing, so any one of them
    stands for it. Rows are dealt by key first and ordered afterwards: few keys land more
    than once, so ordering every input partition as well, which are large, would only fill memory and disk.
    """
    w = Window.partitionBy(key).orderBy(F.col(landed).desc())
    return (
        entries.repartition(F.col(key))
        .withColumn("_landing_rank", F.row_number().over(w))
        .where(F.col("_landing_rank") == 1)
        .drop("_landing_rank")
    )


def latest_survey_entries(survey_entries: DataFrame) -> DataFrame:
    """The latest landing of every survey entry with its ten landed columns unchanged."""
    return latest_landing(survey_entries.select(*SURVEY_ENTRY_COLUMNS))
