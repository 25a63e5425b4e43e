"""Alerts for strong moves, raised as polls arrive.

A landing is news if it comes after the last known poll of its institute in the parliament, by publication date
and survey id; known are the polls landed strictly earlier. Each party that both include and that moved by
``least_change`` points or more gives an alert. Between batches, only the last known poll of every institute and
parliament is kept, twice: with the institute's last landings and without them, so polls landed at one time
never answer each other, even if they come in two batches. Batches must come in the order of landing.

State and alerts are stored by batch. A batch that is replayed after a restart starts from the same
state and replaces its own alerts, so none is lost or repeated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollstar.operators.facts import surveys_nested

POLL = "struct<day: date, survey_id: bigint, landed_at: timestamp_ntz, results: array<struct<party_id: bigint, percent: double>>>"
STATE = f"parliament_id long, institute_id long, last_landed_at timestamp_ntz, earlier {POLL}, known {POLL}, batch_id long"
ALERTS = (
    "survey_id long, party_id long, landed_at timestamp_ntz, parliament_id long, institute_id long, survey_publish_date date, "
    "percent double, previous_survey_id long, previous_percent double, change double, batch_id long"
)
INSTITUTE = ["parliament_id", "institute_id"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    written = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
    written.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    states = _stored(spark, path, STATE).where(F.col("batch_id") < batch_id)
    last = states.agg(F.max("batch_id")).first()[0]
    return states.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def moves(polls: DataFrame, least_change: float) -> DataFrame:
    """Alerts of ``polls`` with their ``known`` poll."""
    rows = polls.where(F.struct("poll.day", "poll.survey_id") > F.struct("known.day", "known.survey_id")).select(
        *INSTITUTE, "poll", "known", F.explode("poll.results").alias("r")
    )
    same_party = F.filter("known.results", lambda x: x["party_id"] == F.col("r.party_id"))
    rows = rows.withColumn("previous", F.try_element_at(same_party, F.lit(1))["percent"])

    def exact(percent: str) -> Column:
        return F.col(percent).try_cast("decimal(28,9)")

    return rows.where(F.abs(exact("r.percent") - exact("previous")) >= F.lit(Decimal(str(least_change)))).select(
        "poll.survey_id", "r.party_id", "poll.landed_at", *INSTITUTE, F.col("poll.day").alias("survey_publish_date"), "r.percent",
        F.col("known.survey_id").alias("previous_survey_id"), F.col("previous").alias("previous_percent"),
        (F.col("r.percent") - F.col("previous")).alias("change"),
    )


def landed_polls(batch: DataFrame) -> DataFrame:
    """The loadable polls of a batch. It may come in one large file, so its entries are dealt over all tasks before they are parsed."""
    poll = F.struct(F.col("survey_publish_date").alias("day"), "survey_id", "landed_at", "results").cast(POLL)
    return surveys_nested(batch.repartition(F.col("entry_key")), ("landed_at",)).select(*INSTITUTE, "landed_at", poll.alias("poll"))


def alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, least_change: float = 3.0) -> None:
    """Stores the alerts of one micro-batch of landed survey entries, and what is known after it."""
    before = _state_before(spark, f"{state_root}/known", batch_id)
    polls = landed_polls(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per landing time, so that a row before is a landing before.
        times = polls.groupBy(*INSTITUTE, "landed_at").agg(F.max("poll").alias("poll"))
        in_order = Window.partitionBy(*INSTITUTE).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        in_batch = times.select(*INSTITUTE, "landed_at", F.max("poll").over(in_order).alias("in_batch"))
        since = F.when(F.col("landed_at") > F.col("last_landed_at"), F.col("known")).when(
            F.col("landed_at") == F.col("last_landed_at"), F.col("earlier")
        )
        judged = (
            polls.join(in_batch, [*INSTITUTE, "landed_at"])
            .join(before, INSTITUTE, "left")
            .select(*INSTITUTE, "poll", F.greatest("in_batch", since).alias("known"))
        )
        _store(moves(judged, least_change), f"{state_root}/alerts", batch_id)

        landed = before.withColumnsRenamed({"last_landed_at": "landed_at", "known": "poll"}).unionByName(times, allowMissingColumns=True)
        last = landed.groupBy(*INSTITUTE).agg(F.max("landed_at").alias("last_landed_at"))
        is_last = F.col("landed_at") == F.col("last_landed_at")
        known = landed.join(last, INSTITUTE).groupBy(*INSTITUTE, "last_landed_at").agg(
            F.max(F.when(is_last, F.col("earlier")).otherwise(F.col("poll"))).alias("earlier"), F.max("poll").alias("known")
        )
        _store(known, f"{state_root}/known", batch_id)
    finally:
        polls.unpersist()


def run_poll_alerts(spark: SparkSession, entries_stream: DataFrame, state_root: str, checkpoint_location: str, least_change: float = 3.0):
    """Runs the alert stream over all available input and stops."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        alert_batch(spark, batch, batch_id, state_root, least_change)

    writer = entries_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def poll_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """All alerts so far. Copies of a landing, in whatever batches, raise one alert."""
    return _stored(spark, f"{state_root}/alerts", ALERTS).drop("batch_id").dropDuplicates(["survey_id", "party_id", "landed_at"])
