"""Published surveys per publication day, counted from the landing stream.

Event time is the publication date. A row is late -- and ignored -- when its
publication date is more than ``allowed_lateness_days`` before the greatest
publication date among rows landed strictly earlier. Between batches the last landing time
is kept, with the greatest dates up to it and before it (one row per batch, so a replayed batch starts from the
same values); so rows landed at one time are judged alike even if they come in two batches. Within a batch it is a prefix maximum over the batch's seconds and a
running maximum inside each second. Counted (publication date, key) pairs are stored partitioned by
publication date and merged per batch, so a key landed twice counts once and a
replayed batch changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollstar.functions.parsing import calendar_date

PAIRS = T.StructType([T.StructField("entry_key", T.StringType()), T.StructField("publish_date", T.DateType())])
HIGH_WATER = "last_landed_at timestamp_ntz, max_before date, max_publish_date date, batch_id long"


def _high_water_before(spark: SparkSession, path: str, batch_id: int) -> Row:
    """The last landing time before this batch, and the greatest publication dates landed before it and up to it."""
    try:
        marks = spark.read.schema(HIGH_WATER).parquet(path)
    except AnalysisException:
        marks = spark.createDataFrame([], HIGH_WATER)
    last = marks.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
    return last[0] if last else Row(last_landed_at=None, max_before=None, max_publish_date=None)


def _greatest(*dates: datetime.date | None) -> datetime.date | None:
    return max((d for d in dates if d is not None), default=None)


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, allowed_lateness_days: int) -> None:
    """Applies one micro-batch of landed survey entries to the stored counts."""
    pairs_path, marks_path = f"{state_root}/pairs", f"{state_root}/high_water"
    before = _high_water_before(spark, marks_path, batch_id)
    dated = batch.select("entry_key", "landed_at", calendar_date("Date").alias("publish_date")).where(
        F.col("publish_date").isNotNull()
    )
    dated = dated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Greatest publication date landed strictly earlier, in two levels: a prefix
        # maximum over whole seconds (one row per second of the batch's time span) and
        # a running maximum inside each second, partitioned by that second.
        second = F.date_trunc("second", "landed_at").alias("_second")
        per_landing = dated.groupBy(second, "landed_at").agg(F.max("publish_date").alias("_m"))
        per_second = per_landing.groupBy("_second").agg(F.max("_m").alias("_sm"))
        before_second = per_second.select(
            "_second",
            F.max("_sm").over(Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
        )
        within = Window.partitionBy("_second").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_landing.select("_second", "landed_at", F.max("_m").over(within).alias("_in_second")).join(
            before_second, "_second"
        ).select("landed_at", F.greatest("_prev", "_in_second").alias("_earlier_max"))
        # Rows landed with the last ones of the batch before are held against what came before those.
        together = F.col("landed_at").eqNullSafe(F.lit(before.last_landed_at).cast("timestamp_ntz"))
        seen_before = F.when(together, F.lit(before.max_before).cast("date")).otherwise(F.lit(before.max_publish_date).cast("date"))
        limit = F.greatest(F.col("_earlier_max"), seen_before)
        counted = dated.join(marks, "landed_at").where(
            limit.isNull() | (F.col("publish_date") >= F.date_sub(limit, allowed_lateness_days))
        ).select("entry_key", "publish_date")
        dates = [r.publish_date for r in counted.select("publish_date").distinct().collect()]
        if dates:
            try:
                old = spark.read.schema(PAIRS).parquet(pairs_path).where(F.col("publish_date").isin(dates))
            except AnalysisException:
                old = spark.createDataFrame([], PAIRS)
            merged = old.unionByName(counted).distinct()
            (
                merged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("publish_date")
                .parquet(pairs_path)
            )
        landed = per_landing.agg(F.max("landed_at")).first()[0]
        if landed is None:
            mark = (before.last_landed_at, before.max_before, before.max_publish_date)
        else:
            earlier = F.max(F.when(F.col("landed_at") < F.lit(landed), F.col("_m")))
            batch_before, batch_max = per_landing.agg(earlier, F.max("_m")).first()
            older = before.max_before if landed == before.last_landed_at else before.max_publish_date
            mark = (landed, _greatest(older, batch_before), _greatest(before.max_publish_date, batch_max))
        mark = spark.createDataFrame([(*mark, batch_id)], HIGH_WATER)
        mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            marks_path
        )
    finally:
        dated.unpersist()


def run_daily_counts(
    spark: SparkSession,
    entries_stream: DataFrame,
    state_root: str,
    checkpoint_location: str,
    allowed_lateness_days: int = 14,
):
    """Runs the counting stream over all available input and stops."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        count_batch(spark, batch, batch_id, state_root, allowed_lateness_days)

    query = (
        entries_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """``publish_date, surveys``: distinct keys counted per publication date so far."""
    try:
        pairs = spark.read.schema(PAIRS).parquet(f"{state_root}/pairs")
    except AnalysisException:
        pairs = spark.createDataFrame([], PAIRS)
    return pairs.groupBy("publish_date").agg(F.countDistinct("entry_key").alias("surveys"))
