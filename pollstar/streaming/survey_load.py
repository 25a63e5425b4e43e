"""Keeping the trusted surveys table current while survey entries arrive as a stream.

Each micro-batch is added to the fact store (see :mod:`pollstar.plans.fact_store`), where the
latest landing of a survey counts. The stream's checkpoint records which input was processed, and
a batch that is replayed after a restart replaces what it stored before, so no entry is
lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollstar.plans.fact_store import FactStore, merge_landings


def run_survey_load(
    spark: SparkSession,
    entries_stream: DataFrame,
    store: FactStore,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Starts the load stream; with ``available_now`` it processes all present input and stops.

    Returns the finished (or running) ``StreamingQuery``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_landings(spark, batch, store, f"stream-{batch_id}")

    writer = entries_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
