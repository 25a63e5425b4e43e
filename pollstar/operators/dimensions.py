"""Typed dimensions from the keyed entry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.functions.parsing import UNICODE_SPACE, integer_text

# Dimension -> (id column, {landed field: label column}).
DIMENSIONS = {
    "parliaments": ("parliament_id", {"Name": "parliament_name", "Shortcut": "parliament_shortcut", "Election": "parliament_election"}),
    "institutes": ("institute_id", {"Name": "institute_name"}),
    "taskers": ("tasker_id", {"Name": "tasker_name"}),
    "methods": ("method_id", {"Name": "method_name"}),
    "parties": ("party_id", {"Name": "party_name", "Shortcut": "party_shortcut"}),
}


def checked_key(entry_key: str = "entry_key") -> F.Column:
    """The entry key as bigint; a key that is not an integer stops the query with an error.

    The check sits inside the key's own expression, so the optimizer cannot drop it
    while the key is used.
    """
    key = integer_text(entry_key)
    message = F.concat(F.lit("entry_key is not an integer: "), F.coalesce(F.col(entry_key), F.lit("null")))
    return F.when(key.isNotNull(), key).otherwise(F.raise_error(message))


def dimension(entries: DataFrame, name: str) -> DataFrame:
    """The ``name`` dimension (see :data:`DIMENSIONS`): typed id, labels as landed text."""
    id_column, labels = DIMENSIONS[name]
    return entries.select(
        checked_key().alias(id_column),
        *[F.col(field).alias(label) for field, label in labels.items()],
    )


def bad_keys(entries: DataFrame) -> DataFrame:
    """Entry keys that are not integers; used to fail a run before it writes anything."""
    return entries.where(integer_text("entry_key").isNull()).select("entry_key")


def client_groups(taskers: DataFrame, nested: DataFrame) -> DataFrame:
    """Clients whose names differ only in case and white space, with the surveys they commissioned in all.

    A client without a name stays alone. Surveys are counted per client id first, so a
    large client travels as one row per partition.
    """
    orders = nested.groupBy("tasker_id").agg(
        F.count(F.lit(1)).alias("surveys"), F.max("survey_publish_date").alias("last_publish_date")
    )
    spaced = F.regexp_replace("tasker_name", f"{UNICODE_SPACE}+", " ")
    name = F.lower(F.trim(spaced))
    unnamed = F.coalesce(name == "", F.lit(True))
    return (
        taskers.join(orders, "tasker_id", "left")
        .groupBy(F.when(~unnamed, name).alias("_name"), F.when(unnamed, F.col("tasker_id")).alias("_alone"))
        .agg(
            F.min(F.struct("tasker_id", "tasker_name")).alias("first"),
            F.count(F.lit(1)).alias("ids"),
            F.coalesce(F.sum("surveys"), F.lit(0)).alias("surveys"),
            F.max("last_publish_date").alias("last_publish_date"),
        )
        .select(
            F.col("first.tasker_id").alias("client_id"),
            F.col("first.tasker_name").alias("client_name"),
            "ids",
            "surveys",
            "last_publish_date",
        )
    )
