"""Which current survey entries can be loaded, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollstar.functions.parsing import calendar_date, integer_text, keep_rows, with_result_members


def with_members(latest: DataFrame) -> DataFrame:
    """Adds ``members`` (parsed ``Results``, see :func:`with_result_members`)."""
    return with_result_members(latest, "Results", "members")


def has_results(members: Column | None = None) -> Column:
    """True when ``members`` (default: the ``members`` column) holds at least one result."""
    members = F.col("members") if members is None else members
    return F.coalesce(F.size(members) > 0, F.lit(False))


def rejection_reason() -> Column:
    """Reason an entry with parsed ``members`` cannot be loaded; null if it can.

    ``Results`` that is present but not a JSON object always fails. Null or ``{}``
    never fails: the entry simply has no results. With results, every id, the sample
    size, the three dates and every member must parse. The first failed rule is named.
    """
    members = F.col("members")
    text_checks = [
        (integer_text("entry_key").isNull(), "entry_key is not an integer"),
        (integer_text("Surveyed_Persons", "int").isNull(), "Surveyed_Persons is not a 32-bit integer"),
        (integer_text("Parliament_ID").isNull(), "Parliament_ID is not an integer"),
        (integer_text("Institute_ID").isNull(), "Institute_ID is not an integer"),
        (integer_text("Tasker_ID").isNull(), "Tasker_ID is not an integer"),
        (integer_text("Method_ID").isNull(), "Method_ID is not an integer"),
        (F.col("Survey_Period").isNull(), "Survey_Period is missing"),
        (calendar_date("Date").isNull(), "Date is not a yyyy-MM-dd calendar date"),
        (calendar_date("Survey_Period.Date_Start").isNull(), "Date_Start is not a yyyy-MM-dd calendar date"),
        (calendar_date("Survey_Period.Date_End").isNull(), "Date_End is not a yyyy-MM-dd calendar date"),
        (
            F.exists(members, lambda m: m["party_id"].isNull()),
            "a Results member name is not an integer",
        ),
        (
            F.exists(members, lambda m: m["percent"].isNull()),
            "a Results member value is not a number",
        ),
    ]
    reason = F.lit(None).cast("string")
    for failed, text in reversed(text_checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    not_object = F.col("Results").isNotNull() & members.isNull()
    return F.when(not_object, F.lit("Results is not a JSON object")).when(has_results(members), reason)


def with_rejection(latest: DataFrame) -> DataFrame:
    """Adds ``members`` and ``reason`` (null for loadable entries)."""
    return with_members(latest).withColumn("reason", rejection_reason())


def rejected_entries(latest: DataFrame) -> DataFrame:
    """The load's quarantine: ``entry_key, landed_at, reason`` of every entry that cannot load."""
    return rejected_from_checked(with_rejection(latest))


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    """:func:`rejected_entries` of entries that already carry ``members`` and ``reason``."""
    return keep_rows(checked, F.col("reason").isNotNull(), ["entry_key", "landed_at", "reason"])
