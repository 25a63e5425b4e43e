"""The trusted poll fact and the per-survey view it is unnested from.

``surveys_nested`` keeps one typed row per loadable survey with its results as an
array, so analytics that work per survey (leader, rank, totals, sample sizes) need
no shuffle; ``fact_rows`` explodes that array into the one-row-per-result fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollstar.functions.parsing import calendar_date, each_member, integer_text, keep_rows, with_member_occurrences
from pollstar.operators.validation import has_results, with_members, with_rejection
from pollstar.schemas import FACT_COLUMNS

SURVEY_COLUMNS = (
    "survey_id",
    "institute_id",
    "parliament_id",
    "method_id",
    "tasker_id",
    "survey_publish_date",
    "survey_start_date",
    "survey_end_date",
    "total_surveyees",
)


def surveys_nested(latest: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per loadable survey, with ``results: array<struct<party_id, percent>>``.

    Entries that fail validation, and entries without results, are left out. ``extra``
    columns are passed on as they are.
    """
    return nested_from_checked(with_rejection(latest), extra)


def typed_survey() -> list[Column]:
    """The typed survey columns and ``results`` of entries that carry ``members``.

    They are meant for loadable entries; others have nulls where a text breaks its rule.
    """
    return [
        integer_text("entry_key").alias("survey_id"),
        integer_text("Institute_ID").alias("institute_id"),
        integer_text("Parliament_ID").alias("parliament_id"),
        integer_text("Method_ID").alias("method_id"),
        integer_text("Tasker_ID").alias("tasker_id"),
        calendar_date("Date").alias("survey_publish_date"),
        calendar_date("Survey_Period.Date_Start").alias("survey_start_date"),
        calendar_date("Survey_Period.Date_End").alias("survey_end_date"),
        integer_text("Surveyed_Persons", "int").alias("total_surveyees"),
        F.transform(
            "members", lambda m: F.struct(m["party_id"].alias("party_id"), m["percent"].alias("percent"))
        ).alias("results"),
    ]


def nested_from_checked(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """:func:`surveys_nested` of entries that already carry ``members`` and ``reason``."""
    loadable = F.col("reason").isNull() & has_results()
    return keep_rows(checked, loadable, [*typed_survey(), *extra])


def fact_rows(nested: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per survey and party result, in the trusted fact's column order, then ``extra``."""
    return nested.select(*SURVEY_COLUMNS, *extra, F.explode("results").alias("r")).select(
        "survey_id",
        F.col("r.party_id").alias("party_id"),
        "institute_id",
        "parliament_id",
        "method_id",
        "tasker_id",
        F.col("r.percent").alias("survey_result_by_percent"),
        "survey_publish_date",
        "survey_start_date",
        "survey_end_date",
        "total_surveyees",
        *extra,
    ).select(*FACT_COLUMNS, *extra)


def unnested_results(latest: DataFrame) -> DataFrame:
    """One row per entry and distinct ``Results`` member name, other fields unchecked.

    ``party_key`` is the member name as written, ``percent`` its kept (last) value
    as a double or null if not numeric, ``members`` the number of distinct names.
    """
    parsed = with_members(latest.select("entry_key", "Results"))
    return parsed.select(
        "entry_key",
        F.size("members").alias("members"),
        each_member().alias("m"),
    ).select(
        "entry_key",
        F.col("m.party_key").alias("party_key"),
        F.col("m.percent").alias("percent"),
        F.col("members").cast("int").alias("members"),
    )


def repeated_members(latest: DataFrame) -> DataFrame:
    """``Results`` member names that occur more than once in their object.

    Shows how often the name occurs, the value the load keeps (the last) and how
    many earlier values it drops.
    """
    parsed = with_member_occurrences(latest.select("entry_key", "Results"))
    return (
        parsed.select("entry_key", each_member().alias("m"))
        .where(F.col("m.occurrences") > 1)
        .select(
            "entry_key",
            F.col("m.party_key").alias("party_key"),
            F.col("m.occurrences").cast("int").alias("occurrences"),
            F.col("m.percent").alias("kept_percent"),
            (F.col("m.occurrences") - 1).cast("int").alias("dropped_values"),
        )
    )
