"""Data-quality audits of the landed entries, the dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.functions.parsing import UNICODE_SPACE, calendar_date
from pollstar.operators.dimensions import DIMENSIONS
from pollstar.operators.validation import has_results, with_rejection
from pollstar.schemas import SURVEY_ENTRY_COLUMNS


def relanded_entries(survey_entries: DataFrame) -> DataFrame:
    """Survey keys landed more than once: copies, landings, first and last, and whether content changed.

    Content is every column but ``landed_at``, compared as one struct, so two nulls
    count as equal. Distinct counts are hash aggregations that merge copies on every
    partition before the shuffle.
    """
    content = F.struct(*[c for c in SURVEY_ENTRY_COLUMNS if c not in ("entry_key", "landed_at")])
    grouped = survey_entries.groupBy("entry_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct(content).alias("_versions"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "entry_key",
        "copies",
        "landings",
        "first_landed_at",
        "last_landed_at",
        (F.col("_versions") > 1).alias("changed"),
    )


# Label problems that break display or matching: (issue, test on a non-null label).
LABEL_ISSUES = (
    ("empty", lambda v: F.length(v) == 0),
    ("outer_space", lambda v: v.rlike(f"^{UNICODE_SPACE}|{UNICODE_SPACE}$")),
    ("line_break", lambda v: v.rlike(r"[\n\r]")),
    ("na", lambda v: v == F.lit("NA")),
)


def label_issues(dims: dict[str, DataFrame]) -> DataFrame:
    """One row per dimension label and issue: null, empty, outer white space, line break, ``NA``.

    ``dims`` maps a dimension name of :data:`DIMENSIONS` to its table.
    """
    parts = []
    for name, dim in dims.items():
        id_column, labels = DIMENSIONS[name]
        for label in labels.values():
            value = F.col(label)
            issues = F.array_compact(
                F.array(
                    F.when(value.isNull(), F.lit("null")),
                    *[F.when(value.isNotNull() & test(value), F.lit(issue)) for issue, test in LABEL_ISSUES],
                )
            )
            parts.append(
                dim.select(
                    F.lit(name).alias("table_name"),
                    F.col(id_column).alias("id"),
                    F.lit(label).alias("column_name"),
                    F.explode(issues).alias("issue"),
                    value.alias("value"),
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_content(nested: DataFrame) -> DataFrame:
    """Surveys whose content equals another survey's, with the group's smallest id and size.

    Content is the survey's ids, dates and sample size plus its set of (party, percent)
    results, sorted so that member order does not matter. Groups are counted with a
    partial aggregation, so a group of many copies is cut down on every partition
    before the shuffle; only groups of two or more are joined back to their surveys.
    """
    content_columns = [
        "parliament_id",
        "institute_id",
        "tasker_id",
        "method_id",
        "survey_publish_date",
        "survey_start_date",
        "survey_end_date",
        "total_surveyees",
    ]
    keyed = nested.select(
        "survey_id",
        *content_columns,
        F.array_sort(
            F.transform(
                "results",
                lambda r: F.struct(r["party_id"].alias("party_id"), r["percent"].alias("percent")),
            )
        ).alias("result_set"),
    )
    key = [*content_columns, "result_set"]
    groups = (
        keyed.groupBy(*key)
        .agg(F.min("survey_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    joined = keyed.join(groups, [keyed[c].eqNullSafe(groups[c]) for c in key], "inner")
    return joined.select(keyed["survey_id"], "group_id", "group_size")


def landing_latency(survey_entries: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landing day: rows, keys, rows with a valid publication date, late rows and the largest delay."""
    published = calendar_date("Date")
    landed = F.to_date("landed_at")
    delay = F.datediff(landed, published)
    return (
        survey_entries.select(landed.alias("landing_date"), "entry_key", delay.alias("delay"), published.alias("pub"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("entry_key").alias("keys"),
            F.count("pub").alias("dated"),
            F.count(F.when(F.col("delay") > late_after_days, True)).alias("late"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


def load_accounting(entries: dict[str, DataFrame], survey_table: str, latest: DataFrame) -> DataFrame:
    """Rows read and distinct keys per entry table; for surveys also kept, invalid, empty and fact rows.

    Each count is a one-row aggregate; they are stacked and folded per table name by a
    grouped aggregation, so no join is needed to put them side by side.
    """
    extra = ["latest_kept", "invalid", "no_results", "fact_rows"]
    parts = []
    for name, df in entries.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.countDistinct("entry_key").alias("distinct_keys"),
            ).select(F.lit(name).alias("table_name"), "*", *[F.lit(None).cast("bigint").alias(c) for c in extra])
        )
    checked = with_rejection(latest)
    valid = F.col("reason").isNull()
    parts.append(
        checked.agg(
            F.count(F.lit(1)).alias("latest_kept"),
            F.count(F.when(~valid, True)).alias("invalid"),
            F.count(F.when(valid & ~has_results(), True)).alias("no_results"),
            F.coalesce(F.sum(F.when(valid & has_results(), F.size("members"))), F.lit(0)).cast("bigint").alias("fact_rows"),
        ).select(
            F.lit(survey_table).alias("table_name"),
            F.lit(None).cast("bigint").alias("rows_read"),
            F.lit(None).cast("bigint").alias("distinct_keys"),
            *extra,
        )
    )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    columns = ["rows_read", "distinct_keys", *extra]
    return stacked.groupBy("table_name").agg(*[F.max(c).alias(c) for c in columns])
