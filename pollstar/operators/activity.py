"""Counts and summaries of polling activity.

Per-survey questions are answered from the nested survey rows (one row per survey,
results as an array), so each survey counts once without a distinct and in-survey
orderings need no shuffle. Per-party questions use the exploded fact. Every
aggregation is partial on each partition before its shuffle, so hot parliaments,
institutes or clients never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _year(c: str = "survey_publish_date") -> F.Column:
    return F.year(c).alias("year")


def _month(c: str = "survey_publish_date") -> F.Column:
    return F.trunc(c, "month").alias("month")


def result_totals(nested: DataFrame) -> DataFrame:
    """Per survey: number of party results, their sum and their largest value."""
    percents = F.transform("results", lambda r: r["percent"])
    return nested.select(
        "survey_id",
        "parliament_id",
        "institute_id",
        "survey_publish_date",
        F.size("results").cast("int").alias("parties"),
        F.aggregate(percents, F.lit(0.0), lambda acc, p: acc + p).alias("total_percent"),
        F.array_max(percents).alias("max_percent"),
    )


def leader_margin(nested: DataFrame) -> DataFrame:
    """Per survey: leading party, runner-up and the lead, ordered by percent then smaller id."""
    ordered = F.sort_array(
        F.transform(
            "results",
            lambda r: F.struct(
                (-r["percent"]).alias("neg_percent"), r["party_id"].alias("party_id"), r["percent"].alias("percent")
            ),
        )
    )
    first = F.try_element_at(ordered, F.lit(1))
    second = F.when(F.size(ordered) >= 2, F.try_element_at(ordered, F.lit(2)))
    return nested.select(
        "survey_id",
        "parliament_id",
        "survey_publish_date",
        first["party_id"].alias("leader_party_id"),
        first["percent"].alias("leader_percent"),
        second["party_id"].alias("runner_up_party_id"),
        second["percent"].alias("runner_up_percent"),
        (first["percent"] - second["percent"]).alias("margin"),
    )


def rank_in_survey(nested: DataFrame) -> DataFrame:
    """Every result with its rank in its survey (1 + results strictly greater) and the survey's size."""
    ranked = F.transform(
        "results",
        lambda r: F.struct(
            r["party_id"].alias("party_id"),
            r["percent"].alias("percent"),
            (F.size(F.filter("results", lambda o: o["percent"] > r["percent"])) + 1).alias("rank"),
        ),
    )
    return nested.select(
        "survey_id", F.size("results").cast("int").alias("parties"), F.explode(ranked).alias("r")
    ).select(
        "survey_id",
        F.col("r.party_id").alias("party_id"),
        F.col("r.percent").alias("percent"),
        F.col("r.rank").cast("int").alias("rank"),
        "parties",
    )


def fieldwork_durations(nested: DataFrame, institutes: DataFrame) -> DataFrame:
    """Per institute: fieldwork length and publication lag, each survey counted once."""
    field_days = F.datediff("survey_end_date", "survey_start_date") + 1
    lag_days = F.datediff("survey_publish_date", "survey_end_date")
    stats = (
        nested.select("institute_id", field_days.alias("field_days"), lag_days.alias("lag_days"))
        .groupBy("institute_id")
        .agg(
            F.count(F.lit(1)).alias("surveys"),
            F.avg("field_days").alias("avg_field_days"),
            F.min("field_days").cast("int").alias("min_field_days"),
            F.max("field_days").cast("int").alias("max_field_days"),
            F.avg("lag_days").alias("avg_lag_days"),
        )
    )
    return stats.join(institutes, "institute_id", "left").select(
        "institute_id",
        "institute_name",
        "surveys",
        "avg_field_days",
        "min_field_days",
        "max_field_days",
        "avg_lag_days",
    )


def monthly_volume(nested: DataFrame) -> DataFrame:
    """Per publication month: surveys, result rows, parliaments, institutes and respondents."""
    return (
        nested.groupBy(_month())
        .agg(
            F.count(F.lit(1)).alias("surveys"),
            F.sum(F.size("results")).cast("bigint").alias("result_rows"),
            F.countDistinct("parliament_id").alias("parliaments"),
            F.countDistinct("institute_id").alias("institutes"),
            F.sum("total_surveyees").cast("bigint").alias("respondents"),
        )
    )


def party_presence(fact: DataFrame, parties: DataFrame) -> DataFrame:
    """Per party of the fact: parliaments, surveys, first and last poll date, mean result."""
    stats = fact.groupBy("party_id").agg(
        F.countDistinct("parliament_id").alias("parliaments"),
        F.count(F.lit(1)).alias("surveys"),
        F.min("survey_publish_date").alias("first_publish_date"),
        F.max("survey_publish_date").alias("last_publish_date"),
        F.avg("survey_result_by_percent").alias("avg_percent"),
    )
    return stats.join(parties, "party_id", "left").select(
        "party_id",
        "party_name",
        "party_shortcut",
        "parliaments",
        "surveys",
        "first_publish_date",
        "last_publish_date",
        "avg_percent",
    )


def respondents_by_parliament_year(nested: DataFrame, parliaments: DataFrame) -> DataFrame:
    """Per parliament and year: surveys and respondents, each survey's sample counted once."""
    stats = nested.groupBy("parliament_id", _year()).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum("total_surveyees").cast("bigint").alias("respondents"),
    )
    return stats.join(parliaments, "parliament_id", "left").select(
        "parliament_id",
        F.col("year").cast("int").alias("year"),
        "parliament_name",
        "surveys",
        "respondents",
        (F.col("respondents") / F.col("surveys")).alias("avg_sample"),
    )


def counts_by_institute_year(nested: DataFrame, institutes: DataFrame) -> DataFrame:
    """Per institute and year: surveys, respondents and parliaments covered."""
    stats = nested.groupBy("institute_id", _year()).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum("total_surveyees").cast("bigint").alias("respondents"),
        F.countDistinct("parliament_id").alias("parliaments"),
    )
    return stats.join(institutes, "institute_id", "left").select(
        "institute_id",
        F.col("year").cast("int").alias("year"),
        "institute_name",
        "surveys",
        "respondents",
        "parliaments",
    )


def method_mix(nested: DataFrame, methods: DataFrame) -> DataFrame:
    """Per year and method: surveys and their share of the year's surveys."""
    counts = nested.groupBy(_year(), "method_id").agg(F.count(F.lit(1)).alias("surveys"))
    year_total = F.sum("surveys").over(Window.partitionBy("year"))
    return (
        counts.withColumn("share", F.col("surveys") / year_total)
        .join(methods, "method_id", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            "method_id",
            "method_name",
            "surveys",
            "share",
        )
    )


def tasker_activity(nested: DataFrame, taskers: DataFrame) -> DataFrame:
    """Per commissioning client: surveys, institutes, parliaments and active period."""
    stats = nested.groupBy("tasker_id").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.countDistinct("institute_id").alias("institutes"),
        F.countDistinct("parliament_id").alias("parliaments"),
        F.min("survey_publish_date").alias("first_publish_date"),
        F.max("survey_publish_date").alias("last_publish_date"),
    )
    return stats.join(taskers, "tasker_id", "left").select(
        "tasker_id",
        "tasker_name",
        "surveys",
        "institutes",
        "parliaments",
        "first_publish_date",
        "last_publish_date",
    )


def institute_parliament_coverage(nested: DataFrame, institutes: DataFrame, parliaments: DataFrame) -> DataFrame:
    """Per institute and parliament polled: surveys and first and last publication."""
    stats = nested.groupBy("institute_id", "parliament_id").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.min("survey_publish_date").alias("first_publish_date"),
        F.max("survey_publish_date").alias("last_publish_date"),
    )
    return (
        stats.join(institutes, "institute_id", "left")
        .join(parliaments.select("parliament_id", "parliament_name"), "parliament_id", "left")
        .select(
            "institute_id",
            "parliament_id",
            "institute_name",
            "parliament_name",
            "surveys",
            "first_publish_date",
            "last_publish_date",
        )
    )


def share_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per parliament and party: exact result count and approximate 10th, 50th, 90th percentiles.

    ``percentile_approx`` merges fixed-size summaries per partition, so a hot group
    costs no more memory than a cold one; ``accuracy`` 10000 keeps the rank error
    under 0.01 % of the group.
    """
    q = F.percentile_approx("survey_result_by_percent", [0.1, 0.5, 0.9], accuracy)
    return (
        fact.groupBy("parliament_id", "party_id")
        .agg(F.count(F.lit(1)).alias("results"), q.alias("q"))
        .select(
            "parliament_id",
            "party_id",
            "results",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def distinct_taskers_approx(nested: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per institute and year: exact surveys and a HyperLogLog++ estimate of distinct clients."""
    return nested.groupBy("institute_id", _year()).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.approx_count_distinct("tasker_id", relative_sd).alias("taskers"),
    ).select("institute_id", F.col("year").cast("int").alias("year"), "surveys", "taskers")


def drilldown_rollup(fact: DataFrame, nested: DataFrame) -> DataFrame:
    """Totals at four levels: all, parliament, parliament and party, and those per year.

    The fact is reduced once to (parliament, party, year) counts and sums and rolled
    up from there; a result row is one survey within a (parliament, party) group, so
    distinct surveys are only counted (from the survey rows) at the two upper levels.
    """
    base = fact.groupBy("parliament_id", "party_id", _year()).agg(
        F.count(F.lit(1)).alias("n"), F.sum("survey_result_by_percent").alias("s")
    )
    rolled = (
        base.rollup("parliament_id", "party_id", "year")
        .agg(F.sum("n").alias("result_rows"), F.sum("s").alias("s"), F.grouping_id().alias("g"))
        .withColumn(
            "level",
            F.when(F.col("g") == 0, 3).when(F.col("g") == 1, 2).when(F.col("g") == 3, 1).otherwise(0),
        )
    )
    survey_counts = (
        nested.groupBy("parliament_id")
        .agg(F.count(F.lit(1)).alias("_surveys"))
        .withColumn("_level", F.lit(1))
        .unionByName(
            nested.agg(F.count(F.lit(1)).alias("_surveys"))
            .withColumn("parliament_id", F.lit(None).cast("bigint"))
            .withColumn("_level", F.lit(0))
        )
        .withColumnRenamed("parliament_id", "_pid")
    )
    out = rolled.join(
        survey_counts,
        (F.col("level") == F.col("_level")) & F.col("parliament_id").eqNullSafe(F.col("_pid")),
        "left",
    )
    surveys = F.when(F.col("level") >= 2, F.col("result_rows")).otherwise(F.col("_surveys"))
    return out.select(
        F.col("level").cast("int").alias("level"),
        "parliament_id",
        "party_id",
        F.col("year").cast("int").alias("year"),
        F.col("result_rows").cast("bigint").alias("result_rows"),
        surveys.cast("bigint").alias("surveys"),
        (F.col("s") / F.col("result_rows")).alias("avg_percent"),
    )


def party_monthly_average(fact: DataFrame) -> DataFrame:
    """Per parliament, party and month: surveys, mean, min and max result (surveys weigh equally)."""
    return fact.groupBy("parliament_id", "party_id", _month()).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg("survey_result_by_percent").alias("avg_percent"),
        F.min("survey_result_by_percent").alias("min_percent"),
        F.max("survey_result_by_percent").alias("max_percent"),
    )


def sample_weighted_average(fact: DataFrame) -> DataFrame:
    """Per parliament, party and month: results weighted by each survey's respondents."""
    stats = fact.groupBy("parliament_id", "party_id", _month()).agg(
        F.sum("total_surveyees").cast("bigint").alias("respondents"),
        F.sum(F.col("survey_result_by_percent") * F.col("total_surveyees")).alias("_weighted"),
        F.count(F.lit(1)).alias("surveys"),
    )
    return stats.select(
        "parliament_id",
        "party_id",
        "month",
        "respondents",
        F.when(F.col("respondents") != 0, F.col("_weighted") / F.col("respondents")).alias("weighted_percent"),
        "surveys",
    )

