"""Current standings: latest polls per institute and the poll of polls built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_institute(nested: DataFrame) -> DataFrame:
    """Each institute's latest survey per parliament (latest day, then greatest id), nested.

    ``row_number() = 1`` is cut per partition before the shuffle, so a busy
    institute sends at most one survey per partition.
    """
    w = Window.partitionBy("parliament_id", "institute_id").orderBy(
        F.col("survey_publish_date").desc(), F.col("survey_id").desc()
    )
    return nested.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_poll_results(nested: DataFrame) -> DataFrame:
    """Every party result of each institute's latest survey per parliament."""
    return latest_per_institute(nested).select(
        "parliament_id", "institute_id", "survey_id", "survey_publish_date", F.explode("results").alias("r")
    ).select(
        "parliament_id",
        "institute_id",
        "survey_id",
        "survey_publish_date",
        F.col("r.party_id").alias("party_id"),
        F.col("r.percent").alias("percent"),
    )


def current_standings(nested: DataFrame, parties: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Per parliament and party: mean, min and max over institutes' latest recent polls.

    A latest poll counts when it is at most ``max_age_days`` older than the
    parliament's latest poll; a poll without the party does not count as zero.
    """
    latest = latest_per_institute(nested).withColumn(
        "as_of_date", F.max("survey_publish_date").over(Window.partitionBy("parliament_id"))
    )
    recent = latest.where(F.col("survey_publish_date") >= F.date_sub("as_of_date", max_age_days))
    results = recent.select("parliament_id", "as_of_date", F.explode("results").alias("r"))
    stats = results.groupBy("parliament_id", F.col("r.party_id").alias("party_id")).agg(
        F.count(F.lit(1)).alias("institutes"),
        F.avg("r.percent").alias("avg_percent"),
        F.min("r.percent").alias("min_percent"),
        F.max("r.percent").alias("max_percent"),
        F.max("as_of_date").alias("as_of_date"),
    )
    return stats.join(parties.select("party_id", "party_name"), "party_id", "left").select(
        "parliament_id",
        "party_id",
        "party_name",
        "institutes",
        "avg_percent",
        "min_percent",
        "max_percent",
        "as_of_date",
    )


def poll_of_polls_daily(nested: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Per parliament, calendar day and party: mean over every institute's latest poll of that day.

    For each day from a parliament's first to its last poll, an institute counts with
    its latest poll published on or before the day and at most ``max_age_days`` before
    it. The latest poll of each (parliament, institute, day) is cut per partition
    before the shuffle; it then stands for the days until the institute's next polling
    day, its age limit or the parliament's last day. Rows are bounded by the time span
    times the institutes and parties, whatever the number of polls.
    """
    in_day = Window.partitionBy("parliament_id", "institute_id", "survey_publish_date").orderBy(
        F.col("survey_id").desc()
    )
    day_latest = (
        nested.withColumn("_rn", F.row_number().over(in_day))
        .where(F.col("_rn") == 1)
        .select("parliament_id", "institute_id", F.col("survey_publish_date").alias("day"), "results")
    )
    following = Window.partitionBy("parliament_id", "institute_id").orderBy("day")
    parliament = Window.partitionBy("parliament_id")
    spans = day_latest.select(
        "parliament_id",
        "results",
        "day",
        F.least(
            F.date_sub(F.lead("day").over(following), 1),
            F.date_add("day", max_age_days),
            F.max("day").over(parliament),
        ).alias("_until"),
        F.max("day").over(parliament).alias("_last"),
    ).select(
        "parliament_id",
        "results",
        F.explode(F.sequence("day", F.coalesce("_until", F.least(F.date_add("day", max_age_days), "_last")))).alias("d"),
    )
    return (
        spans.select("parliament_id", "d", F.explode("results").alias("r"))
        .groupBy("parliament_id", F.col("d").alias("day"), F.col("r.party_id").alias("party_id"))
        .agg(F.count(F.lit(1)).alias("institutes"), F.avg("r.percent").alias("avg_percent"))
    )


def top_parties(fact: DataFrame, parties: DataFrame, window_days: int = 90, k: int = 3) -> DataFrame:
    """The ``k`` parties with the highest mean result over each parliament's last ``window_days``.

    Ranks compare decimal means, which do not depend on the order in which rows are added up.
    """
    last = fact.groupBy("parliament_id").agg(F.max("survey_publish_date").alias("_last_day"))
    recent = fact.join(last, "parliament_id").where(
        F.col("survey_publish_date") >= F.date_sub("_last_day", window_days - 1)
    )
    means = recent.groupBy("parliament_id", "party_id").agg(
        F.avg("survey_result_by_percent").alias("avg_percent"),
        F.avg(F.col("survey_result_by_percent").try_cast("decimal(28,10)")).alias("_exact"),
        F.count(F.lit(1)).alias("surveys"),
    )
    w = Window.partitionBy("parliament_id").orderBy(F.col("_exact").desc(), F.col("party_id").asc())
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(parties.select("party_id", "party_name"), "party_id", "left").select(
        "parliament_id", "rank", "party_id", "party_name", "avg_percent", "surveys"
    )


def party_labels(parties: DataFrame) -> DataFrame:
    """A column label per party: its shortcut, or ``party_<id>`` when blank.

    Column names ignore case, so ids are added to labels that differ only in case, and
    to labels that equal one of the report's own columns.
    """
    base = F.when(
        F.coalesce(F.length(F.trim("party_shortcut")), F.lit(0)) > 0, F.trim("party_shortcut")
    ).otherwise(F.concat(F.lit("party_"), F.col("party_id").cast("string")))
    labelled = parties.select("party_id", base.alias("_label"))
    column = F.lower("_label")
    taken = (F.count(F.lit(1)).over(Window.partitionBy(column)) > 1) | column.isin("parliament_id", "as_of_date")
    return labelled.select(
        "party_id",
        F.when(taken, F.concat("_label", F.lit("_"), F.col("party_id").cast("string")))
        .otherwise(F.col("_label"))
        .alias("label"),
    )


def standings_wide(standings: DataFrame, parties: DataFrame) -> DataFrame:
    """Current standings with one row per parliament and one mean-result column per party label."""
    labels = party_labels(parties)
    labelled = standings.join(labels, "party_id", "left").withColumn(
        "label",
        F.coalesce("label", F.concat(F.lit("party_"), F.col("party_id").cast("string"))),
    )
    return labelled.groupBy("parliament_id", "as_of_date").pivot("label").agg(F.first("avg_percent"))


def leading_periods(daily: DataFrame, parties: DataFrame) -> DataFrame:
    """Unbroken periods in which one party is first in a parliament's daily poll of polls.

    Means are compared to six decimals, and ties go to the smaller party id. Party id 0 stands for several
    parties and never leads. Days of one leader belong together as long as none is missing between them: then
    the day and the leader's count of days so far grow alike.
    """
    first = F.max(F.struct(F.round("avg_percent", 6).alias("rounded"), (-F.col("party_id")).alias("minus_id"), "avg_percent"))
    leaders = daily.where(F.col("party_id") != 0).groupBy("parliament_id", "day").agg(first.alias("first"))
    leaders = leaders.select("parliament_id", "day", (-F.col("first.minus_id")).alias("party_id"), "first.avg_percent")
    so_far = F.row_number().over(Window.partitionBy("parliament_id", "party_id").orderBy("day"))
    periods = leaders.withColumn("period", F.unix_date("day") - so_far).groupBy("parliament_id", "party_id", "period").agg(
        F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.count("*").cast("int").alias("days"), F.avg("avg_percent").alias("avg_percent")
    )
    return periods.join(parties.select("party_id", "party_name"), "party_id", "left").select(
        "parliament_id", "from_day", "to_day", "party_id", "party_name", "days", "avg_percent"
    )
