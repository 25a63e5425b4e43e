"""Time series of party results: rolling means, trends, changes and house effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIED = 1e-6  # costs of divisions into periods that count as equal


def rolling_average(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Per parliament, polling day d and party: results and mean over days ``d - W + 1 .. d``.

    The as-of days of a parliament are the days it was polled. The fact is first
    reduced to one (count, sum) per parliament, party and day; each such row is then
    spread over the W as-of days it falls into and matched against the parliament's
    polling days. Both tables are bounded by the time span, not by the number of polls,
    and the spread is W rows per daily row.
    """
    daily = fact.groupBy("parliament_id", "party_id", F.col("survey_publish_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("survey_result_by_percent").alias("s")
    )
    polled_days = daily.select("parliament_id", F.col("day").alias("as_of_date")).distinct()
    spread = daily.select(
        "parliament_id",
        "party_id",
        "n",
        "s",
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("as_of_date"),
    )
    return (
        spread.join(polled_days, ["parliament_id", "as_of_date"], "inner")
        .groupBy("parliament_id", "party_id", "as_of_date")
        .agg(F.sum("n").alias("surveys"), (F.sum("s") / F.sum("n")).alias("avg_percent"))
    )


def _parliament_last_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("parliament_id").agg(F.max("survey_publish_date").alias("_last_day"))


def trend_slope(fact: DataFrame, window_days: int = 180) -> DataFrame:
    """Per parliament and party: least-squares slope of results over the last ``window_days``.

    The slope is per 30 days against the publication day number; null when all
    results share one day. Only groups with at least two results are reported.
    """
    recent = fact.join(_parliament_last_day(fact), "parliament_id").where(
        F.col("survey_publish_date") >= F.date_sub("_last_day", window_days - 1)
    )
    return (
        recent.groupBy("parliament_id", "party_id")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.avg("survey_result_by_percent").alias("avg_percent"),
            (F.regr_slope("survey_result_by_percent", F.unix_date("survey_publish_date").cast("double")) * 30).alias(
                "slope_per_30_days"
            ),
        )
        .where(F.col("results") >= 2)
    )


def change_vs_previous(nested: DataFrame) -> DataFrame:
    """Each result against the same party's result in the institute's previous poll.

    Polls of one parliament and institute are ordered by day, then survey id. One
    institute in one parliament can hold a large share of all polls, so the order is
    not taken in one window over that pair: a window per (parliament, institute, day)
    finds the previous poll within a day, and the last poll of every polling day --
    a table bounded by the time span -- supplies the previous poll of each day's first.
    """
    surveys = nested.select(
        "survey_id", "parliament_id", "institute_id", F.col("survey_publish_date").alias("day"), "results"
    )
    in_day = Window.partitionBy("parliament_id", "institute_id", "day").orderBy("survey_id")
    marked = (
        surveys.withColumn("_prev_id", F.lag("survey_id").over(in_day))
        .withColumn("_prev_results", F.lag("results").over(in_day))
        .withColumn("_last_of_day", F.lead("survey_id").over(in_day).isNull())
    )
    across_days = Window.partitionBy("parliament_id", "institute_id").orderBy("day")
    day_ends = marked.where("_last_of_day").select(
        "parliament_id",
        "institute_id",
        "day",
        F.lag("survey_id").over(across_days).alias("_day_prev_id"),
        F.lag("results").over(across_days).alias("_day_prev_results"),
    )
    linked = marked.join(day_ends, ["parliament_id", "institute_id", "day"], "left")
    first_in_day = F.col("_prev_id").isNull()
    prev_id = F.when(first_in_day, F.col("_day_prev_id")).otherwise(F.col("_prev_id"))
    prev_results = F.when(first_in_day, F.col("_day_prev_results")).otherwise(F.col("_prev_results"))
    rows = linked.select(
        "survey_id",
        "parliament_id",
        "institute_id",
        prev_id.alias("previous_survey_id"),
        prev_results.alias("prev_results"),
        F.explode("results").alias("r"),
    )
    previous = F.try_element_at(
        F.filter("prev_results", lambda o: o["party_id"] == F.col("r.party_id")), F.lit(1)
    )["percent"]
    return rows.select(
        "survey_id",
        F.col("r.party_id").alias("party_id"),
        "parliament_id",
        "institute_id",
        F.col("r.percent").alias("percent"),
        "previous_survey_id",
        previous.alias("previous_percent"),
        (F.col("r.percent") - previous).alias("change"),
    )


def house_effect(fact: DataFrame, institutes: DataFrame) -> DataFrame:
    """Per institute, parliament and party: mean distance of its results from other institutes'.

    The reference of a result is the mean of the other institutes' results for the
    same parliament, party and month. Sums and counts per (parliament, party, month,
    institute) give every reference without revisiting single results.
    """
    month = F.trunc("survey_publish_date", "month").alias("month")
    per_institute = fact.groupBy("parliament_id", "party_id", month, "institute_id").agg(
        F.sum("survey_result_by_percent").alias("s"), F.count(F.lit(1)).alias("c")
    )
    cell = Window.partitionBy("parliament_id", "party_id", "month")
    others_n = F.sum("c").over(cell) - F.col("c")
    others_s = F.sum("s").over(cell) - F.col("s")
    with_ref = per_institute.select(
        "parliament_id",
        "party_id",
        "institute_id",
        "s",
        "c",
        F.when(others_n > 0, others_s / others_n).alias("reference"),
    ).where(F.col("reference").isNotNull())
    effects = with_ref.groupBy("institute_id", "parliament_id", "party_id").agg(
        F.sum("c").alias("results"),
        (F.sum(F.col("s") - F.col("c") * F.col("reference")) / F.sum("c")).alias("house_effect"),
    )
    return effects.join(institutes, "institute_id", "left").select(
        "institute_id", "parliament_id", "party_id", "institute_name", "results", "house_effect"
    )


def house_adjusted_trend(fact: DataFrame, shrinkage: float = 1.0) -> DataFrame:
    """Monthly level of each party per parliament, cleaned of the institutes' lasting tendencies.

    A result is taken as the level of its month plus an effect of its institute. Levels and
    effects minimise the squared errors plus ``shrinkage`` (above 0) times the squared
    effects, so an institute with few polls is moved little. Results are first reduced to
    one count and sum per month and institute; one party's task then holds at most months
    times institutes rows, however many polls there are.
    """
    if shrinkage <= 0:
        raise ValueError("shrinkage must be above 0")
    cells = fact.groupBy(
        "parliament_id", "party_id", F.trunc("survey_publish_date", "month").alias("month"), "institute_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("survey_result_by_percent").alias("total"))

    def levels(party: pd.DataFrame) -> pd.DataFrame:
        institute, institutes = pd.factorize(party["institute_id"], use_na_sentinel=False)
        party = party.assign(institute=institute)
        # With every month at its best level for given effects, only the effects are unknown.
        left = shrinkage * np.eye(len(institutes))
        right = np.zeros(len(institutes))
        months = [(month, *(g[c].to_numpy() for c in ("institute", "n", "total"))) for month, g in party.groupby("month")]
        for _, i, n, total in months:
            left[i, i] += n
            left[np.ix_(i, i)] -= np.outer(n, n) / n.sum()
            right[i] += total - n * (total.sum() / n.sum())
        effects = np.linalg.solve(left, right)
        rows = [(month, n.sum(), (total.sum() - n @ effects[i]) / n.sum()) for month, i, n, total in months]
        out = pd.DataFrame(rows, columns=["month", "results", "adjusted_percent"])
        return out.assign(parliament_id=party["parliament_id"].iloc[0], party_id=party["party_id"].iloc[0])

    return cells.groupBy("parliament_id", "party_id").applyInPandas(
        levels, "parliament_id bigint, party_id bigint, month date, results bigint, adjusted_percent double"
    )


def party_comovement(monthly: DataFrame, least_months: int = 3) -> DataFrame:
    """Correlation of the monthly changes of every two parties of a parliament.

    ``monthly`` has one row per parliament, party and month, so pairs are bounded by the parties and the
    time span, not by polls. A party whose changes are all equal, to six decimals, correlates with none.
    """
    before = monthly.select("parliament_id", "party_id", F.add_months("month", 1).alias("month"), F.col("avg_percent").alias("before"))
    changes = monthly.join(before, ["parliament_id", "party_id", "month"]).select(
        "parliament_id", "month", "party_id", (F.col("avg_percent") - F.col("before")).alias("change")
    )
    a, b = (changes.select("parliament_id", "month", F.col("party_id").alias(f"party_{x}"), F.col("change").alias(x)) for x in "ab")
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    moves = [F.min(F.round(x, 6)) < F.max(F.round(x, 6)) for x in "ab"]
    return (
        a.join(b, ["parliament_id", "month"]).where("party_a < party_b").groupBy("parliament_id", "party_a", "party_b")
        .agg(F.count("*").alias("months"), F.when(moves[0] & moves[1], correlation).alias("correlation"))
        .where(F.col("months") >= least_months)
    )


def outliers(fact: DataFrame, window_days: int = 14, least_score: float = 3.0) -> DataFrame:
    """Results further from other institutes' than their number of respondents explains.

    The reference of a result is the mean of the other institutes' results for the party in the parliament,
    published at most ``window_days`` earlier or later; the score is the distance in sampling errors of
    a poll of that size. Results are first reduced to one count and sum per institute and day. Running
    totals of these give every reference, so no two results meet. Sums are exact decimals, as a
    reference of 0 has no sampling error. Results without a reference, or with one that is not between 0
    and 100, and polls without respondents are not judged.
    """
    party = ["parliament_id", "party_id"]
    percent = F.col("survey_result_by_percent")
    cells = fact.groupBy(*party, "institute_id", "survey_publish_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(percent.try_cast("decimal(28,9)")).alias("total")
    )
    day = F.unix_date("survey_publish_date")

    def around(column: str, *keys: str) -> Column:
        """The column's sum over all days near the row's."""
        line = Window.partitionBy(*keys).orderBy(day)
        until = F.sum(column).over(line.rangeBetween(Window.unboundedPreceding, window_days))
        before = F.sum(column).over(line.rangeBetween(Window.unboundedPreceding, -window_days - 1))
        return until - F.coalesce(before, F.lit(0))

    others = {x: around(x, *party) - around(x, *party, "institute_id") for x in ("n", "total")}
    references = cells.select(
        *party, "institute_id", "survey_publish_date", others["n"].alias("others"), others["total"].cast("double").alias("others_total")
    ).where(F.col("others") > 0)
    references = references.withColumn("reference", F.col("others_total") / F.col("others")).where("reference > 0 and reference < 100")
    error = F.sqrt(F.col("reference") * (100 - F.col("reference")) / F.col("total_surveyees"))
    return (
        fact.where(F.col("total_surveyees") > 0)
        .join(references, [*party, "institute_id", "survey_publish_date"])
        .select(
            "survey_id", "party_id", "parliament_id", "institute_id", "survey_publish_date", "total_surveyees",
            percent.alias("percent"), "reference", ((percent - F.col("reference")) / error).alias("score"),
        )
        .where(F.abs("score") > least_score)
    )


def steady_periods(values: np.ndarray, penalty: float) -> list[int]:
    """Where each period of steady ``values`` begins, and the end of the last.

    The periods have the least sum of squared distances to their means plus ``penalty`` for each. Of
    divisions within :data:`TIED` of it, the one with the fewest periods counts, then the one whose first
    differing period is shorter.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    begin, end = np.arange(n)[:, None], np.arange(n + 1)[None, :]
    length = end - begin
    spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / np.maximum(length, 1)
    cost = np.where(length > 0, np.maximum(spread, 0) + penalty, np.inf)
    least = np.zeros(n + 1)  # of all divisions of the values from each place on
    for k in range(n - 1, -1, -1):
        least[k] = (cost[k, k + 1 :] + least[k + 1 :]).min()
    limit = least[0] + TIED
    rest = [np.append(np.full(n, np.inf), 0.0)]  # the same with 0, 1, 2 ... periods
    while rest[-1][0] > limit:
        rest.append(np.append((cost + rest[-1]).min(axis=1), np.inf))
    bounds, spent = [0], 0.0
    for left in rest[-2::-1]:
        at = bounds[-1]
        bounds.append(int(np.argmax(spent + cost[at] + left <= limit)))
        spent += cost[at, bounds[-1]]
    return bounds


def turning_points(monthly: DataFrame, penalty: float = 25.0) -> DataFrame:
    """Periods of steady support per parliament and party, with the change from one to the next.

    ``monthly`` has one row per parliament, party and month, so a party's task holds one row per month
    however many polls there are. Months without a row are skipped.
    """

    def periods(party: pd.DataFrame) -> pd.DataFrame:
        party = party.sort_values("month")
        values, months = party["avg_percent"].to_numpy(float), party["month"].to_numpy()
        bounds = np.array(steady_periods(values, penalty))
        begin, end = bounds[:-1], bounds[1:]
        level = np.array([values[a:b].mean() for a, b in zip(begin, end, strict=True)])
        first = party.iloc[0]
        return pd.DataFrame({
            "parliament_id": first["parliament_id"], "party_id": first["party_id"], "from_month": months[begin], "to_month": months[end - 1],
            "months": end - begin, "level": level, "change": [None, *np.diff(level)],
        })

    return monthly.select("parliament_id", "party_id", "month", "avg_percent").groupBy("parliament_id", "party_id").applyInPandas(
        periods, "parliament_id bigint, party_id bigint, from_month date, to_month date, months int, level double, change double"
    )
