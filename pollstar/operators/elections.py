"""Polls against elections: projected seats, majorities, swing and the institutes' accuracy.

``parliament_seats`` and ``election_results`` are small tables that do not grow with
the polls; the standings have one row per parliament and party. Only
:func:`institute_accuracy` reads every poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OTHERS = 0  # the party id that stands for all parties not listed
VOTE_UNITS = 1_000_000  # votes are compared as whole millionths of a percentage point
LOW_BITS = 12  # coalitions are listed in blocks of 2 ** LOW_BITS


def seat_projection(standings: DataFrame, parliament_seats: DataFrame) -> DataFrame:
    """Seats of each party in ``standings`` by its parliament's size, threshold and seat method.

    Every party above the threshold makes claims: one per seat it could win under a
    highest-quotient method (vote / (2n + 1) or vote / (n + 1)), or one for its fraction
    under the largest-remainder method, which first gives each party its whole quota.
    The strongest claims get the open seats; ties go to the greater vote, then to the
    smaller party id. Quotients of whole numbers of this size order exactly as doubles.
    """
    parliament = Window.partitionBy("parliament_id")
    exact = "decimal(18,6)"
    voted = (
        standings.select("parliament_id", "party_id", "party_name", "avg_percent")
        .join(parliament_seats.withColumnRenamed("seats", "size"), "parliament_id")
        .withColumn("vote", (F.round("avg_percent", 6).cast(exact) * VOTE_UNITS).cast("bigint"))
        .withColumn(
            "shares",
            (F.col("party_id") != OTHERS)
            & (F.col("vote") > 0)
            & (F.col("vote") >= (F.col("threshold_percent").cast(exact) * VOTE_UNITS).cast("bigint")),
        )
        .withColumn("by_quota", F.col("shares") & (F.col("seat_method") == "hare"))
        .withColumn("votes", F.sum(F.when(F.col("shares"), F.col("vote"))).over(parliament))
        .withColumn("quota_seats", F.when(F.col("by_quota"), F.expr("(size * vote) div votes")).otherwise(0))
        .withColumn("open_seats", F.col("size") - F.sum("quota_seats").over(parliament))
    )
    by_quotient = F.col("shares") & F.col("seat_method").isin("sainte_lague", "dhondt") & (F.col("size") > 0)
    step = F.when(F.col("seat_method") == "sainte_lague", 2).otherwise(1)
    claims = voted.withColumn(
        "held", F.explode(F.when(by_quotient, F.sequence(F.lit(0), F.col("size") - 1)).otherwise(F.array(F.lit(0))))
    ).withColumn(
        "claim",
        F.when(F.col("by_quota"), F.expr("(size * vote) % votes").cast("double")).when(
            by_quotient, F.col("vote") / (step * F.col("held") + 1)
        ),
    )
    strongest = parliament.orderBy(F.col("claim").desc_nulls_last(), F.col("vote").desc(), F.col("party_id"))
    won = F.col("claim").isNotNull() & (F.row_number().over(strongest) <= F.col("open_seats"))
    return (
        claims.withColumn("won", won.cast("int"))
        .groupBy("parliament_id", "party_id", "party_name", "avg_percent")
        .agg((F.max("quota_seats") + F.sum("won")).cast("int").alias("seats"))
    )


def coalition_majorities(projection: DataFrame, parliament_seats: DataFrame) -> DataFrame:
    """Every set of parties with seats that together holds more than half of its parliament.

    A set is a number whose bits choose parties. The threshold bounds the parties of a
    parliament; the numbers are still produced in blocks, so no row holds all of them.
    ``minimal`` sets lose the majority whichever party leaves.
    """
    seated = (
        projection.where(F.col("seats") > 0)
        .groupBy("parliament_id")
        .agg(F.sort_array(F.collect_list(F.struct("party_id", "seats"))).alias("members"))
        .join(parliament_seats.select("parliament_id", F.col("seats").alias("size")), "parliament_id")
        .withColumn("last", F.expr("shiftleft(1L, size(members)) - 1"))
    )
    blocks = seated.withColumn("block", F.explode(F.expr(f"sequence(0L, shiftright(last, {LOW_BITS}))")))
    first = F.col("block") * 2**LOW_BITS
    sets = (
        blocks.repartition("parliament_id", "block")
        .withColumn("chosen", F.explode(F.sequence(first, F.least(first + (2**LOW_BITS - 1), F.col("last")))))
        .select("parliament_id", "size", F.expr("filter(members, (m, i) -> getbit(chosen, i) = 1)").alias("members"))
        .withColumn("seats", F.expr("aggregate(members, 0, (total, m) -> total + m.seats)"))
    )
    return sets.where(F.col("seats") * 2 > F.col("size")).select(
        "parliament_id",
        F.array_join(F.col("members.party_id").cast("array<string>"), "+").alias("coalition"),
        F.size("members").alias("parties"),
        "seats",
        ((F.col("seats") - F.array_min("members.seats")) * 2 <= F.col("size")).alias("minimal"),
    )


def swing_since_election(standings: DataFrame, election_results: DataFrame, parties: DataFrame) -> DataFrame:
    """Each party's standing against its parliament's last election on or before the standings' date.

    Standings and results are stacked rather than joined, so the standings are computed
    once. Parties found on one side only keep a row without a swing.
    """
    parliament = Window.partitionBy("parliament_id")
    polled = standings.select("parliament_id", "party_id", "avg_percent", "as_of_date")
    elected = election_results.select(
        "parliament_id", "party_id", F.col("election_date").alias("held_on"), F.col("percent").alias("election_percent")
    )
    stacked = (
        polled.unionByName(elected, allowMissingColumns=True)
        .withColumn("as_of", F.max("as_of_date").over(parliament))
        .withColumn("election_date", F.max(F.when(F.col("held_on") <= F.col("as_of"), F.col("held_on"))).over(parliament))
        .where(F.col("as_of").isNotNull())
        .where(F.col("held_on").isNull() | (F.col("held_on") == F.col("election_date")))
    )
    compared = stacked.groupBy("parliament_id", "party_id", "election_date").agg(
        F.max("avg_percent").alias("avg_percent"), F.max("election_percent").alias("election_percent")
    )
    return compared.join(parties.select("party_id", "party_name"), "party_id", "left").select(
        "parliament_id",
        "party_id",
        "party_name",
        "election_date",
        "avg_percent",
        "election_percent",
        (F.col("avg_percent") - F.col("election_percent")).alias("swing"),
    )


def institute_accuracy(nested: DataFrame, election_results: DataFrame, institutes: DataFrame) -> DataFrame:
    """Mean absolute error of each institute's last poll before an election, per parliament and party.

    The last poll is found on surveys, before their results are unnested; each partition
    sends at most one survey per institute and election.
    """
    results = election_results.select("parliament_id", "election_date", "party_id", "percent").distinct()
    elections = election_results.select("parliament_id", "election_date").distinct()
    newest = Window.partitionBy("parliament_id", "election_date", "institute_id").orderBy(
        F.col("survey_publish_date").desc(), F.col("survey_id").desc()
    )
    last_polls = (
        nested.select("survey_id", "institute_id", "parliament_id", "survey_publish_date", "results")
        .join(elections, "parliament_id")
        .where(F.col("survey_publish_date") < F.col("election_date"))
        .withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") == 1)
    )
    polled = last_polls.select("parliament_id", "election_date", "institute_id", F.inline("results").alias("party_id", "polled"))
    errors = (
        polled.join(results, ["parliament_id", "election_date", "party_id"])
        .groupBy("institute_id", "parliament_id", "party_id")
        .agg(F.count(F.lit(1)).alias("elections"), F.avg(F.abs(F.col("polled") - F.col("percent"))).alias("mean_abs_error"))
    )
    return errors.join(institutes.select("institute_id", "institute_name"), "institute_id", "left").select(
        "institute_id", "parliament_id", "party_id", "institute_name", "elections", "mean_abs_error"
    )


def error_by_lead_time(daily: DataFrame, results: DataFrame) -> DataFrame:
    """How far the daily poll of polls lies from election results, by party and whole weeks left until the day before.

    Days up to a parliament's previous election say nothing about the next one. ``results`` holds each
    party of an election once.
    """
    in_order = Window.partitionBy("parliament_id").orderBy("election_date")
    elections = results.select("parliament_id", "election_date").distinct().withColumn("previous", F.lag("election_date").over(in_order))
    days_left = F.datediff("election_date", "day") - 1
    compared = (
        daily.select("parliament_id", "party_id", "day", "avg_percent")
        .join(results.join(elections, ["parliament_id", "election_date"]), ["parliament_id", "party_id"])
        .where((days_left >= 0) & (days_left % 7 == 0) & (F.col("previous").isNull() | (F.col("day") > F.col("previous"))))
    )
    error = F.col("avg_percent") - F.col("percent")
    return compared.groupBy((days_left / 7).cast("int").alias("weeks_before"), "party_id").agg(
        F.count("*").alias("elections"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error")
    )


def seat_forecast(standings: DataFrame, daily: DataFrame, results: DataFrame, parliament_seats: DataFrame) -> DataFrame:
    """Each party's range of seats if polls err as they did before past elections.

    The errors of the ``daily`` poll of polls on the day before an election are one scenario, applied to
    every parliament; a party without an error keeps its standing. Scenarios are as many as
    elections, whatever the number of polls. The projection without errors is one more of them, so
    standings are computed once. Without past elections there are no rows.
    """
    eve = daily.select("parliament_id", "party_id", F.date_add("day", 1).alias("election_date"), F.col("avg_percent").alias("polled"))
    held = results.select("parliament_id", "election_date", "party_id", "percent").distinct()
    errors = (
        eve.join(held.select("parliament_id", "election_date").distinct(), ["parliament_id", "election_date"])
        .join(held, ["parliament_id", "election_date", "party_id"], "left")
        .groupBy("parliament_id", "election_date")
        .agg(F.map_from_entries(F.collect_list(F.when(F.col("percent").isNotNull(), F.struct("party_id", F.col("percent") - F.col("polled"))))).alias("errors"))
    )
    scenarios = errors.agg(F.collect_list("errors").alias("scenarios")).scalar()
    no_errors = F.array(F.create_map().cast("map<bigint,double>"))

    def in_scenarios(table: DataFrame) -> DataFrame:
        """``table`` once for each scenario, which becomes part of the parliament's key."""
        spread = table.select("*", F.posexplode(F.concat(no_errors, scenarios)).alias("scenario", "errors"))
        return spread.withColumn("parliament_id", F.struct("parliament_id", "scenario"))

    erred = F.col("avg_percent") + F.coalesce(F.try_element_at("errors", "party_id"), F.lit(0.0))
    moved = in_scenarios(standings).withColumn("avg_percent", F.greatest(erred, F.lit(0.0)))
    sizes = parliament_seats.select("parliament_id", F.col("seats").alias("size"))
    won = (
        seat_projection(moved, in_scenarios(parliament_seats).drop("scenario", "errors"))
        .select("parliament_id.*", "party_id", "party_name", "seats")
        .join(sizes, "parliament_id")
    )
    erring = F.col("scenario") > 0

    def share(condition: Column) -> Column:
        return F.avg(F.when(erring, condition.cast("int")))

    return (
        won.groupBy("parliament_id", "party_id", "party_name")
        .agg(
            F.max(F.when(~erring, F.col("seats"))).alias("seats"),
            F.count_if(erring).alias("scenarios"),
            F.min(F.when(erring, F.col("seats"))).alias("min_seats"),
            F.avg(F.when(erring, F.col("seats"))).alias("avg_seats"),
            F.max(F.when(erring, F.col("seats"))).alias("max_seats"),
            share(F.col("seats") > 0).alias("entry_chance"),
            share(F.col("seats") * 2 > F.col("size")).alias("majority_chance"),
        )
        .where(F.col("scenarios") > 0)
    )
