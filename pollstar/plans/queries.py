"""Every named query, as a function of a session and a folder of entry tables.

Each function reads the entry tables it needs (``<source_dir>/<table>.parquet``),
composes operators from :mod:`pollstar.operators` and returns a lazy DataFrame;
nothing is collected. Parameters of a query are keyword arguments with the
documented defaults.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollstar.functions.parsing import integer_text
from pollstar.operators import activity, audits, changes, elections, facts, latest, standings, star, trends, validation
from pollstar.operators.dimensions import client_groups as grouped_clients
from pollstar.operators.dimensions import dimension
from pollstar.schemas import (
    INSTITUTE_ENTRIES,
    METHOD_ENTRIES,
    PARLIAMENT_ENTRIES,
    PARTY_ENTRIES,
    SURVEY_ENTRIES,
    TASKER_ENTRIES,
)
from pollstar.session import shared_folder, stored
from pollstar.sources.entries import (
    read_election_results,
    read_entry_table,
    read_entry_tables,
    read_parliament_seats,
)

_DIM_TABLES = {
    "parliaments": PARLIAMENT_ENTRIES,
    "institutes": INSTITUTE_ENTRIES,
    "taskers": TASKER_ENTRIES,
    "methods": METHOD_ENTRIES,
    "parties": PARTY_ENTRIES,
}


def _entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_entry_table(spark, source_dir, SURVEY_ENTRIES)


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest.latest_survey_entries(_entries(spark, source_dir))


def _nested(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.surveys_nested(_latest(spark, source_dir))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.fact_rows(_nested(spark, source_dir))


def _dim(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return dimension(read_entry_table(spark, source_dir, _DIM_TABLES[name]), name)


# ---------------------------------------------------------------- load: entries -> star


def survey_entries_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every landed survey entry: its latest landing, unchanged."""
    return _latest(spark, source_dir)


def entry_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current survey entries that cannot be loaded, with the rule they break."""
    return validation.rejected_entries(_latest(spark, source_dir))


def results_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current entry and distinct ``Results`` member, with its raw key and value."""
    return facts.unnested_results(_latest(spark, source_dir))


def duplicate_result_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """``Results`` member names given twice or more, with the value the load keeps."""
    return facts.repeated_members(_latest(spark, source_dir))


def fact_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trusted poll fact: one typed row per loadable survey and party result."""
    return _fact(spark, source_dir)


def dim_parliaments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parliaments dimension."""
    return _dim(spark, source_dir, "parliaments")


def dim_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parties dimension (id 0 stands for all other parties)."""
    return _dim(spark, source_dir, "parties")


def dim_institutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polling institutes dimension."""
    return _dim(spark, source_dir, "institutes")


def dim_taskers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commissioning clients dimension."""
    return _dim(spark, source_dir, "taskers")


def dim_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey methods dimension."""
    return _dim(spark, source_dir, "methods")


def relanded_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey keys landed more than once, and whether their content changed."""
    return audits.relanded_entries(_entries(spark, source_dir))


def load_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row accounting of a load per entry table."""
    entries = read_entry_tables(spark, source_dir)
    return audits.load_accounting(
        {name: df.select("entry_key") for name, df in entries.items()},
        SURVEY_ENTRIES,
        latest.latest_survey_entries(entries[SURVEY_ENTRIES]),
    )


def dimension_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension labels that are null, empty, padded, multi-line or the text NA."""
    return audits.label_issues({name: _dim(spark, source_dir, name) for name in _DIM_TABLES})


def duplicate_survey_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls published twice under different survey ids."""
    return audits.duplicate_content(_nested(spark, source_dir))


def landing_latency_by_day(spark: SparkSession, source_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per landing day: entries landed and how many were published long before."""
    return audits.landing_latency(_entries(spark, source_dir), late_after_days)


# ---------------------------------------------------------------- star joins and outputs


def enriched_surveys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Poll results with parliament and party labels, unmatched rows of both sides kept."""
    return star.enrich(_fact(spark, source_dir), dim_parliaments(spark, source_dir), dim_parties(spark, source_dir))


def join_parliaments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Poll results full-outer-joined to parliaments, unpolled parliaments kept."""
    return star.join_parliaments(_fact(spark, source_dir), dim_parliaments(spark, source_dir))


def serving_join_on(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving table from SQL over temporary views, for SQL readers."""
    from pollstar.plans import sql_views

    sql_views.register_star(
        {
            "surveys": _fact(spark, source_dir),
            "parties": dim_parties(spark, source_dir),
            "parliaments": dim_parliaments(spark, source_dir),
        },
        prefix="pollstar_",
    )
    return sql_views.serving_by_sql(spark, prefix="pollstar_")


def distinct_parliament_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct parliament ids of the dimension: which extracts exist."""
    return dim_parliaments(spark, source_dir).select("parliament_id").distinct()


def distinct_parliament_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct parliament names of the dimension (names may be shared by several ids)."""
    return dim_parliaments(spark, source_dir).select("parliament_name").distinct()


def survey_result_by_party(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving table: results with party and parliament labels, padded unmatched rows."""
    return star.serving_rows(enriched_surveys(spark, source_dir))


def curated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the per-parliament extracts, tagged with their segment id and name."""
    return star.curated_rows(
        _fact(spark, source_dir), dim_parliaments(spark, source_dir), dim_parties(spark, source_dir)
    )


def parliament_extract(spark: SparkSession, source_dir: str, parliament_id: int = 0) -> DataFrame:
    """One parliament's curated extract (the 16 enriched columns)."""
    entries = _latest(spark, source_dir).where(integer_text("Parliament_ID") == parliament_id)
    fact = facts.fact_rows(facts.surveys_nested(entries))
    parliaments = dim_parliaments(spark, source_dir).where(F.col("parliament_id") == parliament_id)
    rows = star.curated_rows(fact, parliaments, dim_parties(spark, source_dir))
    return rows.drop("segment_id", "segment_name")


def distinct_parliament_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extracts to publish: parliament id with the name from the same dimension row."""
    return star.parliament_segments(dim_parliaments(spark, source_dir))


def curated_extract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of each curated extract."""
    return star.segment_sizes(curated_rows(spark, source_dir))


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose party or parliament is missing from its dimension."""
    return star.orphan_results(
        _fact(spark, source_dir), dim_parliaments(spark, source_dir), dim_parties(spark, source_dir)
    )


def unpolled_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parliaments and parties that no poll result names."""
    return star.unpolled_rows(
        _fact(spark, source_dir), dim_parliaments(spark, source_dir), dim_parties(spark, source_dir)
    )


def unknown_reference_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension, poll results pointing at ids it does not have."""
    dims = {
        "parliament": (_dim(spark, source_dir, "parliaments"), "parliament_id"),
        "party": (_dim(spark, source_dir, "parties"), "party_id"),
        "institute": (_dim(spark, source_dir, "institutes"), "institute_id"),
        "method": (_dim(spark, source_dir, "methods"), "method_id"),
        "tasker": (_dim(spark, source_dir, "taskers"), "tasker_id"),
    }
    return star.unknown_references(_fact(spark, source_dir), dims)


def table_preview(spark: SparkSession, source_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows by key of each trusted table, as JSON text."""
    from pollstar.operators.preview import preview

    tables = {name: _dim(spark, source_dir, name) for name in _DIM_TABLES}
    tables["surveys"] = _fact(spark, source_dir)
    return preview(tables, rows)


# ---------------------------------------------------------------- activity


def survey_result_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey: parties reported and what the percentages add up to."""
    return activity.result_totals(_nested(spark, source_dir))


def survey_leader_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey: leader, runner-up and the lead."""
    return activity.leader_margin(_nested(spark, source_dir))


def party_rank_in_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of every result within its survey."""
    return activity.rank_in_survey(_nested(spark, source_dir))


def fieldwork_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fieldwork length and publication lag per institute."""
    return activity.fieldwork_durations(_nested(spark, source_dir), _dim(spark, source_dir, "institutes"))


def monthly_poll_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls and results published per month."""
    return activity.monthly_volume(_nested(spark, source_dir))


def party_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and when each party appears in polls."""
    return activity.party_presence(_fact(spark, source_dir), _dim(spark, source_dir, "parties"))


def respondents_by_parliament_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents per parliament and year, each survey's sample counted once."""
    return activity.respondents_by_parliament_year(_nested(spark, source_dir), _dim(spark, source_dir, "parliaments"))


def survey_counts_by_institute_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls, respondents and parliaments per institute and year."""
    return activity.counts_by_institute_year(_nested(spark, source_dir), _dim(spark, source_dir, "institutes"))


def method_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of polls per survey method each year."""
    return activity.method_mix(_nested(spark, source_dir), _dim(spark, source_dir, "methods"))


def tasker_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each commissioning client ordered."""
    return activity.tasker_activity(_nested(spark, source_dir), _dim(spark, source_dir, "taskers"))


def institute_parliament_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which institute polls which parliament, how often and how recently."""
    return activity.institute_parliament_coverage(
        _nested(spark, source_dir), _dim(spark, source_dir, "institutes"), _dim(spark, source_dir, "parliaments")
    )


def party_share_approx_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each party's results per parliament."""
    return activity.share_quantiles(_fact(spark, source_dir))


def distinct_taskers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct commissioning clients per institute and year."""
    return activity.distinct_taskers_approx(_nested(spark, source_dir))


def drilldown_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals from all parliaments down to parliament, party and year."""
    nested = _nested(spark, source_dir)
    return activity.drilldown_rollup(facts.fact_rows(nested), nested)


def party_monthly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean result per parliament, party and month."""
    return activity.party_monthly_average(_fact(spark, source_dir))


def party_comovement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the monthly changes of every two parties in a parliament go together."""
    return trends.party_comovement(party_monthly_average(spark, source_dir))


def sample_weighted_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results per parliament, party and month weighted by respondents."""
    return activity.sample_weighted_average(_fact(spark, source_dir))


# ---------------------------------------------------------------- trends and standings


def party_rolling_average(spark: SparkSession, source_dir: str, window_days: int = 30) -> DataFrame:
    """Rolling mean of each party's results on every polling day of its parliament."""
    return trends.rolling_average(_fact(spark, source_dir), window_days)


def party_trend_slope(spark: SparkSession, source_dir: str, window_days: int = 180) -> DataFrame:
    """Least-squares trend of each party's recent results per parliament."""
    return trends.trend_slope(_fact(spark, source_dir), window_days)


def party_change_vs_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each result against the same institute's previous poll."""
    return trends.change_vs_previous(_nested(spark, source_dir))


def institute_house_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each institute's results sit from other institutes' in the same month."""
    return trends.house_effect(_fact(spark, source_dir), _dim(spark, source_dir, "institutes"))


def house_adjusted_trend(spark: SparkSession, source_dir: str, shrinkage: float = 1.0) -> DataFrame:
    """Monthly trend of each party, cleaned of the institutes' lasting tendencies."""
    return trends.house_adjusted_trend(_fact(spark, source_dir), shrinkage)


def outlier_results(spark: SparkSession, source_dir: str, window_days: int = 14, least_score: float = 3.0) -> DataFrame:
    """Results further from other institutes' polls of the same weeks than chance explains."""
    # The fact is used twice, and parsing it takes most of the time. So it is stored, and the query runs at once.
    with stored(_fact(spark, source_dir), "fact") as fact:
        found = trends.outliers(fact, window_days, least_score)
        folder = shared_folder(spark, "outliers")
        found.write.parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def support_turning_points(spark: SparkSession, source_dir: str, penalty: float = 25.0) -> DataFrame:
    """Each party's periods of steady support, and how far it moved between them."""
    return trends.turning_points(party_monthly_average(spark, source_dir), penalty)


def latest_poll_per_institute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each institute's most recent poll per parliament, with its results."""
    return standings.latest_poll_results(_nested(spark, source_dir))


def current_standings(spark: SparkSession, source_dir: str, max_age_days: int = 90) -> DataFrame:
    """Poll of polls per parliament over institutes' latest recent polls."""
    return standings.current_standings(_nested(spark, source_dir), _dim(spark, source_dir, "parties"), max_age_days)


def poll_of_polls_daily(spark: SparkSession, source_dir: str, max_age_days: int = 90) -> DataFrame:
    """Daily poll-of-polls series per parliament and party."""
    return standings.poll_of_polls_daily(_nested(spark, source_dir), max_age_days)


def leading_party_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who led when in each parliament's daily poll of polls."""
    return standings.leading_periods(poll_of_polls_daily(spark, source_dir), _dim(spark, source_dir, "parties"))


def top_parties_per_parliament(spark: SparkSession, source_dir: str, window_days: int = 90, k: int = 3) -> DataFrame:
    """The strongest parties of each parliament over its recent polls."""
    return standings.top_parties(_fact(spark, source_dir), _dim(spark, source_dir, "parties"), window_days, k)


def standings_wide_by_party(spark: SparkSession, source_dir: str, max_age_days: int = 90) -> DataFrame:
    """Current standings pivoted: one row per parliament, one column per party."""
    parties = _dim(spark, source_dir, "parties")
    return standings.standings_wide(
        standings.current_standings(_nested(spark, source_dir), parties, max_age_days), parties
    )


# ---------------------------------------------------------------- elections


def seat_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats each party would win on current standings."""
    return elections.seat_projection(current_standings(spark, source_dir), read_parliament_seats(spark, source_dir))


def coalition_majorities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party combinations whose projected seats reach a majority."""
    return elections.coalition_majorities(
        seat_projection(spark, source_dir), read_parliament_seats(spark, source_dir)
    )


def swing_since_election(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each party's current standing against its result in the parliament's last election."""
    return elections.swing_since_election(
        current_standings(spark, source_dir), read_election_results(spark, source_dir), dim_parties(spark, source_dir)
    )


def institute_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each institute's last poll before an election was from the result."""
    return elections.institute_accuracy(
        _nested(spark, source_dir), read_election_results(spark, source_dir), dim_institutes(spark, source_dir)
    )


def poll_error_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the poll of polls lies from election results, by party and weeks left."""
    return elections.error_by_lead_time(poll_of_polls_daily(spark, source_dir), read_election_results(spark, source_dir))


def seat_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each party's range of seats if polls err as they did before past elections."""
    return elections.seat_forecast(
        current_standings(spark, source_dir),
        poll_of_polls_daily(spark, source_dir),
        read_election_results(spark, source_dir),
        read_parliament_seats(spark, source_dir),
    )


# ---------------------------------------------------------------- clients and changes


def client_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients recorded under several ids or spellings, with all polls they commissioned."""
    return grouped_clients(dim_taskers(spark, source_dir), _nested(spark, source_dir))


def refresh_changes(
    spark: SparkSession, source_dir: str, refreshed_at: datetime.datetime = datetime.datetime(2026, 6, 4)
) -> DataFrame:
    """Poll results added, changed or removed since the refresh at ``refreshed_at``."""
    return changes.changes_since(_entries(spark, source_dir), refreshed_at)
