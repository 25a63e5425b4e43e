"""Dimension entries that several snapshot documents repeat, and labels that clash as columns."""

import pytest

from pollstar.operators.standings import party_labels, top_parties


def landing(spark, *names):
    # Made-up landed sections, one per document.
    rows = [("parties", '{"1": {"Name": "%s", "Shortcut": null}, "2": {"Name": "B", "Shortcut": "B"}}' % n) for n in names]
    return spark.createDataFrame(rows, "entity string, value string")


def test_labels_ignore_case_and_keep_off_report_columns(spark):
    parties = spark.createDataFrame(
        [(1, "AfD"), (2, "AFD"), (3, "as_of_date"), (4, " "), (5, "SPD")], "party_id long, party_shortcut string"
    )
    assert {r.party_id: r.label for r in party_labels(parties).collect()} == {
        1: "AfD_1", 2: "AFD_2", 3: "as_of_date_3", 4: "party_4", 5: "SPD"
    }


def test_equal_means_rank_by_party_whatever_the_order_of_rows(spark):
    rows = [(7, p, v, "2026-05-01") for p, vs in {1: (0.3, 0.2, 0.1), 2: (0.1, 0.2, 0.3)}.items() for v in vs]
    fact = spark.createDataFrame(
        rows, "parliament_id long, party_id long, survey_result_by_percent double, day string"
    ).selectExpr("*", "date(day) AS survey_publish_date").coalesce(1)
    parties = spark.createDataFrame([(1, "A")], "party_id long, party_name string")
    assert [r.party_id for r in top_parties(fact, parties).orderBy("rank").collect()] == [1, 2]
