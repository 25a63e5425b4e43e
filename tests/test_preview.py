"""Previews show the rows with the smallest keys, with nulls written out. The rows are made up for this test."""

import json

from pollstar.operators.preview import preview


def test_preview_takes_the_smallest_keys_in_order(spark):
    surveys = spark.createDataFrame([(s, p, None) for s in range(30, 0, -1) for p in (2, 1)], "survey_id long, party_id long, total_surveyees int")
    parties = spark.createDataFrame([(10, "Zehn"), (9, None)], "party_id long, party_name string")
    rows = preview({"surveys": surveys.repartition(5), "parties": parties}, 20).collect()
    of = lambda name: [json.loads(r.row_json) for r in sorted(rows, key=lambda r: r.position) if r.table_name == name]
    assert of("surveys") == [{"survey_id": s, "party_id": p, "total_surveyees": None} for s in range(1, 11) for p in (1, 2)]
    assert of("parties") == [{"party_id": 9, "party_name": None}, {"party_id": 10, "party_name": "Zehn"}]
    assert sorted(r.position for r in rows if r.table_name == "surveys") == list(range(1, 21))


def test_empty_table_has_no_preview(spark):
    assert preview({"parties": spark.createDataFrame([], "party_id long")}).count() == 0
