"""Changes and history must rebuild the fact as it was at any time."""

import datetime

import pytest
from pyspark.sql import functions as F

from pollstar.operators import changes, facts
from pollstar.operators.latest import latest_survey_entries
from pollstar.schemas import FACT_COLUMNS
from pollstar.sources.entries import read_entry_table
from tests.comparison import assert_same_rows, spark_rows


def fact_of(entries):
    return facts.fact_rows(facts.surveys_nested(latest_survey_entries(entries)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("day", ["2026-06-04", "2026-11-01"])
def test_changes_and_history(spark, data_root, tmp_path, folder, day):
    entries = read_entry_table(spark, f"{data_root}/{folder}", "survey_entries")
    time = F.lit(day).cast("timestamp_ntz")
    columns = list(FACT_COLUMNS)
    old = {(r.survey_id, r.party_id): r for r in fact_of(entries.where(F.col("landed_at") < time)).collect()}
    new = {(r.survey_id, r.party_id): r for r in fact_of(entries).collect()}

    found = changes.changes_since(entries, datetime.datetime.fromisoformat(day)).collect()
    rebuilt = {k: tuple(r) for k, r in old.items()}
    for r in found:
        key = (r.survey_id, r.party_id)
        assert r.change == ("added" if key not in old else "removed" if key not in new else "changed")
        assert r.old_percent == (old[key].survey_result_by_percent if key in old else None)
        assert old.get(key) != new.get(key)
        rebuilt.pop(key, None)
        if r.change != "removed":
            rebuilt[key] = tuple(r[c] for c in columns)
    assert rebuilt == {k: tuple(r) for k, r in new.items()}

    folder_of_history = str(tmp_path / "history")
    changes.store_history(spark, entries, folder_of_history)
    history = changes.store_history(spark, entries, folder_of_history)
    valid = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    expected = fact_of(entries.where(F.col("landed_at") <= time))
    assert_same_rows(spark_rows(valid.select(*columns)), spark_rows(expected), "history")
