"""Results objects unnested into members, each text parsed once per row."""

import pytest

from pollstar.operators.facts import repeated_members, unnested_results

# Made-up Results texts: a name given three times, an ordinary object, an empty one, a cut one and none.
ENTRIES = [("1", '{"1": 5, "2": "6", "1": 7, "1": "8.5"}'), ("2", '{"1": 30, "2": 20}'), ("3", "{}"), ("4", '{"1": 2'), ("5", None)]
CASES = {
    repeated_members: (3, {("1", "1", 3, 8.5, 2)}),
    unnested_results: (2, {("1", "2", 6.0, 2), ("1", "1", 8.5, 2), ("2", "1", 30.0, 2), ("2", "2", 20.0, 2)}),
}


@pytest.mark.parametrize("unnest", CASES)
def test_members_come_from_one_parse_of_each_text(spark, tmp_path, capsys, unnest):
    parses, expected = CASES[unnest]
    spark.createDataFrame(ENTRIES, "entry_key string, Results string").write.parquet(f"{tmp_path}/entries")
    rows = unnest(spark.read.parquet(f"{tmp_path}/entries"))
    assert {tuple(r) for r in rows.collect()} == expected
    capsys.readouterr()
    rows.explain()
    # As text, as JSON types where a value is no plain decimal, and for all names with their repeats.
    plan = capsys.readouterr().out
    assert plan.count("from_json") == parses
    assert not any("Filter" in line and "from_json" in line for line in plan.splitlines())
