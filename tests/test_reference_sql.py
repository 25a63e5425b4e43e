"""Every query with a DuckDB statement returns the same rows as that statement.

All of them run on the small table copy with nulls, repeated landings and broken
``Results``; the load and star queries also run on the smallest scale factor.
"""

import pytest

from pollstar.plans import queries
from pollstar.plans.reference_sql import BY_QUERY
from tests.comparison import assert_same_rows, duckdb_rows, spark_rows

CORE = [
    "survey_entries_latest",
    "entry_validation",
    "fact_surveys",
    "enriched_surveys",
    "survey_result_by_party",
    "swing_since_election",
    "institute_accuracy",
    "client_groups",
    "leading_party_periods",
    "poll_error_by_lead_time",
    "outlier_results",
    "curated_rows",
]

CASES = [(name, "odd") for name in sorted(BY_QUERY)] + [(name, "sf0.001") for name in CORE]


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    df = getattr(queries, name)(spark, source)
    names, expected = duckdb_rows(BY_QUERY[name], source)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, f"{name} on {folder}")
