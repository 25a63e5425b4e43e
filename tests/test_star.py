"""The star rewrite gives the rows of the two full outer joins, with a plan that never shuffles fact rows."""

import contextlib
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from pollstar.operators import star
from pollstar.plans import queries
from pollstar.schemas import ENRICHED_COLUMNS, PARLIAMENTS, PARTIES, SURVEYS
from tests.comparison import assert_same_rows, spark_rows

ids = st.integers(min_value=0, max_value=6)
fact_rows = st.lists(
    st.tuples(st.integers(min_value=1, max_value=50), ids, ids, st.sampled_from([1.0, 2.5, 30.0])), max_size=25
)
dim_ids = st.sets(ids, max_size=6)


@settings(max_examples=20, deadline=None)
@given(fact_rows, dim_ids, dim_ids)
def test_star_rewrite_equals_two_full_joins(spark, rows, parliament_ids, party_ids):
    fact = spark.createDataFrame(
        [(s, p, 1, parl, 1, 1, pct, None, None, None, 1000) for s, p, parl, pct in rows], SURVEYS
    )
    parliaments = spark.createDataFrame([(i, f"P{i}", f"S{i}", "W") for i in parliament_ids], PARLIAMENTS)
    parties = spark.createDataFrame([(i, f"Party {i}", f"K{i}") for i in party_ids], PARTIES)
    expected = fact.join(parliaments, "parliament_id", "full").join(parties, "party_id", "full").select(*ENRICHED_COLUMNS)
    assert_same_rows(spark_rows(star.enrich(fact, parliaments, parties)), spark_rows(expected), "enrich")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_serving_plan_broadcasts_dimensions_and_stays_in_the_jvm(spark, data_root):
    plan = _plan(queries.survey_result_by_party(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    assert "WindowGroupLimit" in plan
