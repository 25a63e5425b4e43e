"""Text rules of the load, and nesting results into JSON then parsing them back."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollstar.functions.parsing import calendar_date, decimal_text, integer_text, with_result_members


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("x")).first().x


def test_integer_text(spark):
    rows = spark.createDataFrame(
        [(" 42",), ("-7",), ("+3 ",), ("12.7",), ("",), (None,), ("1e3",), ("99999999999999999999",), ("٣",)], "v string"
    )
    got = [r.x for r in rows.select(integer_text("v").alias("x")).collect()]
    assert got == [42, -7, 3, None, None, None, None, None, None]
    assert _one(spark, lambda c: integer_text(c, "int"), "3000000000") is None


def test_decimal_text(spark):
    rows = spark.createDataFrame([(" 21.5 ",), ("12,5",), ("7",), (".5",), ("1e3",), ("NaN",), (None,)], "v string")
    got = [r.x for r in rows.select(decimal_text("v").alias("x")).collect()]
    assert got == [21.5, None, 7.0, 0.5, None, None, None]


def test_calendar_date(spark):
    rows = spark.createDataFrame([("2025-02-28",), ("2025-02-30",), ("2025",), ("2025-2-03",), (" 2025-02-01",)], "v string")
    got = [r.x for r in rows.select(calendar_date("v").alias("x")).collect()]
    assert [g.isoformat() if g else None for g in got] == ["2025-02-28", None, None, None, None]


def test_members_keep_last_value_and_tell_numbers_from_text(spark):
    # Made-up Results texts: a repeated key, a quoted and a bare exponent, a comma decimal.
    texts = [
        ('{"1": 5, "2": "6", "1": "7.5"}',),
        ('{"1": 1e1, "2": "1e1"}',),
        ('{"1": "12,5", "x": 3}',),
        ('{"1": 2',),
        ("{}",),
        (None,),
    ]
    df = with_result_members(spark.createDataFrame(texts, "Results string"))
    got = [r.members for r in df.collect()]
    assert [(m.party_key, m.percent) for m in got[0]] == [("2", 6.0), ("1", 7.5)]
    assert [(m.party_key, m.percent) for m in got[1]] == [("1", 10.0), ("2", None)]
    assert [(m.party_key, m.party_id, m.percent) for m in got[2]] == [("1", 1, None), ("x", None, 3.0)]
    assert got[3] is None and got[4] == [] and got[5] is None


results = st.dictionaries(
    st.integers(min_value=0, max_value=99).map(str),
    st.one_of(
        st.integers(min_value=0, max_value=60),
        st.decimals(min_value=0, max_value=60, places=1).map(lambda d: str(d)),
        st.floats(min_value=0, max_value=60, allow_nan=False).map(lambda f: round(f, 1)),
    ),
    max_size=40,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(results, min_size=1, max_size=8))
def test_nesting_then_parsing_is_the_identity(spark, objects):
    rows = [(json.dumps(o),) for o in objects]
    got = with_result_members(spark.createDataFrame(rows, "Results string")).collect()
    for obj, row in zip(objects, got):
        parsed = {m.party_key: m.percent for m in row.members}
        assert set(parsed) == set(obj)
        for key, value in obj.items():
            assert math.isclose(parsed[key], float(value), rel_tol=0, abs_tol=1e-12)


def test_results_with_small_large_and_quoted_numbers(spark):
    texts = {
        '{"1": 0.0005, "2": 10000000.0}': [0.0005, 1e7], '{"1": "1e1", "2": 1e1}': [None, 10.0], '{"1": 30} trailing}': None,
        '{"1": 2} {"2": 3}': None, '{"1": 2}, {"2": 3}': None, "{}": [], '{"1": "12,5"}': [None],
    }
    rows = with_result_members(spark.createDataFrame([(t,) for t in texts], "Results string")).collect()
    assert {r["Results"]: r["members"] and [m["percent"] for m in r["members"]] for r in rows} == {t: x for t, x in texts.items()}


def test_outer_white_space_of_any_kind_is_ignored(spark):
    texts = [" 42", "42\u00a0", "\u2003 42\u3000", "4 2", "\u200b42"]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "k int, x string")
    rows = df.select("k", integer_text("x").alias("i"), decimal_text("x").alias("d")).orderBy("k").collect()
    assert [(r.i, r.d) for r in rows] == [(42, 42.0)] * 3 + [(None, None)] * 2
