"""House-adjusted trends against a fit over single results, and periods of support against all divisions."""

import datetime
from itertools import combinations

import numpy as np
import pytest

from pollstar.operators.trends import house_adjusted_trend, outliers, steady_periods, turning_points
from pollstar.plans import queries

FACT = "parliament_id long, party_id long, institute_id long, survey_publish_date date, survey_result_by_percent double"


def levels_by_hand(results, weight):
    """``{month: level}`` for ``(institute, date, percent)`` rows: one unknown per month and institute."""
    months = sorted({d.replace(day=1) for _, d, _ in results})
    institutes = sorted({i for i, _, _ in results})
    rows = np.zeros((len(results) + len(institutes), len(months) + len(institutes)))
    values = np.zeros(len(rows))
    for r, (i, d, percent) in enumerate(results):
        rows[r, months.index(d.replace(day=1))] = 1
        rows[r, len(months) + institutes.index(i)] = 1
        values[r] = percent
    for k in range(len(institutes)):
        rows[len(results) + k, len(months) + k] = weight**0.5
    return dict(zip(months, np.linalg.lstsq(rows, values, rcond=None)[0]))


def check(fact, weight):
    parties = {}
    for r in fact.collect():
        parties.setdefault((r.parliament_id, r.party_id), []).append(
            (r.institute_id, r.survey_publish_date, r.survey_result_by_percent)
        )
    expected = {(*k, m): v for k, rows in parties.items() for m, v in levels_by_hand(rows, weight).items()}
    found = house_adjusted_trend(fact, weight).collect()
    assert {(r.parliament_id, r.party_id, r.month): r.adjusted_percent for r in found} == pytest.approx(expected, abs=1e-7)
    assert len(found) == len(expected)
    assert sum(r.results for r in found) == sum(map(len, parties.values()))


@pytest.mark.parametrize("weight", [1.0, 0.01, 50.0])
def test_levels_match_a_fit_over_single_results(spark, weight):
    day = datetime.date
    rows = [
        (1, 1, 1, day(2026, 1, 3), 30.0),
        (1, 1, 1, day(2026, 1, 3), 30.0),
        (1, 1, 2, day(2026, 1, 31), 34.0),
        (1, 1, 2, day(2026, 2, 1), 36.0),
        (1, 1, 3, day(2025, 2, 1), 0.0),  # an institute and a month linked with no other
        (1, 2, 1, day(2026, 1, 3), 5.0),
        (2, 1, 1, day(2026, 1, 3), 10.0),
        (2, 1, 1, day(2026, 1, 9), 20.0),  # one month, one institute: the mean
    ]
    fact = spark.createDataFrame(rows, FACT)
    check(fact, weight)
    assert [r.adjusted_percent for r in house_adjusted_trend(fact, weight).where("parliament_id = 2").collect()] == [
        pytest.approx(15.0)
    ]


def test_no_results_give_no_rows(spark):
    assert house_adjusted_trend(spark.createDataFrame([], FACT)).collect() == []


def test_stored_polls(spark, data_root):
    fact = queries.fact_surveys(spark, f"{data_root}/sf0.001")
    check(fact.where("parliament_id in (0, 1)"), 1.0)


def periods_by_hand(values, penalty):
    """The best of all divisions, ties broken by the number of periods and then by their lengths."""
    n = len(values)
    found = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            found.append((sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), len(parts), bounds))
    least = min(found)[0]
    return min(x[1:] for x in found if x[0] <= least + 1e-6)[1]


def test_periods_match_all_divisions():
    rng = np.random.default_rng(2)
    for _ in range(150):
        values = rng.integers(0, 4, rng.integers(1, 10)) * 2.0 + 20
        penalty = float(rng.choice([0.0, 1.0, 2.0, 8.0]))
        assert steady_periods(values, penalty) == periods_by_hand(values, penalty)
        assert steady_periods(values + 1000, penalty) == steady_periods(values, penalty)
        assert len(steady_periods(values, penalty + 3)) <= len(steady_periods(values, penalty))


def test_turning_points(spark):
    months = [datetime.date(2025, m, 1) for m in (1, 2, 4, 5, 6, 7)]
    rows = [(1, 2, m, v) for m, v in zip(months, [10.0, 12.0, 11.0, 30.0, 31.0, 32.0])] + [(1, 3, months[0], 5.0)]
    monthly = spark.createDataFrame(rows, "parliament_id long, party_id long, month date, avg_percent double")
    assert sorted(map(tuple, turning_points(monthly).collect())) == [
        (1, 2, months[0], months[2], 3, 11.0, None),
        (1, 2, months[3], months[5], 3, 31.0, 20.0),
        (1, 3, months[0], months[0], 1, 5.0, None),
    ]
    assert turning_points(monthly.limit(0)).count() == 0


def test_outliers_need_a_reference(spark):
    day = datetime.date
    rows = [
        (1, 1, 1, 1, day(2026, 1, 1), 1000, 30.0),
        (2, 1, 1, 2, day(2026, 1, 15), 1000, 40.0),  # the last day that counts
        (3, 1, 1, 3, day(2026, 1, 16), 0, 90.0),  # no respondents, still compared with
        (4, 2, 1, 1, day(2026, 1, 1), 1000, 0.1),
        (5, 2, 1, 2, day(2026, 1, 1), 1000, 0.3),
        (6, 2, 1, 2, day(2026, 1, 2), 1000, 0.0),
        (7, 3, 1, 1, day(2026, 1, 1), 1000, 50.0),  # others have 0: no sampling error
        (8, 3, 1, 2, day(2026, 1, 1), 1000, 0.0),
        (9, 4, 1, 1, day(2026, 1, 1), 1000, 99.0),  # nobody else
    ]
    fact = spark.createDataFrame(
        rows, "survey_id long, party_id long, parliament_id long, institute_id long, survey_publish_date date, total_surveyees int, survey_result_by_percent double"
    )
    found = {r.survey_id: (r.reference, r.score) for r in outliers(fact).collect()}
    assert found == {
        1: (40.0, pytest.approx(-10 / (2.4**0.5))),
        2: (60.0, pytest.approx(-20 / (2.4**0.5))),
        8: (50.0, pytest.approx(-50 / (2.5**0.5))),
    }
