"""Approximate aggregates stay within their stated error of the exact answer."""

import math
from collections import defaultdict

from pollstar.operators.standings import party_labels
from pollstar.plans import queries


def test_quantiles_lie_within_one_percent_of_rank(spark, data_root):
    source = f"{data_root}/odd"
    groups = defaultdict(list)
    for r in queries.fact_surveys(spark, source).select("parliament_id", "party_id", "survey_result_by_percent").collect():
        groups[(r.parliament_id, r.party_id)].append(r.survey_result_by_percent)
    got = {(r.parliament_id, r.party_id): r for r in queries.party_share_approx_quantiles(spark, source).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.results == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact_rank = next(i for i, x in enumerate(values, 1) if i >= q * n)
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks, f"{key}: {v} is not a value of the group"
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (key, q, v)


def test_distinct_clients_within_five_percent(spark, data_root):
    source = f"{data_root}/odd"
    exact = defaultdict(set)
    surveys = defaultdict(set)
    for r in queries.fact_surveys(spark, source).select("institute_id", "survey_publish_date", "tasker_id", "survey_id").collect():
        key = (r.institute_id, r.survey_publish_date.year)
        exact[key].add(r.tasker_id)
        surveys[key].add(r.survey_id)
    got = {(r.institute_id, r.year): r for r in queries.distinct_taskers_approx(spark, source).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert got[key].surveys == len(surveys[key])
        assert abs(got[key].taskers - len(ids)) <= 0.05 * len(ids)


def test_wide_standings_has_one_row_per_parliament(spark, data_root):
    source = f"{data_root}/odd"
    wide = queries.standings_wide_by_party(spark, source)
    long = queries.current_standings(spark, source)
    assert wide.count() == long.select("parliament_id").distinct().count()
    first = long.orderBy("parliament_id", "party_id").first()
    labels = {r.party_id: r.label for r in party_labels(queries.dim_parties(spark, source)).collect()}
    value = wide.where(f"parliament_id = {first.parliament_id}").first()[labels[first.party_id]]
    assert abs(value - first.avg_percent) < 1e-9
