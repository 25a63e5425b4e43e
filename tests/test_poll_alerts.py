"""Alerts against a search through all earlier landings, in any batches. The polls are made up for the test."""

import datetime
import random
import tempfile
from decimal import Decimal

import pytest

from pollstar.operators.facts import surveys_nested
from pollstar.streaming.poll_alerts import alert_batch, poll_alerts, run_poll_alerts
from tests.test_streaming import SCHEMA


def alerts_by_hand(landings, least=3):
    """``{(survey, party, landed_at): (previous survey, change)}``."""
    out = {}
    for r in landings:
        earlier = [x for x in landings if (x.parliament_id, x.institute_id) == (r.parliament_id, r.institute_id) and x.landed_at < r.landed_at]
        known = max(earlier, key=lambda x: (x.survey_publish_date, x.survey_id, x.landed_at), default=None)
        if known and (r.survey_publish_date, r.survey_id) > (known.survey_publish_date, known.survey_id):
            old = {x.party_id: x.percent for x in known.results}
            for party, percent in r.results:
                if party in old and abs(Decimal(str(percent)) - Decimal(str(old[party]))) >= least:
                    out[r.survey_id, party, r.landed_at] = known.survey_id, pytest.approx(percent - old[party])
    return out


def found(spark, state):
    rows = poll_alerts(spark, state).collect()
    out = {(r.survey_id, r.party_id, r.landed_at): (r.previous_survey_id, r.change) for r in rows}
    assert len(out) == len(rows)
    return out


def entries():
    rng = random.Random(8)
    rows = []
    for hour in range(24):
        for _ in range(3):
            results = "{" + ", ".join(f'"{p}": {rng.choice([18.4, 21.4, 21.3, 25])}' for p in rng.sample(range(4), 3)) + "}"
            date = f"2026-05-{rng.randint(1, 9):02}"
            rows.append((
                str(rng.randint(1, 30)), datetime.datetime(2026, 6, 1, hour), date, {"Date_Start": date, "Date_End": date}, "1000",
                str(rng.randint(0, 1)), str(rng.randint(1, 2)), "5", "1", rng.choice([results] * 6 + ["{}", '{"1": "x"}', None]),
            ))
    unique = {(r[0], r[1]): r for r in rows}  # rows of equal key and landing time are copies
    return [*unique.values()]


@pytest.mark.parametrize("sizes", [[100], [31, 1, 100]])
def test_alerts_do_not_depend_on_batches(spark, sizes):
    rows = entries()
    expected = alerts_by_hand(surveys_nested(spark.createDataFrame(rows, SCHEMA), ("landed_at",)).collect())
    assert len(expected) > 10
    state, begin = tempfile.mkdtemp(prefix="alerts-"), 0
    for k, size in enumerate(sizes):
        batch = rows[begin : begin + size]
        begin += size
        for _ in range(2):  # a replay repeats no alert
            alert_batch(spark, spark.createDataFrame(batch + batch[-1:], SCHEMA), k, state)
    assert found(spark, state) == expected


def test_the_stream_goes_on_after_a_restart(spark):
    rows, root = entries(), tempfile.mkdtemp(prefix="alerts-")
    for part in (rows[:31], rows[31:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        run_poll_alerts(spark, spark.readStream.schema(SCHEMA).parquet(f"{root}/in"), f"{root}/state", f"{root}/checkpoint")
    assert found(spark, f"{root}/state") == alerts_by_hand(surveys_nested(spark.createDataFrame(rows, SCHEMA), ("landed_at",)).collect())
