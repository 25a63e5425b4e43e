"""The streaming jobs: restart without loss or doubling, late rows, and per-batch publishing.

The landed entries are made up for these tests.
"""

import datetime
import tempfile
from pathlib import Path

from pollstar.operators import facts, latest
from pollstar.streaming.daily_counts import count_batch, daily_counts, run_daily_counts

SCHEMA = (
    "entry_key string, landed_at timestamp_ntz, Date string, "
    "Survey_Period struct<Date_Start:string,Date_End:string>, Surveyed_Persons string, Parliament_ID string, "
    "Institute_ID string, Tasker_ID string, Method_ID string, Results string"
)


def _at(day, hour=0):
    return datetime.datetime(2026, 6, day, hour)


def _entry(key, landed, date, results, persons="1000", parliament="0"):
    return (key, landed, date, {"Date_Start": "2026-05-01", "Date_End": date}, persons, parliament, "1", "5", "1", results)


BATCHES = [
    [_entry("1", _at(1), "2026-05-20", '{"1": 30, "2": 20}'), _entry("2", _at(1, 1), "2026-05-21", '{"1": 31}')],
    [_entry("1", _at(2), "2026-05-20", '{"1": 29, "2": 21}'), _entry("3", _at(2, 1), "2026-05-22", '{"1": "x"}')],
    [_entry("2", _at(3), "2026-05-21", "{}"), _entry("4", _at(3, 1), "2026-04-01", '{"3": 5}'),
     _entry("1", _at(1), "2026-05-20", '{"1": 30, "2": 20}')],
]


def _write_batch(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _expected_fact(spark):
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    return facts.fact_rows(facts.surveys_nested(latest.latest_survey_entries(everything)))


def test_daily_counts_ignore_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    source = f"{root}/in"
    for rows in BATCHES:
        _write_batch(spark, source, rows)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    run_daily_counts(spark, stream, f"{root}/state", f"{root}/checkpoint", allowed_lateness_days=14)
    got = {r.publish_date.isoformat(): r.surveys for r in daily_counts(spark, f"{root}/state").collect()}
    # Key 4 is published 2026-04-01, more than 14 days before 2026-05-22 seen earlier: late.
    assert got == {"2026-05-20": 1, "2026-05-21": 1, "2026-05-22": 1}


def test_rows_landed_together_are_judged_alike_in_any_batches(spark):
    # The second row lands together with a much later publication date, so neither makes the other late.
    rows = [_entry("0", _at(1), "2026-05-01", "{}"), _entry("1", _at(2), "2026-05-30", "{}"), _entry("2", _at(2), "2026-05-02", "{}"),
            _entry("3", _at(3), "2026-05-03", "{}"), _entry("4", _at(3), None, "{}")]
    for number, batches in enumerate([[rows], [rows[:2], rows[2:]], [[r] for r in rows]]):
        state = tempfile.mkdtemp(prefix="counts-")
        for k, batch in enumerate(batches):
            for _ in range(2):  # a replay changes nothing
                count_batch(spark, spark.createDataFrame(batch, SCHEMA), k, state, 14)
        got = {r.publish_date.day: r.surveys for r in daily_counts(spark, state).collect()}
        assert got == {1: 1, 30: 1, 2: 1}, number
