"""Outlook reports: one per parliament, replacing those of the previous run."""

from pollstar.plans import outlook

SEATS = "parliament_id long, seats int, threshold_percent double, seat_method string"
PROJECTION = "parliament_id long, party_id long, party_name string, avg_percent double, seats int"


def test_reports_replace_the_previous_run(spark, tmp_path):
    folder = str(tmp_path / "outlook")
    rules = spark.createDataFrame([(k, 10, 5.0, "hare") for k in (1, 2, 3)], SEATS)
    parliaments = spark.createDataFrame([(1, 'Same "name"\n'), (2, 'Same "name"\n')], "parliament_id long, parliament_name string")
    first = [(1, 1, None, 60.0, 6), (1, 2, "B", 40.0, 4), (2, 1, None, 3.0, 0), (3, 1, None, 90.0, 10)]
    outlook.publish_outlooks(spark.createDataFrame(first, PROJECTION), rules, parliaments, folder)
    rows = {tuple(r) for r in outlook.outlook_summary(outlook.read_outlooks(spark, folder)).collect()}
    assert rows == {(1, 'Same "name"\n', 2, 10, 2, 1), (2, 'Same "name"\n', 1, 0, 0, 0), (3, None, 1, 10, 1, 1)}
    assert len(list((tmp_path / "outlook").glob("report=*/*.json"))) == 3

    outlook.publish_outlooks(spark.createDataFrame(first[:2], PROJECTION), rules, parliaments, folder)
    assert [p.name for p in (tmp_path / "outlook").glob("report=*")] == ["report=1"]
