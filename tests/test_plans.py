"""Plans that decide how queries grow: what is ordered, parsed or compared, and where."""

from pollstar.operators.latest import latest_landing
from pollstar.operators.star import fact_keys
from pollstar.plans import queries, sql_views
from pollstar.schemas import SURVEY_ENTRY_COLUMNS
from pollstar.streaming.poll_alerts import landed_polls

DEALT = "Exchange hashpartitioning(entry_key"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landings_are_dealt_before_they_are_ordered(spark):
    rows = spark.range(9).selectExpr("string(id % 5) AS entry_key", "id AS landed_at")
    assert {r.entry_key: r.landed_at for r in latest_landing(rows).collect()} == {"0": 5, "1": 6, "2": 7, "3": 8, "4": 4}
    assert "Sort" not in plan(latest_landing(rows)).split(DEALT)[1]


def test_polls_of_a_batch_are_dealt_before_they_are_parsed(spark):
    texts = [c for c in SURVEY_ENTRY_COLUMNS if c not in ("landed_at", "Survey_Period")]
    period = "named_struct('Date_Start', '2026-01-01', 'Date_End', '2026-01-02') AS Survey_Period"
    batch = spark.range(9).selectExpr(*[f"string(id) AS {c}" for c in texts], "timestamp_ntz'2026-01-03' AS landed_at", period)
    before, after = plan(landed_polls(batch)).split(DEALT)
    assert "from_json" in before and "from_json" not in after


def test_ids_of_the_fact_are_reduced_before_they_are_taken_apart(spark):
    fact = spark.range(9).selectExpr("id % 2 AS parliament_id", "id % 3 AS party_id")
    assert sorted(map(tuple, fact_keys(fact).collect())) == [(0, True, True), (1, True, True), (2, False, True)]
    assert "HashAggregate" in plan(fact_keys(fact)).split("Generate explode")[1]


def test_the_sql_view_finds_the_named_ids_once(spark):
    surveys = spark.range(9).selectExpr(
        "id % 2 AS parliament_id", "id % 3 AS party_id", "1D AS survey_result_by_percent", "current_date() AS survey_publish_date",
        "current_date() AS survey_start_date", "current_date() AS survey_end_date", "1 AS total_surveyees",
    )
    parties = spark.range(4).selectExpr("id AS party_id", "string(id) AS party_name", "string(id) AS party_shortcut")
    parliaments = spark.range(4).selectExpr("id AS parliament_id", "string(id) AS parliament_shortcut")
    sql_views.register_star({"surveys": surveys, "parties": parties, "parliaments": parliaments}, "plans_")
    serving = sql_views.serving_by_sql(spark, "plans_")
    assert len(serving.collect()) == 9 + 1 + 2
    assert "ReusedExchange" in plan(serving)


def test_polls_are_not_parsed_again_to_judge_their_results(spark, data_root):
    assert "from_json" not in plan(queries.outlier_results(spark, f"{data_root}/sf0.001"))
