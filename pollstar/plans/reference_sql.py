"""Independent statements of the queries in DuckDB SQL, used to test the Spark plans.

The entry tables are registered as views under their table names. ``STAR_PRELUDE``
derives the current entries, their ``Results`` members, the load's verdict, the fact
and the five dimensions with DuckDB's own JSON and date functions; each query adds
one ``SELECT``. Regular expressions are shared with the Spark side so that both
apply the same text rules.
"""

from __future__ import annotations

from pollstar.functions.parsing import DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT, UNICODE_SPACE


def _int(x: str, t: str = "BIGINT") -> str:
    return f"TRY_CAST(regexp_extract({x}, '{INTEGER_TEXT}', 1) AS {t})"


def _date(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{DATE_TEXT}') THEN TRY_CAST({x} AS DATE) END"


STAR_PRELUDE = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_key ORDER BY landed_at DESC) AS rn FROM survey_entries
  ) WHERE rn = 1
), shaped AS (
  SELECT *,
    CASE WHEN Results IS NULL THEN NULL
         WHEN json_valid(Results) THEN json_type(CASE WHEN json_valid(Results) THEN Results ELSE '0' END) = 'OBJECT'
         ELSE FALSE END AS is_object
  FROM latest
), member_raw AS (
  SELECT s.entry_key, e.key AS party_key, e.type AS vtype, e.value::VARCHAR AS vtext,
         e.value ->> '$' AS vstring, e.id AS pos
  FROM shaped s, json_each(CASE WHEN s.is_object THEN s.Results ELSE '{{}}' END) e
), member_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entry_key, party_key ORDER BY pos DESC) AS from_end,
         count(*) OVER (PARTITION BY entry_key, party_key) AS occurrences
  FROM member_raw
), members AS (
  SELECT entry_key, party_key, occurrences,
    CASE WHEN vtype IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(vtext AS DOUBLE)
         WHEN vtype = 'VARCHAR' THEN TRY_CAST(regexp_extract(vstring, '{DECIMAL_TEXT}', 1) AS DOUBLE)
    END AS percent
  FROM member_ranked WHERE from_end = 1
), member_stats AS (
  SELECT entry_key, count(*) AS n_members,
         bool_or({_int('party_key')} IS NULL) AS bad_name,
         bool_or(percent IS NULL) AS bad_value
  FROM members GROUP BY entry_key
), checked AS (
  SELECT s.*, coalesce(m.n_members, 0) AS n_members,
    CASE
      WHEN s.Results IS NOT NULL AND NOT s.is_object THEN 'Results is not a JSON object'
      WHEN coalesce(m.n_members, 0) = 0 THEN NULL
      WHEN {_int('s.entry_key')} IS NULL THEN 'entry_key is not an integer'
      WHEN {_int('s.Surveyed_Persons', 'INTEGER')} IS NULL THEN 'Surveyed_Persons is not a 32-bit integer'
      WHEN {_int('s.Parliament_ID')} IS NULL THEN 'Parliament_ID is not an integer'
      WHEN {_int('s.Institute_ID')} IS NULL THEN 'Institute_ID is not an integer'
      WHEN {_int('s.Tasker_ID')} IS NULL THEN 'Tasker_ID is not an integer'
      WHEN {_int('s.Method_ID')} IS NULL THEN 'Method_ID is not an integer'
      WHEN s.Survey_Period IS NULL THEN 'Survey_Period is missing'
      WHEN {_date('s.Date')} IS NULL THEN 'Date is not a yyyy-MM-dd calendar date'
      WHEN {_date('s.Survey_Period.Date_Start')} IS NULL THEN 'Date_Start is not a yyyy-MM-dd calendar date'
      WHEN {_date('s.Survey_Period.Date_End')} IS NULL THEN 'Date_End is not a yyyy-MM-dd calendar date'
      WHEN m.bad_name THEN 'a Results member name is not an integer'
      WHEN m.bad_value THEN 'a Results member value is not a number'
    END AS reason
  FROM shaped s LEFT JOIN member_stats m USING (entry_key)
), fact_surveys AS (
  SELECT {_int('c.entry_key')} AS survey_id, {_int('m.party_key')} AS party_id,
         {_int('c.Institute_ID')} AS institute_id, {_int('c.Parliament_ID')} AS parliament_id,
         {_int('c.Method_ID')} AS method_id, {_int('c.Tasker_ID')} AS tasker_id,
         m.percent AS survey_result_by_percent, {_date('c.Date')} AS survey_publish_date,
         {_date('c.Survey_Period.Date_Start')} AS survey_start_date,
         {_date('c.Survey_Period.Date_End')} AS survey_end_date,
         {_int('c.Surveyed_Persons', 'INTEGER')} AS total_surveyees
  FROM checked c JOIN members m USING (entry_key)
  WHERE c.reason IS NULL AND c.n_members > 0
), surveys AS (
  SELECT DISTINCT survey_id, institute_id, parliament_id, method_id, tasker_id, survey_publish_date,
         survey_start_date, survey_end_date, total_surveyees
  FROM fact_surveys
), dim_parliaments AS (
  SELECT {_int('entry_key')} AS parliament_id, Name AS parliament_name, Shortcut AS parliament_shortcut,
         Election AS parliament_election FROM parliament_entries
), dim_parties AS (
  SELECT {_int('entry_key')} AS party_id, Name AS party_name, Shortcut AS party_shortcut FROM party_entries
), dim_institutes AS (
  SELECT {_int('entry_key')} AS institute_id, Name AS institute_name FROM institute_entries
), dim_methods AS (
  SELECT {_int('entry_key')} AS method_id, Name AS method_name FROM method_entries
), dim_taskers AS (
  SELECT {_int('entry_key')} AS tasker_id, Name AS tasker_name FROM tasker_entries
), enriched AS (
  SELECT coalesce(j.party_id, pa.party_id) AS party_id, j.parliament_id, j.survey_id, j.institute_id,
         j.method_id, j.tasker_id, j.survey_result_by_percent, j.survey_publish_date, j.survey_start_date,
         j.survey_end_date, j.total_surveyees, j.parliament_name, j.parliament_shortcut,
         j.parliament_election, pa.party_name, pa.party_shortcut
  FROM (
    SELECT coalesce(f.parliament_id, p.parliament_id) AS parliament_id, f.party_id, f.survey_id,
           f.institute_id, f.method_id, f.tasker_id, f.survey_result_by_percent, f.survey_publish_date,
           f.survey_start_date, f.survey_end_date, f.total_surveyees, p.parliament_name,
           p.parliament_shortcut, p.parliament_election
    FROM fact_surveys f FULL OUTER JOIN dim_parliaments p ON f.parliament_id = p.parliament_id
  ) j FULL OUTER JOIN dim_parties pa ON j.party_id = pa.party_id
), curated AS (
  SELECT e.*, e.parliament_id AS segment_id, e.parliament_name AS segment_name
  FROM enriched e WHERE e.parliament_id IN (SELECT parliament_id FROM dim_parliaments)
)
"""

SURVEY_ENTRIES_LATEST = STAR_PRELUDE + "SELECT * FROM latest"

ENTRY_VALIDATION = STAR_PRELUDE + "SELECT entry_key, landed_at, reason FROM checked WHERE reason IS NOT NULL"

RESULTS_UNNEST = (
    STAR_PRELUDE
    + """SELECT m.entry_key, m.party_key, m.percent, CAST(s.n_members AS INTEGER) AS members
FROM members m JOIN member_stats s USING (entry_key)"""
)

DUPLICATE_RESULT_MEMBERS = (
    STAR_PRELUDE
    + """SELECT entry_key, party_key, CAST(occurrences AS INTEGER) AS occurrences, percent AS kept_percent,
       CAST(occurrences - 1 AS INTEGER) AS dropped_values
FROM members WHERE occurrences > 1"""
)

FACT_SURVEYS = STAR_PRELUDE + "SELECT * FROM fact_surveys"
DIM_PARLIAMENTS = STAR_PRELUDE + "SELECT * FROM dim_parliaments"
DIM_PARTIES = STAR_PRELUDE + "SELECT * FROM dim_parties"
DIM_INSTITUTES = STAR_PRELUDE + "SELECT * FROM dim_institutes"
DIM_METHODS = STAR_PRELUDE + "SELECT * FROM dim_methods"
DIM_TASKERS = STAR_PRELUDE + "SELECT * FROM dim_taskers"

RELANDED_ENTRIES = """
SELECT entry_key, count(*) AS copies, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT (Date, Survey_Period, Surveyed_Persons, Parliament_ID, Institute_ID, Tasker_ID,
                       Method_ID, Results)) > 1 AS changed
FROM survey_entries GROUP BY entry_key HAVING count(*) >= 2
"""

LOAD_RUN_SUMMARY = (
    STAR_PRELUDE
    + """, per_table AS (
  SELECT 'parliament_entries' AS table_name, count(*) AS rows_read, count(DISTINCT entry_key) AS distinct_keys FROM parliament_entries
  UNION ALL SELECT 'party_entries', count(*), count(DISTINCT entry_key) FROM party_entries
  UNION ALL SELECT 'institute_entries', count(*), count(DISTINCT entry_key) FROM institute_entries
  UNION ALL SELECT 'method_entries', count(*), count(DISTINCT entry_key) FROM method_entries
  UNION ALL SELECT 'tasker_entries', count(*), count(DISTINCT entry_key) FROM tasker_entries
  UNION ALL SELECT 'survey_entries', count(*), count(DISTINCT entry_key) FROM survey_entries
), survey_stats AS (
  SELECT 'survey_entries' AS table_name, count(*) AS latest_kept,
         count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
         count(*) FILTER (WHERE reason IS NULL AND n_members = 0) AS no_results,
         (SELECT count(*) FROM fact_surveys) AS fact_rows
  FROM checked
)
SELECT t.table_name, t.rows_read, t.distinct_keys, s.latest_kept, s.invalid, s.no_results, s.fact_rows
FROM per_table t LEFT JOIN survey_stats s USING (table_name)"""
)


def _label_issue_sql(table: str, id_col: str, label: str) -> str:
    space = UNICODE_SPACE
    return f"""SELECT '{table}' AS table_name, {id_col} AS id, '{label}' AS column_name, issue, {label} AS value
FROM dim_{table}, (SELECT unnest(list_filter([
    CASE WHEN {label} IS NULL THEN 'null' END,
    CASE WHEN length({label}) = 0 THEN 'empty' END,
    CASE WHEN regexp_matches({label}, '^{space}|{space}$') THEN 'outer_space' END,
    CASE WHEN regexp_matches({label}, '[\\n\\r]') THEN 'line_break' END,
    CASE WHEN {label} = 'NA' THEN 'na' END], lambda x: x IS NOT NULL)) AS issue)"""


DIMENSION_LABEL_AUDIT = STAR_PRELUDE + "\nUNION ALL\n".join(
    _label_issue_sql(t, i, label)
    for t, i, labels in [
        ("parliaments", "parliament_id", ["parliament_name", "parliament_shortcut", "parliament_election"]),
        ("institutes", "institute_id", ["institute_name"]),
        ("taskers", "tasker_id", ["tasker_name"]),
        ("methods", "method_id", ["method_name"]),
        ("parties", "party_id", ["party_name", "party_shortcut"]),
    ]
    for label in labels
)

DUPLICATE_SURVEY_CONTENT = (
    STAR_PRELUDE
    + """, content AS (
  SELECT survey_id, parliament_id, institute_id, tasker_id, method_id, survey_publish_date, survey_start_date,
         survey_end_date, total_surveyees,
         list_sort(list({'party_id': party_id, 'percent': survey_result_by_percent})) AS result_set
  FROM fact_surveys
  GROUP BY ALL
), grouped AS (
  SELECT *, min(survey_id) OVER g AS group_id, count(*) OVER g AS group_size
  FROM content
  WINDOW g AS (PARTITION BY parliament_id, institute_id, tasker_id, method_id, survey_publish_date,
               survey_start_date, survey_end_date, total_surveyees, result_set)
)
SELECT survey_id, group_id, group_size FROM grouped WHERE group_size >= 2"""
)

LANDING_LATENCY_BY_DAY = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS rows, count(DISTINCT entry_key) AS keys,
       count(pub) AS dated,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - pub > 7) AS late,
       CAST(max(CAST(landed_at AS DATE) - pub) AS INTEGER) AS max_delay_days
FROM (SELECT *, {_date('Date')} AS pub FROM survey_entries)
GROUP BY 1
"""

ENRICHED_SURVEYS = STAR_PRELUDE + "SELECT * FROM enriched"

SURVEY_RESULT_BY_PARTY = (
    STAR_PRELUDE
    + """SELECT survey_result_by_percent, survey_publish_date, survey_start_date, survey_end_date, total_surveyees,
       party_name, party_shortcut, parliament_shortcut FROM enriched"""
)

CURATED_ROWS = STAR_PRELUDE + "SELECT * FROM curated"

JOIN_PARLIAMENTS = (
    STAR_PRELUDE
    + """SELECT coalesce(f.parliament_id, p.parliament_id) AS parliament_id, f.survey_id, f.party_id, f.institute_id,
       f.method_id, f.tasker_id, f.survey_result_by_percent, f.survey_publish_date, f.survey_start_date,
       f.survey_end_date, f.total_surveyees, p.parliament_name, p.parliament_shortcut, p.parliament_election
FROM fact_surveys f FULL OUTER JOIN dim_parliaments p ON f.parliament_id = p.parliament_id"""
)

DISTINCT_PARLIAMENT_IDS = STAR_PRELUDE + "SELECT DISTINCT parliament_id FROM dim_parliaments"

DISTINCT_PARLIAMENT_NAMES = STAR_PRELUDE + "SELECT DISTINCT parliament_name FROM dim_parliaments"

PARLIAMENT_EXTRACT = STAR_PRELUDE + "SELECT * EXCLUDE (segment_id, segment_name) FROM curated WHERE segment_id = 0"

DISTINCT_PARLIAMENT_SEGMENTS = (
    STAR_PRELUDE + "SELECT parliament_id AS segment_id, parliament_name AS segment_name FROM dim_parliaments"
)

CURATED_EXTRACT_COUNTS = (
    STAR_PRELUDE
    + """SELECT segment_id, any_value(segment_name) AS segment_name, count(*) AS rows,
       count(DISTINCT survey_id) AS surveys, count(DISTINCT party_id) AS parties,
       count(survey_id) = 0 AS padded
FROM curated GROUP BY segment_id"""
)

ORPHAN_FACT_ROWS = (
    STAR_PRELUDE
    + """SELECT f.*, f.party_id NOT IN (SELECT party_id FROM dim_parties) AS unknown_party,
       f.parliament_id NOT IN (SELECT parliament_id FROM dim_parliaments) AS unknown_parliament
FROM fact_surveys f
WHERE f.party_id NOT IN (SELECT party_id FROM dim_parties)
   OR f.parliament_id NOT IN (SELECT parliament_id FROM dim_parliaments)"""
)

UNPOLLED_DIMENSION_ROWS = (
    STAR_PRELUDE
    + """SELECT 'parliament' AS kind, parliament_id AS id, parliament_name AS name, parliament_shortcut AS shortcut
FROM dim_parliaments WHERE parliament_id NOT IN (SELECT parliament_id FROM fact_surveys)
UNION ALL
SELECT 'party', party_id, party_name, party_shortcut
FROM dim_parties WHERE party_id NOT IN (SELECT party_id FROM fact_surveys)"""
)


def _unknown_kind(kind: str, col: str, dim: str) -> str:
    return f"""SELECT '{kind}' AS kind, count(*) AS result_rows, count(DISTINCT survey_id) AS surveys,
       count(DISTINCT {col}) AS ids
FROM fact_surveys WHERE {col} NOT IN (SELECT {col} FROM {dim})"""


UNKNOWN_REFERENCE_SUMMARY = STAR_PRELUDE + "\nUNION ALL\n".join(
    _unknown_kind(k, c, d)
    for k, c, d in [
        ("parliament", "parliament_id", "dim_parliaments"),
        ("party", "party_id", "dim_parties"),
        ("institute", "institute_id", "dim_institutes"),
        ("method", "method_id", "dim_methods"),
        ("tasker", "tasker_id", "dim_taskers"),
    ]
)

SURVEY_RESULT_TOTALS = (
    STAR_PRELUDE
    + """SELECT survey_id, any_value(parliament_id) AS parliament_id, any_value(institute_id) AS institute_id,
       any_value(survey_publish_date) AS survey_publish_date, CAST(count(*) AS INTEGER) AS parties,
       sum(survey_result_by_percent) AS total_percent, max(survey_result_by_percent) AS max_percent
FROM fact_surveys GROUP BY survey_id"""
)

SURVEY_LEADER_MARGIN = (
    STAR_PRELUDE
    + """, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY survey_result_by_percent DESC, party_id) AS pos
  FROM fact_surveys
)
SELECT a.survey_id, a.parliament_id, a.survey_publish_date, a.party_id AS leader_party_id,
       a.survey_result_by_percent AS leader_percent, b.party_id AS runner_up_party_id,
       b.survey_result_by_percent AS runner_up_percent,
       a.survey_result_by_percent - b.survey_result_by_percent AS margin
FROM ordered a LEFT JOIN ordered b ON a.survey_id = b.survey_id AND b.pos = 2
WHERE a.pos = 1"""
)

PARTY_RANK_IN_SURVEY = (
    STAR_PRELUDE
    + """SELECT survey_id, party_id, survey_result_by_percent AS percent,
       CAST(rank() OVER (PARTITION BY survey_id ORDER BY survey_result_by_percent DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY survey_id) AS INTEGER) AS parties
FROM fact_surveys"""
)

FIELDWORK_DURATION_STATS = (
    STAR_PRELUDE
    + """SELECT s.institute_id, i.institute_name, count(*) AS surveys,
       avg(s.survey_end_date - s.survey_start_date + 1) AS avg_field_days,
       CAST(min(s.survey_end_date - s.survey_start_date + 1) AS INTEGER) AS min_field_days,
       CAST(max(s.survey_end_date - s.survey_start_date + 1) AS INTEGER) AS max_field_days,
       avg(s.survey_publish_date - s.survey_end_date) AS avg_lag_days
FROM surveys s LEFT JOIN dim_institutes i USING (institute_id)
GROUP BY s.institute_id, i.institute_name"""
)

MONTHLY_POLL_VOLUME = (
    STAR_PRELUDE
    + """, by_rows AS (
  SELECT CAST(date_trunc('month', survey_publish_date) AS DATE) AS month, count(DISTINCT survey_id) AS surveys,
         count(*) AS result_rows, count(DISTINCT parliament_id) AS parliaments,
         count(DISTINCT institute_id) AS institutes
  FROM fact_surveys GROUP BY 1
), by_survey AS (
  SELECT CAST(date_trunc('month', survey_publish_date) AS DATE) AS month, sum(total_surveyees) AS respondents
  FROM surveys GROUP BY 1
)
SELECT r.month, r.surveys, r.result_rows, r.parliaments, r.institutes, s.respondents
FROM by_rows r JOIN by_survey s USING (month)"""
)

PARTY_PRESENCE = (
    STAR_PRELUDE
    + """SELECT f.party_id, p.party_name, p.party_shortcut, count(DISTINCT f.parliament_id) AS parliaments,
       count(DISTINCT f.survey_id) AS surveys, min(f.survey_publish_date) AS first_publish_date,
       max(f.survey_publish_date) AS last_publish_date, avg(f.survey_result_by_percent) AS avg_percent
FROM fact_surveys f LEFT JOIN dim_parties p USING (party_id)
GROUP BY f.party_id, p.party_name, p.party_shortcut"""
)

RESPONDENTS_BY_PARLIAMENT_YEAR = (
    STAR_PRELUDE
    + """SELECT s.parliament_id, CAST(year(s.survey_publish_date) AS INTEGER) AS year, p.parliament_name,
       count(*) AS surveys, sum(s.total_surveyees) AS respondents, sum(s.total_surveyees) / count(*) AS avg_sample
FROM surveys s LEFT JOIN dim_parliaments p USING (parliament_id)
GROUP BY s.parliament_id, 2, p.parliament_name"""
)

SURVEY_COUNTS_BY_INSTITUTE_YEAR = (
    STAR_PRELUDE
    + """SELECT s.institute_id, CAST(year(s.survey_publish_date) AS INTEGER) AS year, i.institute_name,
       count(*) AS surveys, sum(s.total_surveyees) AS respondents, count(DISTINCT s.parliament_id) AS parliaments
FROM surveys s LEFT JOIN dim_institutes i USING (institute_id)
GROUP BY s.institute_id, 2, i.institute_name"""
)

METHOD_MIX_BY_YEAR = (
    STAR_PRELUDE
    + """SELECT CAST(year(s.survey_publish_date) AS INTEGER) AS year, s.method_id, m.method_name, count(*) AS surveys,
       count(*) / sum(count(*)) OVER (PARTITION BY year(s.survey_publish_date)) AS share
FROM surveys s LEFT JOIN dim_methods m USING (method_id)
GROUP BY 1, s.method_id, m.method_name, year(s.survey_publish_date)"""
)

TASKER_ACTIVITY = (
    STAR_PRELUDE
    + """SELECT s.tasker_id, t.tasker_name, count(*) AS surveys, count(DISTINCT s.institute_id) AS institutes,
       count(DISTINCT s.parliament_id) AS parliaments, min(s.survey_publish_date) AS first_publish_date,
       max(s.survey_publish_date) AS last_publish_date
FROM surveys s LEFT JOIN dim_taskers t USING (tasker_id)
GROUP BY s.tasker_id, t.tasker_name"""
)

INSTITUTE_PARLIAMENT_COVERAGE = (
    STAR_PRELUDE
    + """SELECT s.institute_id, s.parliament_id, i.institute_name, p.parliament_name, count(*) AS surveys,
       min(s.survey_publish_date) AS first_publish_date, max(s.survey_publish_date) AS last_publish_date
FROM surveys s LEFT JOIN dim_institutes i USING (institute_id) LEFT JOIN dim_parliaments p USING (parliament_id)
GROUP BY s.institute_id, s.parliament_id, i.institute_name, p.parliament_name"""
)

DRILLDOWN_ROLLUP = (
    STAR_PRELUDE
    + """SELECT CAST(CASE grouping(parliament_id, party_id, year(survey_publish_date))
              WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       parliament_id, party_id, CAST(year(survey_publish_date) AS INTEGER) AS year,
       count(*) AS result_rows, count(DISTINCT survey_id) AS surveys, avg(survey_result_by_percent) AS avg_percent
FROM fact_surveys
GROUP BY ROLLUP (parliament_id, party_id, year(survey_publish_date))"""
)

PARTY_MONTHLY_AVERAGE = (
    STAR_PRELUDE
    + """SELECT parliament_id, party_id, CAST(date_trunc('month', survey_publish_date) AS DATE) AS month,
       count(*) AS surveys, avg(survey_result_by_percent) AS avg_percent,
       min(survey_result_by_percent) AS min_percent, max(survey_result_by_percent) AS max_percent
FROM fact_surveys GROUP BY 1, 2, 3"""
)

SAMPLE_WEIGHTED_AVERAGE = (
    STAR_PRELUDE
    + """SELECT parliament_id, party_id, CAST(date_trunc('month', survey_publish_date) AS DATE) AS month,
       sum(total_surveyees) AS respondents,
       CASE WHEN sum(total_surveyees) <> 0
            THEN sum(survey_result_by_percent * total_surveyees) / sum(total_surveyees) END AS weighted_percent,
       count(*) AS surveys
FROM fact_surveys GROUP BY 1, 2, 3"""
)

PARTY_ROLLING_AVERAGE = (
    STAR_PRELUDE
    + """, days AS (SELECT DISTINCT parliament_id, survey_publish_date AS as_of_date FROM fact_surveys)
SELECT d.parliament_id, f.party_id, d.as_of_date, count(*) AS surveys, avg(f.survey_result_by_percent) AS avg_percent
FROM days d JOIN fact_surveys f
  ON f.parliament_id = d.parliament_id
 AND f.survey_publish_date BETWEEN d.as_of_date - 29 AND d.as_of_date
GROUP BY 1, 2, 3"""
)

PARTY_TREND_SLOPE = (
    STAR_PRELUDE
    + """, last AS (SELECT parliament_id, max(survey_publish_date) AS last_day FROM fact_surveys GROUP BY 1)
SELECT f.parliament_id, f.party_id, count(*) AS results, avg(f.survey_result_by_percent) AS avg_percent,
       CASE WHEN var_pop(CAST(f.survey_publish_date - DATE '1970-01-01' AS DOUBLE)) > 0
            THEN 30 * regr_slope(f.survey_result_by_percent, CAST(f.survey_publish_date - DATE '1970-01-01' AS DOUBLE))
       END AS slope_per_30_days
FROM fact_surveys f JOIN last l USING (parliament_id)
WHERE f.survey_publish_date >= l.last_day - 179
GROUP BY 1, 2 HAVING count(*) >= 2"""
)

PARTY_CHANGE_VS_PREVIOUS = (
    STAR_PRELUDE
    + """, ordered AS (
  SELECT survey_id, parliament_id, institute_id,
         lag(survey_id) OVER (PARTITION BY parliament_id, institute_id ORDER BY survey_publish_date, survey_id) AS prev
  FROM surveys
)
SELECT f.survey_id, f.party_id, f.parliament_id, f.institute_id, f.survey_result_by_percent AS percent,
       o.prev AS previous_survey_id, p.survey_result_by_percent AS previous_percent,
       f.survey_result_by_percent - p.survey_result_by_percent AS change
FROM fact_surveys f JOIN ordered o USING (survey_id)
LEFT JOIN fact_surveys p ON p.survey_id = o.prev AND p.party_id = f.party_id"""
)

INSTITUTE_HOUSE_EFFECT = (
    STAR_PRELUDE
    + """, cells AS (
  SELECT parliament_id, party_id, CAST(date_trunc('month', survey_publish_date) AS DATE) AS month, institute_id,
         survey_result_by_percent AS pct
  FROM fact_surveys
), refs AS (
  SELECT a.*, (SELECT avg(b.pct) FROM cells b WHERE b.parliament_id = a.parliament_id AND b.party_id = a.party_id
               AND b.month = a.month AND b.institute_id <> a.institute_id) AS reference
  FROM cells a
)
SELECT r.institute_id, r.parliament_id, r.party_id, i.institute_name, count(*) AS results,
       avg(r.pct - r.reference) AS house_effect
FROM refs r LEFT JOIN dim_institutes i USING (institute_id)
WHERE r.reference IS NOT NULL
GROUP BY r.institute_id, r.parliament_id, r.party_id, i.institute_name"""
)

OUTLIER_RESULTS = (
    STAR_PRELUDE
    + """, refs AS (
  SELECT a.survey_id, a.party_id, a.parliament_id, a.institute_id, a.survey_publish_date, a.total_surveyees,
         a.survey_result_by_percent AS percent, sum(TRY_CAST(b.survey_result_by_percent AS DECIMAL(28, 9)))::DOUBLE / count(*) AS reference
  FROM fact_surveys a JOIN fact_surveys b
    ON b.parliament_id = a.parliament_id AND b.party_id = a.party_id AND b.institute_id <> a.institute_id
   AND abs(date_diff('day', a.survey_publish_date, b.survey_publish_date)) <= 14
  GROUP BY ALL
), scores AS (
  SELECT *, (percent - reference) / sqrt(reference * (100 - reference) / total_surveyees) AS score
  FROM refs WHERE reference > 0 AND reference < 100 AND total_surveyees > 0
)
SELECT * FROM scores WHERE abs(score) > 3"""
)

_LATEST_PER_INSTITUTE = """, latest_poll AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY parliament_id, institute_id
                                 ORDER BY survey_publish_date DESC, survey_id DESC) AS rn
    FROM surveys
  ) WHERE rn = 1
)
"""

LATEST_POLL_PER_INSTITUTE = (
    STAR_PRELUDE
    + _LATEST_PER_INSTITUTE
    + """SELECT l.parliament_id, l.institute_id, l.survey_id, l.survey_publish_date, f.party_id,
       f.survey_result_by_percent AS percent
FROM latest_poll l JOIN fact_surveys f USING (survey_id)"""
)

CURRENT_STANDINGS = (
    STAR_PRELUDE
    + _LATEST_PER_INSTITUTE
    + """, as_of AS (SELECT parliament_id, max(survey_publish_date) AS as_of_date FROM surveys GROUP BY 1)
SELECT f.parliament_id, f.party_id, p.party_name, count(*) AS institutes, avg(f.survey_result_by_percent) AS avg_percent,
       min(f.survey_result_by_percent) AS min_percent, max(f.survey_result_by_percent) AS max_percent, a.as_of_date
FROM latest_poll l JOIN as_of a USING (parliament_id) JOIN fact_surveys f USING (survey_id)
LEFT JOIN dim_parties p ON p.party_id = f.party_id
WHERE l.survey_publish_date >= a.as_of_date - 90
GROUP BY f.parliament_id, f.party_id, p.party_name, a.as_of_date"""
)

POLL_OF_POLLS_DAILY = (
    STAR_PRELUDE
    + """, span AS (SELECT parliament_id, min(survey_publish_date) AS first_day, max(survey_publish_date) AS last_day
              FROM surveys GROUP BY 1),
days AS (SELECT parliament_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
candidates AS (
  SELECT d.parliament_id, d.day, s.institute_id, s.survey_id,
         row_number() OVER (PARTITION BY d.parliament_id, d.day, s.institute_id
                            ORDER BY s.survey_publish_date DESC, s.survey_id DESC) AS rn
  FROM days d JOIN surveys s ON s.parliament_id = d.parliament_id
   AND s.survey_publish_date <= d.day AND s.survey_publish_date >= d.day - 90
)
SELECT c.parliament_id, c.day, f.party_id, count(*) AS institutes, avg(f.survey_result_by_percent) AS avg_percent
FROM candidates c JOIN fact_surveys f USING (survey_id)
WHERE c.rn = 1
GROUP BY 1, 2, 3"""
)

TOP_PARTIES_PER_PARLIAMENT = (
    STAR_PRELUDE
    + """, last AS (SELECT parliament_id, max(survey_publish_date) AS last_day FROM fact_surveys GROUP BY 1),
means AS (
  SELECT f.parliament_id, f.party_id, avg(f.survey_result_by_percent) AS avg_percent, count(*) AS surveys
  FROM fact_surveys f JOIN last l USING (parliament_id)
  WHERE f.survey_publish_date >= l.last_day - 89
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY parliament_id ORDER BY avg_percent DESC, party_id) AS INTEGER) AS rank
  FROM means
)
SELECT r.parliament_id, r.rank, r.party_id, p.party_name, r.avg_percent, r.surveys
FROM ranked r LEFT JOIN dim_parties p USING (party_id) WHERE r.rank <= 3"""
)

STREAMING_DAILY_POLL_COUNTS = f"""
WITH dated AS (
  SELECT entry_key, landed_at, {_date('Date')} AS publish_date FROM survey_entries
), per_landing AS (
  SELECT landed_at, max(publish_date) AS m FROM dated WHERE publish_date IS NOT NULL GROUP BY landed_at
), marks AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM per_landing
)
SELECT d.publish_date, count(DISTINCT d.entry_key) AS surveys
FROM dated d JOIN marks k USING (landed_at)
WHERE d.publish_date IS NOT NULL AND (k.earlier_max IS NULL OR d.publish_date >= k.earlier_max - 14)
GROUP BY d.publish_date
"""

SWING_SINCE_ELECTION = f"""
WITH standings AS ({CURRENT_STANDINGS}), results AS (SELECT DISTINCT * FROM election_results),
parliament AS (
  SELECT s.parliament_id, (SELECT max(election_date) FROM results r
                           WHERE r.parliament_id = s.parliament_id AND r.election_date <= s.as_of_date) AS election_date
  FROM (SELECT DISTINCT parliament_id, as_of_date FROM standings) s
), last_results AS (SELECT r.* FROM results r JOIN parliament USING (parliament_id, election_date)),
pairs AS (SELECT parliament_id, party_id FROM standings UNION SELECT parliament_id, party_id FROM last_results)
SELECT p.parliament_id, p.party_id, n.Name AS party_name, d.election_date, s.avg_percent,
       r.percent AS election_percent, s.avg_percent - r.percent AS swing
FROM pairs p JOIN parliament d USING (parliament_id)
LEFT JOIN standings s USING (parliament_id, party_id)
LEFT JOIN last_results r USING (parliament_id, party_id)
LEFT JOIN party_entries n ON TRY_CAST(n.entry_key AS BIGINT) = p.party_id
"""

INSTITUTE_ACCURACY = (
    STAR_PRELUDE
    + """, results AS (SELECT DISTINCT * FROM election_results),
last_poll AS (
  SELECT e.parliament_id, e.election_date, s.institute_id,
         arg_max(s.survey_id, (s.survey_publish_date, s.survey_id)) AS survey_id
  FROM (SELECT DISTINCT parliament_id, election_date FROM results) e
  JOIN surveys s ON s.parliament_id = e.parliament_id AND s.survey_publish_date < e.election_date
  GROUP BY ALL
)
SELECT l.institute_id, l.parliament_id, f.party_id, i.institute_name, count(*) AS elections,
       avg(abs(f.survey_result_by_percent - r.percent)) AS mean_abs_error
FROM last_poll l JOIN fact_surveys f USING (survey_id)
JOIN results r ON r.parliament_id = l.parliament_id AND r.election_date = l.election_date AND r.party_id = f.party_id
LEFT JOIN dim_institutes i ON i.institute_id = l.institute_id
GROUP BY ALL"""
)

CLIENT_GROUPS = (
    STAR_PRELUDE
    + f""", named AS (
  SELECT tasker_id, tasker_name,
         nullif(lower(trim(regexp_replace(tasker_name, '{UNICODE_SPACE}+', ' ', 'g'))), '') AS name
  FROM dim_taskers
), grouped AS (
  SELECT *, min(tasker_id) OVER (PARTITION BY coalesce(name, ''), CASE WHEN name IS NULL THEN tasker_id END) AS client_id
  FROM named
)
SELECT g.client_id, max(CASE WHEN g.tasker_id = g.client_id THEN g.tasker_name END) AS client_name,
       count(DISTINCT g.tasker_id) AS ids, count(DISTINCT f.survey_id) AS surveys,
       max(f.survey_publish_date) AS last_publish_date
FROM grouped g LEFT JOIN fact_surveys f ON f.tasker_id = g.tasker_id
GROUP BY g.client_id"""
)

LEADING_PARTY_PERIODS = f"""
WITH daily AS ({POLL_OF_POLLS_DAILY}), names AS ({DIM_PARTIES}),
leaders AS (
  SELECT * FROM daily WHERE party_id <> 0
  QUALIFY row_number() OVER (PARTITION BY parliament_id, day ORDER BY round(avg_percent, 6) DESC, party_id) = 1
), changes AS (
  SELECT *, (lag(party_id) OVER w IS DISTINCT FROM party_id OR lag(day) OVER w <> day - 1)::INT AS begins
  FROM leaders WINDOW w AS (PARTITION BY parliament_id ORDER BY day)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY parliament_id ORDER BY day) AS period FROM changes
)
SELECT parliament_id, min(day) AS from_day, max(day) AS to_day, party_id, any_value(party_name) AS party_name,
       count(*)::INT AS days, avg(avg_percent) AS avg_percent
FROM numbered LEFT JOIN names USING (party_id) GROUP BY parliament_id, period, party_id"""

POLL_ERROR_BY_LEAD_TIME = f"""
WITH daily AS ({POLL_OF_POLLS_DAILY}), results AS (SELECT DISTINCT * FROM election_results),
weeks AS (SELECT unnest(range(0, 2000))::INT AS weeks_before),
compared AS (
  SELECT w.weeks_before, r.party_id, d.avg_percent - r.percent AS error
  FROM results r CROSS JOIN weeks w
  JOIN daily d ON d.parliament_id = r.parliament_id AND d.party_id = r.party_id AND d.day = r.election_date - 1 - 7 * w.weeks_before
  WHERE NOT EXISTS (
    SELECT 1 FROM results p WHERE p.parliament_id = r.parliament_id AND p.election_date < r.election_date AND p.election_date >= d.day)
)
SELECT weeks_before, party_id, count(*) AS elections, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM compared GROUP BY 1, 2"""

PARTY_COMOVEMENT = f"""
WITH monthly AS ({PARTY_MONTHLY_AVERAGE}),
changes AS (
  SELECT n.parliament_id, n.party_id, n.month, n.avg_percent - o.avg_percent AS change
  FROM monthly n JOIN monthly o ON o.parliament_id = n.parliament_id AND o.party_id = n.party_id AND o.month + INTERVAL 1 MONTH = n.month
)
SELECT a.parliament_id, a.party_id AS party_a, b.party_id AS party_b, count(*) AS months,
       CASE WHEN count(DISTINCT round(a.change, 6)) > 1 AND count(DISTINCT round(b.change, 6)) > 1 THEN
         covar_pop(a.change, b.change) / (stddev_pop(a.change) * stddev_pop(b.change)) END AS correlation
FROM changes a JOIN changes b ON b.parliament_id = a.parliament_id AND b.month = a.month AND a.party_id < b.party_id
GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

# Query name -> DuckDB statement of its result.
BY_QUERY = {
    "survey_entries_latest": SURVEY_ENTRIES_LATEST,
    "entry_validation": ENTRY_VALIDATION,
    "results_unnest": RESULTS_UNNEST,
    "duplicate_result_members": DUPLICATE_RESULT_MEMBERS,
    "fact_surveys": FACT_SURVEYS,
    "dim_parliaments": DIM_PARLIAMENTS,
    "dim_parties": DIM_PARTIES,
    "dim_institutes": DIM_INSTITUTES,
    "dim_methods": DIM_METHODS,
    "dim_taskers": DIM_TASKERS,
    "relanded_entries": RELANDED_ENTRIES,
    "load_run_summary": LOAD_RUN_SUMMARY,
    "dimension_label_audit": DIMENSION_LABEL_AUDIT,
    "duplicate_survey_content": DUPLICATE_SURVEY_CONTENT,
    "landing_latency_by_day": LANDING_LATENCY_BY_DAY,
    "enriched_surveys": ENRICHED_SURVEYS,
    "survey_result_by_party": SURVEY_RESULT_BY_PARTY,
    "curated_rows": CURATED_ROWS,
    "join_parliaments": JOIN_PARLIAMENTS,
    "serving_join_on": SURVEY_RESULT_BY_PARTY,
    "distinct_parliament_ids": DISTINCT_PARLIAMENT_IDS,
    "distinct_parliament_names": DISTINCT_PARLIAMENT_NAMES,
    "parliament_extract": PARLIAMENT_EXTRACT,
    "distinct_parliament_segments": DISTINCT_PARLIAMENT_SEGMENTS,
    "curated_extract_counts": CURATED_EXTRACT_COUNTS,
    "orphan_fact_rows": ORPHAN_FACT_ROWS,
    "unpolled_dimension_rows": UNPOLLED_DIMENSION_ROWS,
    "unknown_reference_summary": UNKNOWN_REFERENCE_SUMMARY,
    "survey_result_totals": SURVEY_RESULT_TOTALS,
    "survey_leader_margin": SURVEY_LEADER_MARGIN,
    "party_rank_in_survey": PARTY_RANK_IN_SURVEY,
    "fieldwork_duration_stats": FIELDWORK_DURATION_STATS,
    "monthly_poll_volume": MONTHLY_POLL_VOLUME,
    "party_presence": PARTY_PRESENCE,
    "respondents_by_parliament_year": RESPONDENTS_BY_PARLIAMENT_YEAR,
    "survey_counts_by_institute_year": SURVEY_COUNTS_BY_INSTITUTE_YEAR,
    "method_mix_by_year": METHOD_MIX_BY_YEAR,
    "tasker_activity": TASKER_ACTIVITY,
    "institute_parliament_coverage": INSTITUTE_PARLIAMENT_COVERAGE,
    "drilldown_rollup": DRILLDOWN_ROLLUP,
    "party_monthly_average": PARTY_MONTHLY_AVERAGE,
    "sample_weighted_average": SAMPLE_WEIGHTED_AVERAGE,
    "party_rolling_average": PARTY_ROLLING_AVERAGE,
    "party_trend_slope": PARTY_TREND_SLOPE,
    "party_change_vs_previous": PARTY_CHANGE_VS_PREVIOUS,
    "institute_house_effect": INSTITUTE_HOUSE_EFFECT,
    "outlier_results": OUTLIER_RESULTS,
    "latest_poll_per_institute": LATEST_POLL_PER_INSTITUTE,
    "current_standings": CURRENT_STANDINGS,
    "poll_of_polls_daily": POLL_OF_POLLS_DAILY,
    "top_parties_per_parliament": TOP_PARTIES_PER_PARLIAMENT,
    "swing_since_election": SWING_SINCE_ELECTION,
    "institute_accuracy": INSTITUTE_ACCURACY,
    "client_groups": CLIENT_GROUPS,
    "party_comovement": PARTY_COMOVEMENT,
    "leading_party_periods": LEADING_PARTY_PERIODS,
    "poll_error_by_lead_time": POLL_ERROR_BY_LEAD_TIME,
}
