"""The serving query in SQL, over the star registered as temporary views.

Teams that read the star through SQL can register its tables as views and run the
statement as written. Labels are looked up with left joins, and the parties and
parliaments that no poll names follow as rows of their own. The fact is never
shuffled on a dimension's id: only its distinct ids are compared with the dimensions. Both comparisons
read both flags of ``named``, so Spark finds the ids in one pass and uses them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVING_SQL = """
WITH named AS (
  SELECT id, bool_or(kind = 'party') AS party, bool_or(kind = 'parliament') AS parliament
  FROM (SELECT stack(2, 'party', party_id, 'parliament', parliament_id) AS (kind, id)
        FROM (SELECT DISTINCT party_id, parliament_id FROM {p}surveys))
  GROUP BY id
)
SELECT survey_result_by_percent, survey_publish_date, survey_start_date, survey_end_date, total_surveyees,
       party_name, party_shortcut, parliament_shortcut
FROM {p}surveys
LEFT JOIN {p}parties USING (party_id)
LEFT JOIN {p}parliaments USING (parliament_id)
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, party_name, party_shortcut, NULL
FROM {p}parties LEFT ANTI JOIN named ON id = party_id AND party AND parliament IS NOT NULL
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, parliament_shortcut
FROM {p}parliaments LEFT ANTI JOIN named ON id = parliament_id AND parliament AND party IS NOT NULL
"""


def register_star(tables: dict[str, DataFrame], prefix: str = "") -> None:
    """Registers each table as the temporary view ``<prefix><name>``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")


def serving_by_sql(spark: SparkSession, prefix: str = "") -> DataFrame:
    """The serving rows from the registered views: results with labels, then unpolled parties and parliaments."""
    return spark.sql(SERVING_SQL.format(p=prefix))
