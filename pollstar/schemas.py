"""Names and schemas of the entry tables, the trusted star and the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Entry tables: one row per entry of a snapshot section, every field kept as landed text.
PARLIAMENT_ENTRIES = "parliament_entries"
PARTY_ENTRIES = "party_entries"
INSTITUTE_ENTRIES = "institute_entries"
METHOD_ENTRIES = "method_entries"
TASKER_ENTRIES = "tasker_entries"
SURVEY_ENTRIES = "survey_entries"

ENTRY_TABLES = (
    PARLIAMENT_ENTRIES,
    PARTY_ENTRIES,
    INSTITUTE_ENTRIES,
    METHOD_ENTRIES,
    TASKER_ENTRIES,
    SURVEY_ENTRIES,
)

# Snapshot section name -> entry table it lands as.
SECTION_TABLES = {
    "Parliaments": PARLIAMENT_ENTRIES,
    "Institutes": INSTITUTE_ENTRIES,
    "Taskers": TASKER_ENTRIES,
    "Methods": METHOD_ENTRIES,
    "Parties": PARTY_ENTRIES,
    "Surveys": SURVEY_ENTRIES,
}
# Sections that are landed but never parsed.
OPAQUE_SECTIONS = ("Database",)

SURVEY_PERIOD = T.StructType(
    [
        T.StructField("Date_Start", T.StringType()),
        T.StructField("Date_End", T.StringType()),
    ]
)

# Fields of one entry of each keyed section, all leaves as text (Results stays JSON text).
SECTION_RECORDS = {
    "Parliaments": T.StructType(
        [T.StructField(n, T.StringType()) for n in ("Name", "Shortcut", "Election")]
    ),
    "Institutes": T.StructType([T.StructField("Name", T.StringType())]),
    "Taskers": T.StructType([T.StructField("Name", T.StringType())]),
    "Methods": T.StructType([T.StructField("Name", T.StringType())]),
    "Parties": T.StructType(
        [T.StructField(n, T.StringType()) for n in ("Name", "Shortcut")]
    ),
    "Surveys": T.StructType(
        [
            T.StructField("Date", T.StringType()),
            T.StructField("Survey_Period", SURVEY_PERIOD),
            T.StructField("Surveyed_Persons", T.StringType()),
            T.StructField("Parliament_ID", T.StringType()),
            T.StructField("Institute_ID", T.StringType()),
            T.StructField("Tasker_ID", T.StringType()),
            T.StructField("Method_ID", T.StringType()),
            T.StructField("Results", T.StringType()),
        ]
    ),
}

SURVEY_ENTRY_COLUMNS = (
    "entry_key",
    "landed_at",
    "Date",
    "Survey_Period",
    "Surveyed_Persons",
    "Parliament_ID",
    "Institute_ID",
    "Tasker_ID",
    "Method_ID",
    "Results",
)


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in ddl])


PARLIAMENTS = _schema(
    [
        ("parliament_id", T.LongType()),
        ("parliament_name", T.StringType()),
        ("parliament_shortcut", T.StringType()),
        ("parliament_election", T.StringType()),
    ]
)
INSTITUTES = _schema([("institute_id", T.LongType()), ("institute_name", T.StringType())])
TASKERS = _schema([("tasker_id", T.LongType()), ("tasker_name", T.StringType())])
METHODS = _schema([("method_id", T.LongType()), ("method_name", T.StringType())])
PARTIES = _schema(
    [
        ("party_id", T.LongType()),
        ("party_name", T.StringType()),
        ("party_shortcut", T.StringType()),
    ]
)
SURVEYS = _schema(
    [
        ("survey_id", T.LongType()),
        ("party_id", T.LongType()),
        ("institute_id", T.LongType()),
        ("parliament_id", T.LongType()),
        ("method_id", T.LongType()),
        ("tasker_id", T.LongType()),
        ("survey_result_by_percent", T.DoubleType()),
        ("survey_publish_date", T.DateType()),
        ("survey_start_date", T.DateType()),
        ("survey_end_date", T.DateType()),
        ("total_surveyees", T.IntegerType()),
    ]
)

# Trusted table name -> declared schema, in the order the load job writes them.
TRUSTED_TABLES = {
    "parliaments": PARLIAMENTS,
    "institutes": INSTITUTES,
    "taskers": TASKERS,
    "methods": METHODS,
    "parties": PARTIES,
    "surveys": SURVEYS,
}

FACT_COLUMNS = tuple(f.name for f in SURVEYS.fields)

# Enriched rows: merged keys first, then the other fact columns, then the labels.
ENRICHED_COLUMNS = (
    "party_id",
    "parliament_id",
    "survey_id",
    "institute_id",
    "method_id",
    "tasker_id",
    "survey_result_by_percent",
    "survey_publish_date",
    "survey_start_date",
    "survey_end_date",
    "total_surveyees",
    "parliament_name",
    "parliament_shortcut",
    "parliament_election",
    "party_name",
    "party_shortcut",
)
_TYPES = {f.name: f.dataType for table in TRUSTED_TABLES.values() for f in table.fields}
ENRICHED = _schema([(name, _TYPES[name]) for name in ENRICHED_COLUMNS])

SERVING = _schema(
    [
        ("survey_result_by_percent", T.DoubleType()),
        ("survey_publish_date", T.DateType()),
        ("survey_start_date", T.DateType()),
        ("survey_end_date", T.DateType()),
        ("total_surveyees", T.IntegerType()),
        ("party_name", T.StringType()),
        ("party_shortcut", T.StringType()),
        ("parliament_shortcut", T.StringType()),
    ]
)
SERVING_COLUMNS = tuple(f.name for f in SERVING.fields)
