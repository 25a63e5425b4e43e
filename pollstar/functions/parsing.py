"""Strict parsing of landed text into typed values.

The landed fields are kept exactly as the source sent them, so every typed value is
derived here, once, with explicit rules:

* integers: ASCII digits with an optional sign, outer white space ignored, and the
  value must fit the target type;
* decimals: a plain decimal number (no exponent, no comma), outer white space ignored;
* dates: a real calendar date written ``yyyy-MM-dd``;
* ``Results``: a JSON object from party id to percent, where the last value of a
  repeated member name counts and a value is either a JSON number or a string
  holding a plain decimal number.

Every helper returns null where the text breaks its rule, so callers decide
whether a null means "reject the entry" or "report null".
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
UNICODE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# JSON parser settings: standard JSON only.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INTEGER_TEXT = rf"^{UNICODE_SPACE}*([+-]?[0-9]+){UNICODE_SPACE}*$"
DECIMAL_TEXT = rf"^{UNICODE_SPACE}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)){UNICODE_SPACE}*$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Type names schema_of_variant reports for JSON numbers.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer value of text such as ``" 42"`` or ``"-7"``; null if not an integer or out of range."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast(type_name)


def decimal_text(c: Column | str) -> Column:
    """Double value of a plain decimal number such as ``" 21.5 "``; null otherwise (``"12,5"``)."""
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("double")


def calendar_date(c: Column | str) -> Column:
    """Date of text written exactly ``yyyy-MM-dd`` that names a real day; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def _member_percent(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", decimal_text(F.variant_get(value, "$", "string"))).when(
        kind.rlike(NUMERIC_VARIANT), F.try_variant_get(value, "$", "double")
    )


def with_result_members(df: DataFrame, results: str = "Results", out: str = "members") -> DataFrame:
    """Adds ``out``: the members of the ``results`` JSON object, one per distinct member name.

    ``out`` is ``array<struct<party_key: string, party_id: bigint, percent: double>>``
    in the order of each name's last occurrence, or null when the text is not a JSON
    object. ``party_key`` is the name as written, ``party_id`` its integer value (null
    if it is not an integer), ``percent`` the kept (last) value as a double (null if
    not numeric). The text is parsed once, in its own projection, and the member
    logic works on that array; the work stays inside one row, bounded by the survey's
    own text.
    """
    text = F.col(results)

    def member(key: Column, percent: Column) -> Column:
        return F.struct(key.alias("party_key"), integer_text(key).alias("party_id"), percent.alias("percent"))

    # As the only element of an array, the text cannot be followed by anything else.
    alone = F.concat(F.lit("["), text, F.lit("]"))

    def members_of(value_type: str, percent: Callable[[Column], Column]) -> Column:
        objects = F.from_json(alone, f"array<map<string,{value_type}>>", JSON_OPTIONS)
        return F.transform(objects, lambda o: F.transform(F.map_entries(o), lambda e: member(e["key"], percent(e["value"]))))

    # Parsed as strings, a member value keeps the text of a quoted value and gets a
    # bare number re-rendered, at times with an exponent, which the plain-decimal rule
    # rejects. Objects with a rejected value take the exact (and slower) path that
    # tells numbers from strings by their JSON type.
    staged = df.withColumn("_result_texts", F.when(text.rlike(r"^\s*\{[\s\S]*\}\s*$"), members_of("string", decimal_text)))
    rejected = F.exists(F.flatten("_result_texts"), lambda m: m["percent"].isNull())
    staged = staged.withColumn("_result_objects", F.when(rejected, members_of("variant", _member_percent)).otherwise(F.col("_result_texts")))
    staged = staged.withColumn(
        "_result_entries", F.when(F.size("_result_objects") == 1, F.get("_result_objects", F.lit(0)))
    ).drop("_result_texts", "_result_objects")
    entries = F.col("_result_entries")
    names = F.col("_result_entries.party_key")
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    # Almost every object names each party once; only the others need the last-wins pass.
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["party_key"] == e["party_key"],
        ),
    )
    members = F.when(repeated, last_wins).otherwise(entries)
    return staged.withColumn(out, members).drop("_result_entries")


def with_member_occurrences(df: DataFrame, results: str = "Results", out: str = "members") -> DataFrame:
    """:func:`with_result_members` plus ``occurrences``: how often each kept name appears."""
    staged = with_result_members(df, results, out)
    text = F.col(results)
    names = F.map_keys(F.from_json(text, "map<string,string>", JSON_OPTIONS))
    staged = staged.withColumn("_all_names", F.when(text.rlike(r"^\s*\{[\s\S]*\}\s*$"), names))
    # Names are counted only where some repeat. With two uses, Spark also parses them once per row, not per member.
    repeats = F.size("_all_names") > F.size(out)

    def occurrences(m: Column) -> Column:
        return F.when(repeats, F.size(F.filter("_all_names", lambda k: k == m["party_key"]))).otherwise(F.lit(1))

    return staged.withColumn(out, F.transform(out, lambda m: m.withField("occurrences", occurrences(m)))).drop("_all_names")


def each_member(members: str = "members") -> Column:
    """A row for each element of the parsed ``members``; none for null or an empty array.

    From a plain ``explode(column)``, Spark infers a filter on the column and copies the expressions that
    define it into that filter, as described for :func:`keep_rows`. From an expression it infers none.
    """
    return F.explode(F.when(F.size(members) > 0, F.col(members)))


def keep_rows(df: DataFrame, condition: Column, columns: list[Column | str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as ``columns`` (default: all).

    A plain ``where`` on a derived column is pushed below the projections that
    define it, and the optimizer then copies their expressions into the filter --
    for ``Results`` that means parsing the JSON again inside every lambda. Producing
    the kept row from a generator instead leaves the projections where they are, so
    each row's text is parsed exactly once.
    """
    chosen = [F.col(c) if isinstance(c, str) else c for c in (columns or df.columns)]
    row = F.struct(*chosen)
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_kept")).select("_kept.*")
