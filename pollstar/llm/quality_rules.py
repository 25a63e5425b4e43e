"""Quality rules whose cutoffs follow the data.

Each document is measured, and quantile sketches of the measures are kept per language and
source. Cutoffs are fences around the middle half of a group's documents: a document far
outside of what its language and source usually hold is rejected. The sketches can be
merged, so groups with few documents borrow the fences of their language, or of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollstar.functions.parsing import keep_rows
from pollstar.llm.storage import free_name, stored

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Measure:
    """The ratio of two counts, how far beyond the fence is still fine, and whether small values are odd too."""

    name: str
    part: str
    whole: str
    tolerance: float
    low: bool = False

    def of(self, counts: str) -> Column:
        return F.col(f"{counts}.{self.part}") / F.col(f"{counts}.{self.whole}")


MEASURES = (
    Measure("symbol_share", "n_symbols", "word_chars", 0.05),
    Measure("word_length", "word_chars", "n_words", 1.0, low=True),
    Measure("repeated_line_share", "n_dup_lines", "n_lines", 0.5),
    Measure("repeated_word_share", "n_repeat_words", "n_words", 0.3),
)
FENCE = 3.0  # times the distance between the quartiles
LEAST_DOCUMENTS = 100


def with_counts(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with counts of the whole ``text`` in a new struct column ``name``.

    ``n_repeat_words`` counts the words in three-word windows that occur twice or more.
    Each step stands in a column of its own: its array is built once per document.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines, runs, ordered = (free_name(documents, f"{name}_{x}") for x in ("words", "lines", "runs", "ordered"))
    at = free_name(documents, f"{name}_at")

    def run(i: Column) -> Column:
        w = F.col(words)
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def repeated(x: Column, k: Column) -> Column:
        o = F.col(ordered)
        return (x["run"] == F.get(o, k + 1)["run"]) | (x["run"] == F.get(o, k - 1)["run"])

    def covered(a: Column, x: Column) -> Column:
        return F.struct((x + 3).alias("end"), (a["n"] + x + 3 - F.greatest(x, a["end"])).alias("n"))

    measured = (
        documents.withColumn(words, F.array_remove(F.split(text, f"{SPACE}+"), ""))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(runs, F.when(F.size(words) > 2, F.transform(F.sequence(F.lit(0), F.size(words) - 3), run)).otherwise(F.array().cast("array<long>")))
        .withColumn(ordered, F.when(  # most texts repeat no window: theirs need no sorting
            F.size(F.array_distinct(runs)) < F.size(runs),
            F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<run:bigint,at:int>>")))
        .withColumn(at, F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["at"])))
    )
    n_repeat = F.aggregate(at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), covered, lambda a: a["n"])
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(text, f"{SPACE}+", "")),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": n_repeat,
    }
    return measured.withColumn(name, F.struct(*(c.cast("long").alias(k) for k, c in counts.items()))).select(*(documents[c] for c in documents.columns), name)


def base_failed(counts: str) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    n = F.col(f"{counts}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def fences(measured: DataFrame, counts: str) -> DataFrame:
    """Limits per (lang, source), from sketches over documents that pass the fixed rules.

    Columns ``lang``, ``source`` and, for each measure, ``<name>_low`` and ``<name>_high``.
    """
    values = measured.where(~base_failed(counts))
    groups = stored(values.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m.of(counts)).alias(m.name) for m in MEASURES)
    ), "sketches")
    merged = [F.kll_merge_agg_double(m.name).alias(f"{m.name}_wide") for m in MEASURES]
    by_lang = groups.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("n_of"), *merged)
    overall = groups.agg(*merged).first()
    if groups.isEmpty():
        return groups.select("lang", "source", *(F.lit(None).cast("double").alias(f"{m.name}_{x}") for m in MEASURES for x in ("low", "high")))
    chosen = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of")))
    limits = []
    for m, everything in zip(MEASURES, overall, strict=True):
        sketch = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(m.name)).when(F.col("n_of") >= LEAST_DOCUMENTS, F.col(f"{m.name}_wide")).otherwise(F.lit(bytes(everything)))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(x)) for x in (0.25, 0.75))
        reach = FENCE * (high - low) + m.tolerance
        limits += [(low - reach if m.low else F.lit(None).cast("double")).alias(f"{m.name}_low"), (high + reach).alias(f"{m.name}_high")]
    return stored(chosen.select("lang", "source", *limits), "fences")


def judged(measured: DataFrame, limits: DataFrame, counts: str, verdict: str) -> DataFrame:
    """``measured``, which holds the struct ``counts``, with the boolean ``verdict``: true for rows to keep."""
    limits = limits.select([F.col(c).alias(f"{verdict}_{c}") for c in limits.columns])
    inside = ~base_failed(counts)
    for m in MEASURES:
        inside &= F.when(base_failed(counts), False).otherwise(m.of(counts).between(
            F.coalesce(F.col(f"{verdict}_{m.name}_low"), F.lit(float("-inf"))), F.coalesce(F.col(f"{verdict}_{m.name}_high"), F.lit(float("inf")))
        ))
    same = F.col("lang").eqNullSafe(F.col(f"{verdict}_lang")) & F.col("source").eqNullSafe(F.col(f"{verdict}_source"))
    return measured.join(limits, same, "left").select(*measured.columns, inside.alias(verdict))


def document_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the fixed rules reject it, and whether it is kept.

    A null text has no words, and like any text with few words it is rejected. Null
    languages and sources are groups of their own. Repeated rows are judged alike.
    """
    measured = with_counts(documents.select("doc_id", "text", "lang", "source"), "counts").drop("text")
    measured = stored(measured, "counts")
    rows = judged(measured, fences(measured, "counts"), "counts", "kept")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *(f"counts.{x}" for x in names), base_failed("counts").alias("base_failed"), "kept")


def passing_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns.

    Texts are measured twice, for the fences and for the verdict; storing a copy of them would cost more.
    """
    counts, verdict = free_name(documents, "quality_counts"), free_name(documents, "quality_verdict")
    limits = fences(stored(with_counts(documents.select("text", "lang", "source"), counts).drop("text"), "counts"), counts)
    rows = judged(with_counts(documents, counts), limits, counts, verdict)
    return keep_rows(rows, F.col(verdict), documents.columns)
