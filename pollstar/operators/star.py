"""Joining the fact to its dimensions without losing unmatched rows.

The published tables are two full outer joins (fact with parliaments, then with
parties). A sort-merge full join would shuffle every fact row twice into a few huge
partitions, because the join keys have only a handful of values and one parliament
holds a large share of the polls. The same rows come from a star rewrite that never
shuffles fact rows:

1. left-join the fact to each dimension (the planner broadcasts a dimension whose
   measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to
   a shuffle join otherwise, so no unbounded side is ever broadcast);
2. anti-join each dimension against the fact's distinct keys (partially aggregated
   on every partition, so only a few key values reach the shuffle);
3. union the padded dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.schemas import ENRICHED_COLUMNS, FACT_COLUMNS, SERVING_COLUMNS

PARLIAMENT_LABELS = ("parliament_name", "parliament_shortcut", "parliament_election")
PARTY_LABELS = ("party_name", "party_shortcut")


def fact_keys(fact: DataFrame) -> DataFrame:
    """``id, parliament_id, party_id``: every id the fact uses, flagged by where it is used.

    One partially aggregated pass serves both anti-joins below. It brings the fact down to
    its few distinct pairs of ids before these are taken apart. The flags are
    aggregate results, so each branch's filter stays above the aggregation and
    Spark runs the identical pass once and reuses it.
    """
    pairs = F.array(
        F.struct(F.lit("parliament_id").alias("kind"), F.col("parliament_id").alias("id")),
        F.struct(F.lit("party_id").alias("kind"), F.col("party_id").alias("id")),
    )
    return (
        fact.select("parliament_id", "party_id")
        .distinct()
        .select(F.explode(pairs).alias("k"))
        .groupBy(F.col("k.id").alias("id"))
        .agg(
            F.max(F.col("k.kind") == "parliament_id").alias("parliament_id"),
            F.max(F.col("k.kind") == "party_id").alias("party_id"),
        )
    )


def _unpolled(dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    keys = fact_keys(fact)
    # Both flags are read (the other one only for its null check), so column pruning
    # leaves the two branches with one identical aggregation.
    other = "party_id" if key == "parliament_id" else "parliament_id"
    ids = keys.where(F.col(key) & F.col(other).isNotNull()).select(F.col("id").alias(key))
    return dim.join(ids, key, "left_anti")


def enrich(fact: DataFrame, parliaments: DataFrame, parties: DataFrame) -> DataFrame:
    """Fact full-outer-joined to parliaments, then to parties, each key merged into one column.

    Rows: every fact row with its labels (null for an unknown id), one padded row per
    parliament that no fact row names, one per party that no fact row names.
    """
    polled = fact.join(parliaments, "parliament_id", "left").join(parties, "party_id", "left")
    polled = polled.select(*ENRICHED_COLUMNS)
    lonely_parliaments = _padded_like(_unpolled(parliaments, fact, "parliament_id"), polled)
    lonely_parties = _padded_like(_unpolled(parties, fact, "party_id"), polled)
    return polled.unionByName(lonely_parliaments).unionByName(lonely_parties)


def _padded_like(rows: DataFrame, like: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in like.schema.fields}
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
            for c in ENRICHED_COLUMNS
        ]
    )


def join_parliaments(fact: DataFrame, parliaments: DataFrame) -> DataFrame:
    """Fact full-outer-joined to parliaments on the merged ``parliament_id`` (14 columns).

    Every fact row with its parliament labels (null when unknown), plus one row per
    parliament that no fact row names, with only the parliament columns set.
    """
    columns = ["parliament_id", *[c for c in FACT_COLUMNS if c != "parliament_id"], *PARLIAMENT_LABELS]
    polled = fact.join(parliaments, "parliament_id", "left").select(*columns)
    types = {f.name: f.dataType for f in polled.schema.fields}
    lonely = _unpolled(parliaments, fact, "parliament_id")
    present = set(lonely.columns)
    padded = lonely.select(
        *[(F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in columns]
    )
    return polled.unionByName(padded)


def serving_rows(enriched: DataFrame) -> DataFrame:
    """The serving table: enriched rows without key columns, duplicates kept."""
    return enriched.select(*SERVING_COLUMNS)


def curated_rows(fact: DataFrame, parliaments: DataFrame, parties: DataFrame) -> DataFrame:
    """Enriched rows that belong to a parliament of the dimension, tagged with their segment.

    A segment is one parliament id together with the name from the same dimension row,
    so parliaments sharing a name stay apart. Facts of unknown parliaments and padded
    party rows are in no segment; an unpolled parliament gets its one padded row.
    """
    polled = fact.join(parliaments, "parliament_id", "inner").join(parties, "party_id", "left")
    polled = polled.select(*ENRICHED_COLUMNS)
    lonely = _padded_like(_unpolled(parliaments, fact, "parliament_id"), polled)
    rows = polled.unionByName(lonely)
    return rows.withColumn("segment_id", F.col("parliament_id")).withColumn(
        "segment_name", F.col("parliament_name")
    )


def parliament_segments(parliaments: DataFrame) -> DataFrame:
    """Each parliament id with the name its extract carries, both from the same row."""
    return parliaments.select(
        F.col("parliament_id").alias("segment_id"), F.col("parliament_name").alias("segment_name")
    ).distinct()


def segment_sizes(curated: DataFrame) -> DataFrame:
    """Rows, surveys and parties of every curated extract, and whether it is only a padded row.

    A polled parliament's curated rows all carry a survey id; an unpolled one has a
    single padded row without, so ``padded`` needs no second look at the fact.
    """
    return curated.groupBy("segment_id", "segment_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("survey_id").alias("surveys"),
        F.countDistinct("party_id").alias("parties"),
        (F.count("survey_id") == 0).alias("padded"),
    )


def orphan_results(fact: DataFrame, parliaments: DataFrame, parties: DataFrame) -> DataFrame:
    """Fact rows whose party or parliament is missing from its dimension, with flags."""
    party_ids = parties.select("party_id", F.lit(True).alias("_party_known"))
    parliament_ids = parliaments.select("parliament_id", F.lit(True).alias("_parliament_known"))
    flagged = fact.join(party_ids, "party_id", "left").join(parliament_ids, "parliament_id", "left")
    return flagged.where(
        F.col("_party_known").isNull() | F.col("_parliament_known").isNull()
    ).select(
        *FACT_COLUMNS,
        F.col("_party_known").isNull().alias("unknown_party"),
        F.col("_parliament_known").isNull().alias("unknown_parliament"),
    )


def unpolled_rows(fact: DataFrame, parliaments: DataFrame, parties: DataFrame) -> DataFrame:
    """Parliaments and parties that no fact row names, with their labels."""
    lonely_parliaments = _unpolled(parliaments, fact, "parliament_id").select(
        F.lit("parliament").alias("kind"),
        F.col("parliament_id").alias("id"),
        F.col("parliament_name").alias("name"),
        F.col("parliament_shortcut").alias("shortcut"),
    )
    lonely_parties = _unpolled(parties, fact, "party_id").select(
        F.lit("party").alias("kind"),
        F.col("party_id").alias("id"),
        F.col("party_name").alias("name"),
        F.col("party_shortcut").alias("shortcut"),
    )
    return lonely_parliaments.unionByName(lonely_parties)


def unknown_references(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per kind of reference, fact rows, surveys and distinct ids missing from the dimension.

    ``dims`` maps a kind to (dimension, id column). One pass flags every row against
    all dimensions; only the (rare) unknown references are exploded and counted, so
    the distinct counts run on a small input. Kinds without unknown ids report zeros.
    """
    flagged = fact.select("survey_id", *[c for _, c in dims.values()])
    for kind, (dim, column) in dims.items():
        flagged = flagged.join(
            dim.select(column, F.lit(True).alias(f"_known_{kind}")).dropDuplicates([column]),
            column,
            "left",
        )
    unknown = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"_known_{kind}").isNull(), F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")))
                for kind, (_, column) in dims.items()
            ]
        )
    )
    misses = flagged.select("survey_id", F.explode(unknown).alias("u")).select(
        "survey_id", "u.kind", "u.id"
    )
    counts = misses.groupBy("kind").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.countDistinct("survey_id").alias("surveys"),
        F.countDistinct("id").alias("ids"),
    )
    spark = fact.sparkSession
    kinds = spark.createDataFrame([(k,) for k in dims], "kind string")
    return kinds.join(counts, "kind", "left").select(
        "kind",
        F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
        F.coalesce("surveys", F.lit(0)).alias("surveys"),
        F.coalesce("ids", F.lit(0)).alias("ids"),
    )
