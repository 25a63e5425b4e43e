"""Mixing documents to target weights of domains, with soft membership.

A naive Bayes classifier, trained from a labelled table, gives every document a
probability for each domain. A document then counts towards all domains at once, and
least squares finds a rate for each document, at least 0, so that the expected words of
every domain meet its share of the budget. The fit is projected gradient descent with
momentum: a step only needs the domains' totals, so the state between steps is a few
numbers, and each document's rate follows from them.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollstar.functions.parsing import keep_rows
from pollstar.llm.storage import free_name, stored

LABELLED_ROWS = 20_000
BUCKETS = 1 << 13
CHANCE = 5.0
STEPS = 60
ENOUGH = 1e-4


def word_buckets(text: Column) -> Column:
    """The hashed lower-case words of a text, without marks that end them; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[.,;:!?]*\s+"), "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def word_shares(counts: dict[str, list[int]]) -> dict[str, list[float]]:
    """Logarithms of each word bucket's share in each domain, from its counts.

    A count that lies within :data:`CHANCE` standard deviations of what the bucket's share in all
    domains leads to expect says nothing about the domain, and the expected count stands for it.
    Without this, the many ordinary words of a text outweigh the few that tell.
    """
    everywhere = [1 + sum(x) for x in zip(*counts.values(), strict=True)]
    total = sum(everywhere)
    shares = {}
    for domain, found in counts.items():
        size = sum(found) + 1
        expected = [size * x / total for x in everywhere]
        told = [max(n, 0.5) if abs(n - e) > CHANCE * math.sqrt(e + 1) else e for n, e in zip(found, expected, strict=True)]
        whole = sum(told)
        shares[domain] = [math.log(x / whole) for x in told]
    return shares


def train(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> dict[str, tuple[Column, Column]]:
    """For each domain: logarithms of its share of documents, and of each word bucket's share in it.

    Of ``labelled`` (doc_id, domain), at most :data:`LABELLED_ROWS` rows are used, picked by
    a hash of the id; rows with other domains are left out, and rows without a document count for
    nothing. A domain without any has the word shares of all domains together.
    """
    some = labelled.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("labelled_id"), "domain")
    some = stored(some.orderBy(F.xxhash64("labelled_id"), "labelled_id", "domain").limit(LABELLED_ROWS), "labelled")
    joined = documents.select("doc_id", "text").join(some, F.col("doc_id") == F.col("labelled_id"))
    # At most one row for each domain and bucket.
    counts = joined.select("domain", F.explode(word_buckets(F.col("text"))).alias("bucket")).groupBy("domain", "bucket").count().collect()
    sizes = dict(joined.groupBy("domain").count().collect())
    found = {d: [0] * BUCKETS for d in domains}
    for domain, bucket, n in counts:
        found[domain][bucket] += n
    total = sum(sizes.values()) + len(domains)
    return {
        d: (F.lit(math.log((sizes.get(d, 0) + 1) / total)), _constant([round(x, 6) for x in shares], "array<double>"))
        for d, shares in word_shares(found).items()
    }


def with_membership(documents: DataFrame, model: dict[str, tuple[Column, Column]], name: str) -> DataFrame:
    """``documents`` with a struct ``name``: ``n_words`` and ``domains``, one probability each."""
    buckets, scores = free_name(documents, f"{name}_buckets"), free_name(documents, f"{name}_scores")
    n = F.size(buckets)

    def evidence(words: Column) -> Column:
        return F.aggregate(buckets, F.lit(0.0), lambda a, b: a + F.get(words, b))

    score = [prior + evidence(words) for prior, words in model.values()]
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    whole = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return (
        documents.withColumn(buckets, word_buckets(F.col("text"))).withColumn(scores, F.array(*score))
        .withColumn(name, F.struct(n.cast("long").alias("n_words"), F.transform(powers, lambda x: x / whole).alias("domains")))
        .select(*(documents[c] for c in documents.columns), name)
    )


def _rate(steps: list[dict], membership: Column, most: float) -> Column:
    """The rate after ``steps``, each the gradient by domain and the momentum that follows."""
    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"))
    if not steps:
        return F.lit(1.0)

    def step(a: Column, s: Column) -> Column:
        slope = F.aggregate(F.zip_with(membership, s["gradient"], lambda p, g: p * g), F.lit(0.0), lambda t, x: t + x)
        rate = F.greatest(F.lit(0.0), F.least(F.lit(most), a["ahead"] - slope))
        return F.struct(rate.alias("rate"), (rate + s["momentum"] * (rate - a["rate"])).alias("ahead"))

    return F.aggregate(_constant(steps, "array<struct<gradient:array<double>,momentum:double>>"), start, step, lambda a: a["ahead"])


def fitted_rate(
    members: DataFrame, name: str, targets: dict[str, float], budget: float | None = None, repeats: bool = True
) -> Column:
    """The rate of each row of ``members``, which holds the struct ``name`` of :func:`with_membership`.

    ``targets`` are the domains' shares, ``budget`` the words wanted in all. By default that is
    the most that no domain with a target has to repeat words for. Without ``repeats``, no rate
    exceeds 1, and the default budget uses up the domain with the largest share (of equal ones, the
    scarcest): another scarce domain falls short of its share instead of thinning all others.
    """
    most = 1e9 if repeats else 1.0
    # Documents alike to the percent are fitted as one, with their exact words in each domain.
    domains, n = F.col(f"{name}.domains"), F.col(f"{name}.n_words").cast("double")
    groups = members.groupBy(F.transform(domains, lambda x: F.round(x, 2)).alias("about")).agg(
        F.sum(n).alias("n"), F.array(*(F.sum(n * F.get(domains, F.lit(k))) for k in range(len(targets)))).alias("words")
    )
    alike = stored(groups.where("n > 0").select("n", F.transform("words", lambda x: x / F.col("n")).alias("domains")), "memberships")

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("n") * F.get("domains", F.lit(k)) * rate) for k in range(len(targets))]
        return [x or 0.0 for x in alike.agg(*sums).first()]

    shares = [x / sum(targets.values()) for x in targets.values()]
    present = totals(F.lit(1.0))
    words = sum(present)
    if not words:
        return F.lit(1.0)
    if budget is None:
        usable = [(s, n / s) for n, s in zip(present, shares, strict=True) if s and n]
        budget = min(n for _, n in usable) if repeats else -max((s, -n) for s, n in usable)[1]
    steps: list[dict] = []
    now = present
    for k in range(STEPS):
        gradient = [(a - budget * s) / words for a, s in zip(now, shares, strict=True)]
        if max(map(abs, gradient)) < ENOUGH:
            break
        steps.append({"gradient": gradient, "momentum": k / (k + 3)})
        now = totals(_rate(steps, F.col("domains"), most))
    return _rate([*steps[:-1], steps[-1] | {"momentum": 0.0}] if steps else steps, F.col(f"{name}.domains"), most)


def document_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], budget: float | None = None) -> DataFrame:
    """One row per document: words, a probability for each domain, and the rate at which to use it.

    A text without words has the domains' shares of labels as probabilities and adds
    nothing to any total. Repeated rows have equal rates. Without any words, or without
    documents, all rates are 1.
    """
    model = train(documents, labelled, list(targets))
    members = stored(with_membership(documents.select("doc_id", "text"), model, "membership").drop("text"), "membership")
    rate = fitted_rate(members, "membership", targets, budget)
    probabilities = [F.get("membership.domains", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(targets)]
    return members.select("doc_id", "membership.n_words", *probabilities, rate.alias("rate"))


def mixed_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``documents`` without what exceeds ``targets``, none of them repeated, with their own columns.

    The domain with the largest target stays whole, and the others are thinned to their shares
    beside it; one that has less than its share stays whole too. A document is kept if a hash of its id and text, as a number from 0 to 1,
    lies below its rate.
    """
    name = free_name(documents, "mixing_membership")
    model = train(documents, labelled, list(targets))
    members = stored(with_membership(documents.select("text"), model, name).drop("text"), "membership")
    rate = fitted_rate(members, name, targets, repeats=False)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    return keep_rows(with_membership(documents, model, name), chance < rate, documents.columns)
