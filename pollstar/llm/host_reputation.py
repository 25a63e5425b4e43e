"""URL filter: fixed rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk towards its
registered domain, that towards its suffix, and that towards all pages. How strongly each
level is shrunk is estimated from how much its members really differ (empirical Bayes for
beta-binomial counts). A host is blocked only when even the low end of its posterior is
above the accepted share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Endings below which each label is a domain of its own owner.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br")
MAX_BAD_SHARE = 0.5
DEVIATIONS = 1.645  # one-sided 95 %


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host``, its ASCII letters lower-cased, and ``path``; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract("url", ADDRESS, k), F.lit("")) for k in (1, 2))
    upper = "".join(map(chr, range(65, 91)))
    return pages.withColumns({"host": F.translate(host, upper, upper.lower()), "path": path})


def rule_and_verdict(rules: dict[str, str]) -> tuple[Column, Column]:
    """The rule that holds for ``host`` and ``path``, and its verdict; null where none does.

    A rule is a host and the beginning of a path. It holds for the host and everything below it;
    of several, the longest wins.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):
        host, slash, path = text.partition("/")
        holds = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(holds, text).otherwise(rule), F.when(holds, rules[text]).otherwise(verdict)
    return rule, verdict


def _shrunk(members: DataFrame, above: DataFrame | float, parent: str = "") -> DataFrame:
    """``members`` with the posterior (a, b) of their bad share, given their parents' ``rate`` or one for all."""
    if isinstance(above, float):
        joined = members.withColumn("expected", F.lit(above))
    else:
        joined = members.join(above.select(parent, F.col("rate").alias("expected")), parent)
    spread = F.col("expected") * (1 - F.col("expected"))
    extra, pairs = joined.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("expected")) ** 2 - F.col("n") * spread), F.sum(F.col("n") * (F.col("n") - 1) * spread)
    ).first()
    alike = min(max((extra or 0) / pairs if pairs else 0, 1e-3), 0.9)  # correlation of two pages of one member
    strength = 1 / alike - 1
    posterior = joined.withColumn("a", strength * F.col("expected") + F.col("bad")).withColumn("b", strength * (1 - F.col("expected")) + F.col("n") - F.col("bad"))
    return posterior.withColumn("rate", F.col("a") / (F.col("a") + F.col("b"))).drop("expected")


def host_reputation(addresses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(host, n, bad_share, low_bad_share) for every host of ``addresses`` (page_id, host).

    ``outcomes`` (page_id, bad) labels some of the pages. ``low_bad_share`` is the posterior's
    lower bound. Labels of unknown pages are ignored, null ones too.
    """
    labelled = outcomes.where("bad is not null").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    hosts = addresses.join(labelled, "page_id", "left").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    labels = F.split("host", r"\.")
    size = F.when(F.substring_index("host", ".", -2).isin(*LONG_SUFFIXES), 2).otherwise(1)
    last = F.slice(labels, -F.least(size, F.size(labels)), F.least(size, F.size(labels)))
    registered = F.least(size + 1, F.size(labels))
    hosts = stored(hosts.withColumn("suffix", F.array_join(last, ".")).withColumn("domain", F.array_join(F.slice(labels, -registered, registered), ".")), "hosts")
    sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    n, bad = hosts.agg(*sums).first()
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), ((bad or 0) + 1) / ((n or 0) + 2))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "suffix")
    judged = _shrunk(hosts, domains, "domain")
    total = F.col("a") + F.col("b")
    low = F.greatest(F.lit(0.0), F.col("rate") - DEVIATIONS * F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1))))
    return judged.select("host", "n", F.col("rate").alias("bad_share"), low.alias("low_bad_share"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per page (page_id, url): address, rule, verdict, and the host's reputation.

    A null url, or one without ``://``, belongs to the empty host, which has a reputation like
    any other. Without labels every host is allowed.
    """
    addresses = with_address(pages.select("page_id", "url")).select("page_id", "host", "path")
    reputation = stored(host_reputation(addresses, outcomes), "reputation")
    rule, verdict = rule_and_verdict(rules)
    own = F.when(F.col("low_bad_share") > MAX_BAD_SHARE, "block").otherwise("allow")
    return addresses.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share", "low_bad_share"
    )
