"""Judges web addresses by rules and, where none fits, by the reputation of their host.

A host's share of good pages is estimated from labelled pages.  Few labels say little, so the
estimate is drawn towards that of the registered domain, which in turn is drawn towards that of the
suffix, and this towards the share of all pages.  Each step is a beta-binomial model; how hard it draws
follows from how much the hosts of a domain (the domains of a suffix, the suffixes) differ in the
labelled pages.  A host is blocked when even the upper bound of its share is too low.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.lookups import look_up
from trilha.operators.keys import materialize

LEAST_GOOD = 0.5  # share of good pages that a host may have
DEVIATIONS = 1.645  # between the estimate and its bound: 95% of a normal distribution lie below
LEVELS = ["suffix", "domain", "host"]
MOST_ALIKE = 10_000.0  # pages that a prior counts for at most, where nothing differs
#: Second labels that belong to the suffix when a country's label follows, as in ``co.uk``.
_SHARED = r"(?:^|\.)((?:ac|co|com|edu|gob|gov|mil|net|nom|or|org)\.[a-z]{2})$"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (a host and the start of a path) that fits a host or a domain above it; null if none does.

    Every rule becomes a condition of its own, which suits lists of some hundred rules.
    """
    def fits(rule: str) -> Column:
        at = rule.index("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit("." + rule[:at])) & F.startswith(path, F.lit(rule[at:]))

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def with_domains(hosts: DataFrame) -> DataFrame:
    """Add the public ``suffix`` of each ``host`` and its registered ``domain``, one label longer."""
    name = F.regexp_replace("host", r":\d*$", "")
    shared = F.regexp_extract(name, _SHARED, 1)
    return (hosts.withColumn("suffix", F.when(shared != "", shared).otherwise(F.substring_index(name, ".", -1)))
            .withColumn("domain", F.when(shared != "", F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))))


def _prior_weight(nodes: DataFrame) -> float:
    """Pages that the ``prior`` of a level's nodes counts for, from how far their shares stray from it.

    With no differences beyond chance it is ``MOST_ALIKE``, and at least 1.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    strayed, possible = nodes.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * chance),
                                  F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    alike = (strayed or 0.0) / possible if possible else 0.0
    return min(MOST_ALIKE, max(1.0, 1 / alike - 1)) if alike > 0 else MOST_ALIKE


def host_reputations(hosts: DataFrame) -> DataFrame:
    """(host, pages, good_share, bound) from (host, pages, n, good): all pages, labelled ones and good ones of these.

    The prior of a host is the estimate for its domain without the host's own pages, and so on upwards, so
    that no label counts twice.
    """
    hosts = materialize(with_domains(hosts))
    n, good = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    sums = [F.sum(c).alias(c) for c in ("n", "good", "pages")]
    nodes = hosts.groupBy("suffix").agg(*sums, F.count("*").alias("hosts"))
    nodes = materialize(nodes.withColumn("prior", (F.lit(good) - F.col("good") + 1) / (F.lit(n) - F.col("n") + 2)))
    for depth in range(1, len(LEVELS)):
        weight = F.lit(_prior_weight(nodes))
        above = nodes.select(*LEVELS[:depth], "hosts", F.col("n").alias("n_above"), F.col("good").alias("good_above"),
                             F.col("prior").alias("prior_above"))
        prior = ((F.col("good_above") - F.col("good") + weight * F.col("prior_above"))
                 / (F.col("n_above") - F.col("n") + weight))
        below = hosts.groupBy(*LEVELS[:depth + 1]).agg(*sums, F.count("*").alias("all_hosts"))
        nodes = materialize(look_up(below, above, LEVELS[:depth], "hosts").withColumn("prior", prior)
                            .select(*LEVELS[:depth + 1], "n", "good", "pages", F.col("all_hosts").alias("hosts"), "prior"))
    weight = F.lit(_prior_weight(nodes))
    of_good = F.col("good") + weight * F.col("prior")
    size = F.col("n") + weight
    share = of_good / size
    return nodes.select("host", "pages", share.alias("good_share"),
                        F.least(F.lit(1.0), share + DEVIATIONS * F.sqrt(share * (1 - share) / (size + 1))).alias("bound"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share, bound) of every row of ``pages`` (page_id, url).

    ``rules`` maps a host and the start of a path, as in ``example.org/en/``, to ``allow`` or ``block``; it fits the host and
    all its subdomains, and the longest that fits decides.  Without one a host is blocked if ``bound``, the most that its share of good
    pages may be, is under ``LEAST_GOOD``.  ``labelled`` has ``host``, ``n`` (labelled pages) and ``good`` (good ones); repeated
    hosts are summed, and hosts that no page has still tell about their domain.  A null url or one without
    ``://`` has an empty host and path; such pages share one reputation.  Repeated rows are judged alike.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    none = F.lit(0).cast("long")
    counts = split.groupBy("host").agg(F.count("*").alias("pages")).select("host", "pages", none.alias("n"), none.alias("good"))
    told = labelled.select(F.coalesce("host", F.lit("")).alias("host"), none.alias("pages"), "n", "good")
    hosts = counts.unionByName(told).groupBy("host").agg(*[F.sum(c).alias(c) for c in ("pages", "n", "good")])
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("bound") < LEAST_GOOD, "block").otherwise("allow")
    if rules:
        verdict = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")), verdict)
    return (look_up(split, host_reputations(hosts).filter("pages > 0"), ["host"], "pages").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "good_share", "bound"))
