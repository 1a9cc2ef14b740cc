"""URL verdicts from explicit rules and from the record of each host.

Outcomes of labelled pages are counted per host.  A host's rate of bad pages
starts from its registered domain's, that from its suffix's, and that from
the rate of all pages; the fewer pages a level has, the closer it stays to
the level above.  A host is blocked when even the lower bound of its rate is
high.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.host_rules import prior_strength, share
from cellcast.operators.sizing import bounded
from cellcast.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Common suffixes of several labels under which anyone can register a domain.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "uk": "ac co gov ltd me net nhs org plc police sch", "au": "asn com edu gov id net org",
    "nz": "ac co geek gen govt iwi kiwi maori net org school", "jp": "ac ad co ed go gr lg ne or",
    "br": "com edu gov net org", "in": "ac co edu firm gen gov ind net org res", "za": "ac co gov net org web",
    "kr": "ac co go ne or pe re", "cn": "ac com edu gov net org", "tw": "com edu gov idv net org",
    "hk": "com edu gov idv net org", "sg": "com edu gov net org", "my": "com edu gov net org",
    "tr": "com edu gov net org", "mx": "com edu gob net org", "ar": "com edu gob net org",
    "il": "ac co gov net org", "ua": "com edu gov net org", "id": "ac co go or web", "th": "ac co go in or",
}.items() for kind in kinds.split())


class UrlRule(NamedTuple):
    """``place`` is a host and the start of a path, as in ``example.org/news/``."""

    verdict: str
    place: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``place`` and ``verdict``, else null.

    A rule covers its host and every subdomain, for paths that start as its own.
    """
    found = F.lit(None).cast("struct<place:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        name, slash, start = rule.place.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def domain_and_suffix(host: Column, suffixes: Iterable[str]) -> tuple[Column, Column]:
    """Registered domain of a host, empty if it has none, and its suffix.

    The suffix is the longest of ``suffixes`` that the host ends with, else its last label.
    """
    def last(labels: int) -> Column:
        return F.regexp_extract(host, rf"((?:[^.]+\.){{{labels - 1}}}[^.]+)$", 1)
    domain, suffix = last(2), F.regexp_extract(host, r"([^.]*)$", 1)
    by_labels = defaultdict(list)
    for name in suffixes:
        by_labels[name.count(".") + 1].append(name)
    for labels, names in sorted(by_labels.items()):
        listed = last(labels).isin(names)
        domain, suffix = F.when(listed, last(labels + 1)).otherwise(domain), F.when(listed, last(labels)).otherwise(suffix)
    return domain, suffix


def host_reputations(outcomes: DataFrame, credible: float = 1.64, suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """Per ``host``: ``n`` labelled pages, ``bad`` ones, ``rate`` and its lower bound ``low``.

    ``outcomes`` has a row per page: ``host``, and ``bad`` as 1, 0 or null for
    a page without a label.  ``low`` lies ``credible`` standard deviations of
    the beta posterior below its mean.  ``suffixes`` are those of several labels.
    """
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    hosts = materialize(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", domain).withColumn("suffix", suffix))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = min(max(share(hosts, "bad"), 1e-6), 1 - 1e-6)

    def posterior(level: DataFrame, prior: Column, strength: float) -> Column:
        return (F.col("bad") + prior * strength) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", posterior(suffixes, F.lit(overall), prior_strength(suffixes, "bad", overall)).alias("above"))
    domains = domains.join(suffixes, "suffix")
    domains = domains.select("domain", "suffix", posterior(domains, F.col("above"), prior_strength(domains, "bad", overall)).alias("above"))
    strength = prior_strength(hosts, "bad", overall)
    rate = posterior(hosts, F.col("above"), strength)
    rated = hosts.join(domains, ["domain", "suffix"]).select("host", "n", "bad", rate.alias("rate"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))
    return rated.withColumn("low", F.col("rate") - credible * deviation)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[UrlRule], max_low: float = 0.5,
               suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for every page.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``bad`` (1, 0 or null) and may lack pages.  The longest fitting rule
    decides; without one, a page is blocked if the lower bound of its host's
    rate of bad pages is over ``max_low``.  Null urls and urls without a host
    share the empty host.  Repeated pages each get a row; a page with several
    labels counts as bad if one of them is.  ``suffixes`` lists public suffixes of
    several labels, such as ``co.uk``.
    """
    host, path = host_and_path(F.col("url"))
    found = materialize(pages.select("page_id", host.alias("host"), path.alias("path")))
    labels = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = host_reputations(found.join(labels, "page_id", "left").select("host", "bad"), suffixes=suffixes)
    blocked = hosts.where(F.col("low") > max_low).select("host", F.lit("block").alias("_record"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (found.join(bounded(blocked), "host", "left").withColumn("_rule", rule)
            .select("page_id", "host", "path", F.col("_rule.place").alias("rule"),
                    F.coalesce("_rule.verdict", "_record", F.lit("allow")).alias("verdict")))
