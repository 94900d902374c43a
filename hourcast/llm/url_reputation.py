"""Filter web addresses by written rules, and all others by the reputation of their host.

A host's reputation is the share of good pages one expects from it. Few pages say little, so each
share is shrunk towards that of the registered domain, a domain's towards that of its suffix, and a
suffix's towards the share of all pages. How strongly they shrink follows from the pages themselves: the more the hosts
of a domain differ, the less their domain says about them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.work import stored, whole_row

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Registries such as co.uk or com.br sell names one level further down.
SHARED_SUFFIX = r"((?:(?:ac|co|com|edu|gov|net|org)\.)?[a-z]{2}|[^.]+)$"
# Variation between hosts that is assumed where too few pages show any.
USUAL_SPREAD = 0.1
# A host is blocked if its expected share of good pages is below LEAST_GOOD even this many deviations up.
DEVIATIONS = 1.645
LEAST_GOOD = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _sites(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without user name and port."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    suffix = F.regexp_extract(name, r"(?:^|\.)" + SHARED_SUFFIX, 1)
    return F.regexp_extract(name, r"([^.]+\.)?" + SHARED_SUFFIX, 0), suffix


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of the ``(verdict, host, path)`` rules that fits, as text, and its verdict; null if none does."""
    rule = verdict = None
    for decision, site, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]))):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        rule = F.when(fits, site + start) if rule is None else rule.when(fits, site + start)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _strength(groups: DataFrame) -> float:
    """Weight of the parent's share, counted in pages, from how far the groups' shares lie from it.

    With ``n`` pages of expected share ``m``, a beta-binomial count has ``n (share - m)^2 = m (1 - m) (1 + (n - 1) spread)`` on
    average; this is solved for the spread between groups.
    """
    chance = F.col("parent") * (1 - F.col("parent"))
    seen = F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("parent"), F.lit(2))
    excess, room = groups.where("n > 0").agg(F.sum(seen) - F.sum(chance), F.sum(chance * (F.col("n") - 1))).first()
    spread = min(max(excess / room, 0.001), 0.999) if room else USUAL_SPREAD
    return (1 - spread) / spread


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Expected share of good pages of each host: ``host``, ``n``, ``reputation`` and ``deviation``.

    ``outcomes`` has ``host`` and ``good``: 1 or 0, or null where a page was not judged; such hosts get the
    reputation of their domain. ``n`` counts judged pages.
    """
    domain, suffix = _sites(F.col("host"))
    hosts = stored(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
                   .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good"), "hosts")
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    parent = ((good or 0) + 1) / ((n or 0) + 2)
    levels = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("parent", F.lit(parent))
    for level, below in (("suffix", "domain"), ("domain", "host")):
        shares = levels.select(level, _mean(_strength(levels)).alias("parent"))
        counts = hosts.groupBy(level, below).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        levels = stored(counts.join(shares, level), f"{below}_counts")
    strength = _strength(levels)
    share = _mean(strength)
    return levels.select("host", "n", share.alias("reputation"), F.sqrt(share * (1 - share) / (strength + F.col("n") + 1)).alias("deviation"))


def _mean(strength: float) -> Column:
    return (F.lit(strength) * F.col("parent") + F.col("good")) / (F.lit(strength) + F.col("n"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = (),
               least_good: float = LEAST_GOOD) -> DataFrame:
    """Allow or block every address: one row per row of ``pages``.

    ``pages`` has ``url``; ``outcomes`` has ``url`` and ``good`` (1 or 0) of judged pages; null outcomes are ignored. A
    rule ``(verdict, host, path)`` fits its host with all subdomains and the paths that start with its path; the
    longest rule that fits decides. All other pages are blocked only if their host is surely bad: the upper bound of its
    expected share of good pages is below ``least_good``. Returns ``row`` (all columns of the page, so that their names
    cannot clash), ``host``, ``path``, ``rule``, ``verdict``, ``n_judged``, ``reputation`` and ``upper``. Addresses that are
    null or lack ``://`` have an empty host and path and share the reputation of the empty host.
    """
    host, path = host_and_path(F.col("row.url"))
    rows = pages.select(whole_row(pages)).select("row", host.alias("host"), path.alias("path"))
    judged = outcomes.select(host_and_path(F.col("url"))[0].alias("host"), F.col("good").cast("int").alias("good"))
    known = host_reputation(rows.select("host", F.lit(None).cast("int").alias("good")).unionByName(judged))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    upper = F.col("reputation") + DEVIATIONS * F.col("deviation")
    return rows.join(stored(known, "host_reputation"), "host").select(
        "row", "host", "path", rule.alias("rule"),
        F.coalesce(decision, F.when(upper < least_good, "block").otherwise("allow")).alias("verdict"),
        F.col("n").alias("n_judged"), "reputation", upper.alias("upper"))
