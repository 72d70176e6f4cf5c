"""Allow or block urls by fixed rules and by what is known of their hosts.

Labelled pages say how often a host's pages turned out bad. Few labels say
little, so a host's share is shrunk towards that of its registered domain, the
domain's towards its public suffix, and the suffix's towards the whole: each
level is a beta-binomial prior for the next, as strong as the labels show the
level's members to be alike, but never stronger than a few pages, so that many
labels of a host's own always decide. However many pages a member has, it says
only so much about the others: its weight in their prior is bounded, too. A host
is blocked when even the lower bound of its posterior share of bad pages is high.
Hosts without labels take over their domain's share with its whole uncertainty.

A url without ``://`` and a null url have an empty host and path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.session import ensure_checkpoint_dir

#: Share of bad pages that the lower posterior bound must pass, and the bound's distance in standard deviations.
MOST_BAD, DEVIATIONS = 0.5, 1.645
#: Pages that a prior counts for at most, and that a member counts for at most in the prior of others.
MOST_PAGES = 20
#: Public suffixes of two labels; all others have one.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.za", "com.cn", "co.in")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Rules are pairs of a verdict and a host with a path, like ``net/es/``. They
    also hold for subdomains and for paths that go on.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrink(level: DataFrame, name: str) -> DataFrame:
    """Posterior of each row of ``level`` (``n``, ``bad``, prior mean ``prior``): adds ``share`` and ``strength``.

    One strength serves the whole level, by the method of moments. Pairs of a
    member's pages tell how alike they are; beyond those of ``MOST_PAGES`` pages,
    more pairs add no weight.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    pairs = F.col("n") * (F.col("n") - 1)
    weight = F.least(F.lit(1.0), F.lit(MOST_PAGES * (MOST_PAGES - 1)) / F.greatest(pairs, F.lit(1)))
    excess = F.sum(weight * ((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread))
    alike = level.agg(F.try_divide(excess, F.sum(weight * pairs * spread)).alias("r")).first().r
    strength = min(MOST_PAGES, 1 / min(0.9, max(1e-9, alike or 0)) - 1)
    return level.withColumn("strength", F.lit(strength)).withColumn(
        name, (F.col("prior") * strength + F.col("bad")) / (strength + F.col("n")))


def _gather(members: DataFrame, *names: str) -> DataFrame:
    """Labels of the next wider level; each member adds ``MOST_PAGES`` at most, in its own share of bad ones."""
    weight = F.least(F.lit(1.0), F.lit(MOST_PAGES) / F.greatest(F.col("n"), F.lit(1)))
    return members.groupBy(*names).agg(F.sum(F.col("n") * weight).alias("n"), F.sum(F.col("bad") * weight).alias("bad"))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior per host from ``host`` and ``bad`` (1, 0, or null for pages without a label).

    Returns ``host``, ``n_labelled``, ``bad_share`` and its lower bound ``least_bad``.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")
    wide = two.isin(*TWO_PART_SUFFIXES)
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), F.lit(k)), ".")
    hosts = hosts.withColumn("domain", F.when(wide, last(3)).otherwise(two)).withColumn("suffix", F.when(wide, two).otherwise(last(1)))
    ensure_checkpoint_dir(outcomes.sparkSession)
    hosts = hosts.checkpoint()
    domains = _gather(hosts, "domain", "suffix")
    suffixes = _gather(domains, "suffix")
    total = _gather(suffixes).first()
    whole = (total.bad + 1) / (total.n + 2) if total.n else 0.0
    suffixes = _shrink(suffixes.withColumn("prior", F.lit(whole)), "suffix_share")
    domains = domains.join(suffixes.select("suffix", F.col("suffix_share").alias("prior")), "suffix")
    domains = _shrink(domains, "domain_share").select("domain", "suffix", F.col("domain_share").alias("prior"))
    found = _shrink(hosts.join(domains, ["domain", "suffix"]), "bad_share")
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("strength") + F.col("n") + 1))
    return found.select("host", F.col("n").alias("n_labelled"), "bad_share", (F.col("bad_share") - DEVIATIONS * deviation).alias("least_bad"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` to every page; such columns are replaced.

    ``outcomes`` has ``url`` and ``bad`` for every known page (see ``host_reputations``).
    """
    host, path = url_parts(F.col("url"))
    known = host_reputations(outcomes.select(host.alias("host"), "bad")).select(F.col("host").alias("known"), "bad_share", "least_bad")
    pages = pages.drop("host", "path", "rule", "verdict", "bad_share", "known", "least_bad")
    judged = pages.withColumn("host", host).withColumn("path", path)
    judged = judged.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules)).join(known, F.col("host") == F.col("known"), "left")
    own = F.when(F.col("least_bad") > MOST_BAD, "block").otherwise("allow")
    return judged.select(*pages.columns, "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", own).alias("verdict"), "bad_share")
