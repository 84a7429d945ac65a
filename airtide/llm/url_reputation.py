"""URL filtering by rules, and by the reputation of hosts where no rule decides.

Pages that a rule decides are the labelled outcomes.  The share of blocked
pages is estimated for suffixes, registered domains and hosts, each shrunk
towards the level above by a beta-binomial prior.  A page without a rule is
blocked if its host's share is above a limit with enough certainty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import join_on, written

# Host and start of path; the host stands for its subdomains too, and the longest rule that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
MAX_BLOCKED = 0.5
# Standard deviations by which the estimate must exceed the limit.
CERTAINTY = 1.645
# Common suffixes of more than one label, under which domains are registered.
SUFFIXES = ("ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au",
            "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "edu.au",
            "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.in", "gov.uk", "ne.jp", "net.au", "net.br", "net.cn", "or.jp", "or.kr",
            "org.au", "org.br", "org.cn", "org.uk")
LEVELS = ("suffix", "domain", "host")


def parts(url: Column) -> dict[str, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for NULL or without ``://``."""
    split = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))
    return {"host": F.translate(split(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": split(2)}


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, else NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        found.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def reputation(outcomes: DataFrame) -> DataFrame:
    """Estimated share of blocked pages per ``suffix, domain, host``, with its uncertainty.

    ``outcomes`` has a row per host: ``suffix, domain, host, n, blocked`` (pages
    with a known outcome, 0 or more).  Returns the three names, ``share`` and
    ``deviation``.
    """
    total = outcomes.agg((F.sum("blocked") / F.sum("n")).alias("share")).first()["share"]
    share, table = F.lit(0.0 if total is None else float(total)), outcomes
    for depth, level in enumerate(LEVELS, 1):
        keys = list(LEVELS[:depth])
        own = outcomes.groupBy(keys).agg(F.sum("n").alias("_n"), F.sum("blocked").alias("_blocked"))
        strength = _prior_strength(own)
        table = join_on(table.withColumn("_prior", share), own, keys)
        a = F.col("_blocked") + strength * F.col("_prior")
        both = F.col("_n") + strength
        table = table.withColumns({"share": a / both, "deviation": F.sqrt(a * (both - a) / (both * both * (both + 1)))})
        table = table.drop("_prior", "_n", "_blocked")
        share = F.col("share")
    return table.select(*LEVELS, "share", "deviation")


def _prior_strength(own: DataFrame) -> float:
    """Pages that the prior counts for: few if the rates differ by more than chance, many if they do not.

    From the correlation of outcomes within a group (the moments of a
    beta-binomial distribution).  It is at least one page, and at most all pages seen.
    """
    n, blocked = F.col("_n").cast("double"), F.col("_blocked").cast("double")
    pages, found, squares, within, groups = own.where("_n > 0").agg(
        F.sum(n), F.sum(blocked), F.sum(n * n), F.sum(blocked * blocked / n), F.count(F.lit(1))).first()
    if not pages:
        return 1.0
    single = found / pages * (1 - found / pages)
    chance = single * (groups - 1)
    alike = single * (pages - squares / pages) - chance
    if alike <= 1e-9 * pages:
        return 1.0
    excess = (within - found * found / pages - chance) / alike
    return max(1.0, min(1 / excess - 1, pages) if excess > 0 else pages)


def levels(host: Column, suffixes: Sequence[str] = SUFFIXES) -> dict[str, Column]:
    """The suffix of a host, the longest of ``suffixes`` or else its last label, and its registered domain, one label more."""
    labels = F.split(host, r"\.", -1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), F.lit(n)), ".")
    suffix, domain = last(1), last(2)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        fits = last(n).isin([s for s in suffixes if s.count(".") + 1 == n])
        suffix, domain = F.when(fits, last(n)).otherwise(suffix), F.when(fits, last(n + 1)).otherwise(domain)
    return {"suffix": suffix, "domain": domain}


def judge(pages: DataFrame, rules: dict[str, str] = RULES, max_blocked: float = MAX_BLOCKED,
          suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    ``verdict`` is ``allow`` or ``block``: the rule's, else that of the host's
    reputation.  Urls without a host share one reputation.  Repeated rows repeat
    and count each time.
    """
    urls = pages.select("page_id", *[c.alias(k) for k, c in parts(F.col("url")).items()])
    decided = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("decided", decided)
    outcomes = written(urls.groupBy("host").agg(
        F.count("decided").alias("n"), F.count_if(F.col("decided") == "block").alias("blocked")).select(
        *[c.alias(k) for k, c in levels(F.col("host"), suffixes).items()], "host", "n", "blocked"), "host-outcomes")
    known = reputation(outcomes).select("host", F.when(
        F.col("share") - CERTAINTY * F.col("deviation") > max_blocked, "block").otherwise("allow").alias("reputed"))
    return urls.join(known, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "reputed").alias("verdict"))
