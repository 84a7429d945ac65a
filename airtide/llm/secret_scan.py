"""Secret scanning over content-addressed texts, with a ledger of what has been scanned.

A text is scanned once per rule version however many documents hold it and
however often the scan runs; findings are joined back to every document.  The
ledger holds places and hashes of secrets, never the secrets themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import counts, listed, of_kind, text_of, with_matches

FINDINGS = "array<struct<kind:string,start:int,end:int,digest:string>>"


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its first group has ``least`` characters or more (0: any match does)."""

    kind: str
    version: int
    pattern: str
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Runs are taken whole, so a run that is too short can be left out by the pattern itself.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
RULES = (
    Rule("assign", 1, ASSIGNED + "([A-Za-z0-9+/_.=-]++)", 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}+"),
    Rule("hex", 1, "(?<![0-9a-f])[0-9a-f]{24,}+"),
)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` as ``doc_id, findings``, after bringing the ledger up to date.

    ``ledger`` is the folder of a Parquet table that belongs to this operator;
    it is created when absent and only ever appended to.  Findings have
    ``kind, start, end, digest`` (code points, end exclusive; the SHA-256 of the
    match), ordered by start and then by the order of ``rules``.  NULL text
    counts as empty.
    """
    blob = F.unhex(F.sha2(text_of("text"), 256))
    update_ledger(docs.select(blob.alias("blob"), text_of("text").alias("text")), ledger, rules)
    found = _ledger(docs, ledger).where(F.size("findings") > 0).select("blob", F.explode("findings").alias("f"))
    current = found.where(F.concat_ws("@", "f.kind", "f.version").isin([r.key for r in rules]))
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("f.kind"))
    each = current.groupBy("blob").agg(F.array_sort(F.collect_set(
        F.struct("f.start", rank.alias("rank"), "f.end", "f.kind", "f.digest"))).alias("findings"))
    joined = docs.select("doc_id", blob.alias("blob")).join(each, "blob", "left")
    plain = F.transform("findings", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"),
                                                       f["end"].alias("end"), f["digest"].alias("digest")))
    return joined.select("doc_id", F.coalesce(plain, F.array().cast(FINDINGS)).alias("findings"))


def update_ledger(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the pairs of ``texts(blob, text)`` and rule version that the ledger lacks, and append them."""
    every = F.array(*[F.lit(r.key) for r in rules])
    seen = _ledger(texts, ledger)
    if seen is None:
        unseen = texts.dropDuplicates(["blob"]).withColumn("rules", every)
    else:
        done = seen.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("done"))
        # Hashes tell which texts are due; the others need not be read again.
        due = (texts.select("blob").distinct().join(done, "blob", "left")
               .select("blob", F.array_except(every, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
               .where(F.size("rules") > 0))
        unseen = texts.join(due, "blob").dropDuplicates(["blob"])
    # A rule that has seen the text gets none of it to read.
    pending = {r: F.when(F.array_contains("rules", r.key), F.col("text")).otherwise("") for r in rules}
    for rule, text in pending.items():
        unseen = with_matches(unseen, text, {f"_{rule.kind}": rule.pattern})
    findings = F.concat(*[_valid(rule) for rule in rules])
    unseen.select("blob", "rules", findings.alias("findings")).write.mode("append").parquet(ledger)


def summary(findings: Column, rules: tuple[Rule, ...] = RULES) -> dict[str, Column]:
    """Counts per kind, and the spans as text with their digest."""
    return counts(findings, [r.kind for r in rules]) | {"base_sha256": F.sha2(listed(findings), 256), "spans": listed(findings)}


def _valid(rule: Rule) -> Column:
    spans = F.col(f"_{rule.kind}")
    if rule.least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, 1)) >= rule.least)
    return F.transform(of_kind(spans, rule.kind), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("digest"),
        F.lit(rule.version).alias("version")))


def _ledger(near: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return near.sparkSession.read.parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
