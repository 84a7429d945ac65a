"""Personal data, and the terms that give it away.

Addresses, card and phone numbers are found by their form.  Other words can
reveal them as well: if a name occurs only where one address occurs, the name
tells the address.  How much a term discloses is estimated from the corpus, as
the share of an identifier's information that the term carries.  Terms above a
threshold are personal data themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import (counts, join_on, keyed, listed, of_kind, text_key, text_of, unused, with_matches,
                                written)

# Possessive runs and the conditions before them keep long runs linear; they match what greedy ones would.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]+"
MIN_TERM_LENGTH = 3
MIN_OCCURRENCES = 3
# Words on one side of a term that, if equal in two places, make them copies of one passage.
CONTEXT = 5
MIN_DISCLOSURE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda s: F.length(_digits(s["value"])).between(13, 19) & F.call_function("luhn_check", _digits(s["value"])),
    "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
}


def with_identifiers(docs: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: spans ``kind, start, end, value`` of identifiers in ``text``, by kind, then start."""
    columns = {kind: unused(docs, f"_{kind}") for kind in PATTERNS}
    found = with_matches(docs, text_of("text"), {columns[kind]: p for kind, p in PATTERNS.items()})
    spans = [of_kind(F.filter(columns[kind], VALID[kind]), kind) for kind in PATTERNS]
    return found.withColumn(name, F.concat(*spans)).drop(*columns.values())


def revealing_terms(docs: DataFrame, identifiers: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """Terms of ``docs(doc_id, text)`` that reveal an identifier, as a column ``term``.

    ``identifiers`` has ``doc_id, key, spans`` per row of ``docs``.  With ``P``
    the share of the corpus' words that stand in documents with the identifier,
    and ``Q`` that share among the occurrences of the term, the term discloses
    ``1 - log Q / log P`` of the identifier.  Words inside identifiers are no
    occurrences.  A chance or a copied passage must not count: the ``CONTEXT``
    words before the term, and those after it, must differ between at least
    ``MIN_OCCURRENCES`` places.
    """
    values = identifiers.select("doc_id", "key", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"])))
                                .alias("identifier"))
    shared = written(values.groupBy("identifier").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                     .where("low <> high").select("identifier"), "shared-identifiers")
    carriers = written(values.join(shared, "identifier").groupBy("doc_id", "key").agg(
        F.collect_set("identifier").alias("identifiers")), "identifier-carriers")
    # An identifier stands as one word, too short for a term.
    plain = _replaced(F.col("text"), F.col("spans"), lambda s: F.lit(" 0 "))
    words = with_identifiers(join_on(keyed(docs), carriers, ["doc_id", "key"], "inner"), "spans").select(
        "key", "identifiers", _terms(plain).alias("terms"))
    each = words.select("key", "identifiers", F.posexplode("terms").alias("at", "term"), "terms")
    # Where the text begins or ends sooner, the context is the text's own.
    before = F.when(F.col("at") >= CONTEXT, F.xxhash64(F.slice("terms", F.col("at") - CONTEXT + 1, F.lit(CONTEXT))))
    after = F.when(F.col("at") + CONTEXT < F.size("terms"), F.xxhash64(F.slice("terms", F.col("at") + 2, F.lit(CONTEXT))))
    contexts = F.array(*[F.struct(F.lit(side).alias("side"), F.coalesce(nearby, "key").alias("words"))
                         for side, nearby in (("before", before), ("after", after))])
    pairs = each.select("key", "term", F.explode(contexts).alias("context"), "identifiers").select(
        "key", "term", "context", F.explode("identifiers").alias("identifier"))
    places = pairs.groupBy("identifier", "term", "context").agg(
        F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    together = written(places.groupBy("identifier", "term").agg(
        (F.sum("n") / 2).alias("n"), F.count_if(F.col("context.side") == "before").alias("before"),
        F.count_if(F.col("context.side") == "after").alias("after"), F.min("low").alias("low"),
        F.max("high").alias("high")), "terms-with-identifiers")
    likely = together.where((F.least("before", "after") >= MIN_OCCURRENCES) & (F.col("low") != F.col("high"))
                            & (F.length("term") >= MIN_TERM_LENGTH))
    candidates = written(likely.select("term").distinct(), "candidate-terms")
    if candidates.isEmpty():
        return candidates
    inside = identifiers.select(F.explode("spans").alias("span")).select(F.explode(_terms(F.col("span.value"))).alias("term"))
    occurrences = docs.select(F.explode(_terms(text_of("text"))).alias("term"), F.lit(1).alias("count")).unionByName(
        inside.withColumn("count", F.lit(-1)))
    corpus = written(occurrences.join(candidates.withColumn("candidate", F.lit(True)), "term", "left").groupBy(
        F.when(F.col("candidate"), F.col("term")).alias("term")).agg(F.sum("count").alias("total")), "term-counts")
    everything = corpus.agg(F.sum("total")).first()[0]
    around = together.groupBy("identifier").agg(F.sum("n").alias("around"))
    share = F.least(F.col("around") / everything, F.lit(1 - 1e-9))
    # Identifiers that overlap are taken off the total twice.
    disclosed = 1 - F.log(F.col("n") / F.greatest("n", "total")) / F.log(share)
    return (likely.join(around, "identifier").join(corpus, "term").where(disclosed >= min_disclosure)
            .select("term").distinct())


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, identifiers, terms`` per row of ``docs(doc_id, text)``: spans of both, by kind, then start.

    Spans have ``kind, start, end, value`` (code points, end exclusive).  NULL
    text counts as empty; repeated rows repeat.
    """
    base = written(with_identifiers(keyed(docs), "spans").select("doc_id", "key", "spans"), "identifiers")
    terms = located(docs, revealing_terms(docs, base.where(F.size("spans") > 0)))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return join_on(base, terms, ["doc_id", "key"]).select(
        "doc_id", F.col("spans").alias("identifiers"), F.coalesce("terms", empty).alias("terms"))


def located(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, key, terms``: where each document has a word of ``terms(term)``."""
    terms = written(terms, "revealing-terms")
    words = keyed(docs).select("doc_id", "key", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    held = written(words.join(terms, "term").groupBy("doc_id", "key").agg(
        F.array_sort(F.collect_set("term")).alias("held")), "documents-with-terms")
    texts = join_on(keyed(docs), held, ["doc_id", "key"], "inner").dropDuplicates(["doc_id", "key"])
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), F.array_join("held", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return with_matches(texts, F.col("text"), {"found": pattern}).select(
        "doc_id", "key", of_kind("found", "term").alias("terms"))


def summary(identifiers: Column, terms: Column) -> dict[str, Column]:
    """Counts per kind of identifier, their spans' digest, and all spans as text."""
    return counts(identifiers, PATTERNS) | {"base_sha256": F.sha2(listed(identifiers), 256), "spans": listed(F.concat(identifiers, terms))}


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers and revealing terms in ``text`` replaced by their kind, like ``[EMAIL]``.

    Columns and rows stay as they are; texts without any stay to the letter.
    """
    key, spans = unused(docs, "_key"), unused(docs, "_spans")
    base = with_identifiers(keyed(docs), "spans").select("doc_id", "key", "spans").where(F.size("spans") > 0)
    terms = written(located(docs, revealing_terms(docs, written(base, "identifiers"))), "term-places").select(
        "doc_id", F.col("key").alias(key), F.col("terms").alias(f"{spans}_terms"))
    found = join_on(with_identifiers(docs, spans).withColumn(key, text_key()), terms, ["doc_id", key])
    every = F.concat(F.col(spans), F.coalesce(f"{spans}_terms", F.array().cast(found.schema[spans].dataType)))
    done = _replaced(F.col("text"), every, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    text = F.when(F.size(every) > 0, done).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def _replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each of ``spans`` replaced by its mark; of overlapping ones the first gives the mark."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda d, s: F.when(s["start"] < d["at"], F.struct(F.greatest(d["at"], -s["end"]).alias("at"),
                                                         d["text"].alias("text"))).otherwise(
            F.struct((-s["end"]).alias("at"), F.concat(
                d["text"], F.substr(text, d["at"] + 1, s["start"] - d["at"]), mark(s)).alias("text"))),
        lambda d: F.concat(d["text"], F.substr(text, d["at"] + 1)))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))
