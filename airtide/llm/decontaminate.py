"""Finding benchmark items inside documents.

A document window as long as an item is fingerprinted with SimHash, compared
with the items through blocks of bits, and verified by the exact similarity of
the weighted word shingles.  A window that shares no shingle with any item has
similarity zero, so windows are laid only where a shingle of an item occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import join_on, keyed, text_key, text_of, written

SHINGLE = 5
MIN_SIMILARITY = 0.8
# Texts of similarity 0.8 differ in about 10 of 64 bits; 19 leaves room for three standard deviations.
RADIUS = 19
MAX_BROADCAST_SHINGLES = 1_000_000


def shingles(text: Column, length: int = SHINGLE) -> Column:
    """Hashes of the text's word shingles in order; words are runs of letters and digits in any case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    hashes = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - length + 1),
                                   lambda i: F.xxhash64(F.slice(w, i, length)))
    # The one-element array names the words, so that they are split once.
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= length, hashes(w))
                       .otherwise(F.array().cast("array<bigint>")))[0]


def simhash(hashes: Column) -> Column:
    """The bits set in more than half of ``hashes``, repeats weighing as often as they occur."""
    count = lambda bit: F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda done, bit: F.when(
        2 * count(bit) > F.size(hashes), done.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
        .otherwise(done))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles: shared occurrences by all occurrences."""
    times = lambda shingle, hashes: F.size(F.filter(hashes, lambda h: h == shingle))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda done, s: done + F.least(times(s, a), times(s, b)))
    return F.transform(F.array(shared), lambda n: n / (F.size(a) + F.size(b) - n))[0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, radius: int = RADIUS,
               min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The benchmark items that occur in each document.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``.  Returns ``doc_id,
    item_id, start_shingle, distance, similarity`` with the best window per
    document and item, and as ``key`` a hash of the document's text.  Items of fewer than five words cannot be told from
    chance and are left out, as are NULL and empty texts on either side.
    Repeated rows of ``docs`` count as one document.
    """
    items = written(benchmark.select("item_id", shingles(text_of("text")).alias("item")).where(F.size("item") > 0)
                    .distinct().withColumn("item_print", simhash(F.col("item"))), "benchmark-shingles")
    anchors = written(items.select(F.size("item").alias("size"), F.posexplode("item").alias("offset", "shingle"))
                      .distinct(), "benchmark-anchors")
    small = anchors.count() <= MAX_BROADCAST_SHINGLES
    hinted = (lambda df: F.broadcast(df)) if small else (lambda df: df)

    texts = keyed(docs)
    hits = texts.select("doc_id", "key", F.posexplode(shingles(F.col("text"))).alias("at", "shingle")).join(
        hinted(anchors), "shingle")
    places = written(hits.groupBy("doc_id", "key").agg(F.collect_set(F.struct(
        (F.col("at") - F.col("offset")).alias("start"), "size")).alias("places")), "window-places")
    # Windows leave the row as an array of their own shingles: no row carries those of a whole long text.
    hashed = join_on(texts, places, ["doc_id", "key"], "inner").withColumn("hashes", shingles(F.col("text")))

    def window(place: Column) -> Column:
        start = F.greatest(F.lit(0), F.least(place["start"], F.size("hashes") - place["size"]))
        return F.struct(start.alias("start_shingle"), place["size"].alias("size"),
                        F.slice("hashes", start + 1, place["size"]).alias("window"))

    windows = hashed.select("doc_id", "key", F.inline(F.array_distinct(F.transform("places", window))))
    windows = windows.withColumn("print", simhash(F.col("window")))

    masks = _blocks(radius + 1)
    by_block = lambda value: F.inline(F.array(*[F.struct(F.lit(i).alias("block"), value.bitwiseAND(F.lit(m)).alias(
        "bits")) for i, m in enumerate(masks)]))
    indexed = items.select("*", F.size("item").alias("size"), by_block(F.col("item_print")))
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    earliest = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])
    near = (windows.select("*", by_block(F.col("print"))).join(hinted(indexed), ["size", "block", "bits"])
            .withColumn("distance", F.bit_count(apart))
            .where((F.col("distance") <= radius) & (F.col("block") == earliest)))
    alike = near.withColumn("similarity", similarity(F.col("item"), F.col("window"))).where(
        F.col("similarity") >= min_similarity)
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("d"), (-F.col("start_shingle")).alias("s")))
    return alike.groupBy("doc_id", "key", "item_id").agg(best.alias("best")).select(
        "doc_id", "key", "item_id", (-F.col("best.s")).alias("start_shingle"), (-F.col("best.d")).alias("distance"),
        "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs; other texts of the same ``doc_id`` stay."""
    leaks = written(find_leaks(docs, benchmark).select("doc_id", "key").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (text_key() == leaks["key"])
    return docs.join(leaks, same, "left_anti")


def _blocks(count: int) -> list[int]:
    """Masks that cut 64 bits into ``count`` blocks: prints within ``count - 1`` bits agree on one at least."""
    edges = [round(64 * i / count) for i in range(count + 1)]
    masks = [reduce(int.__or__, (1 << b for b in range(low, high))) for low, high in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]
