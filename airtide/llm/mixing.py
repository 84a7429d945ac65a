"""Mixing sources to target weights with Sainte-Laguë quotas of equal blocks of words.

The corpus' blocks are apportioned to sources by highest quotients, and each
source's blocks to its shards.  Which documents fill a shard's quota is drawn.
What a document gives follows from its own row and a small table of where the
quotas end, so texts stay where they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.llm.common import WORD, join_on, text_of, unused, written

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 16
# A shard has so many words at least, and there are about so many shards at most.
SHARD_WORDS = 1 << 16
MAX_SHARDS = 4096
SEED = 17


def sainte_lague(weights: Sequence[float], seats: int) -> np.ndarray:
    """Seats per weight such that the highest quotients ``weight / (2 * seats + 1)`` win; ties go to the first."""
    weights = np.asarray(weights, float)
    total = weights.sum()
    if total <= 0 or seats <= 0:
        return np.zeros(len(weights), np.int64)
    # Rounded shares are such an apportionment themselves, of almost as many seats: add or take back the rest.
    given = np.floor(weights * seats / total + 0.5).astype(np.int64)
    missing = seats - int(given.sum())
    step = 1 if missing > 0 else -1
    quotient = lambda i: -step * weights[i] / (2 * given[i] + step)
    queue = [(quotient(i), step * i, i) for i in np.flatnonzero(weights if step > 0 else given)]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        _, order, i = heapq.heappop(queue)
        given[i] += step
        if step > 0 or given[i]:
            heapq.heappush(queue, (quotient(i), order, i))
    return given


def targets(sizes: Sequence[float], weights: Sequence[float], max_epochs: float = MAX_EPOCHS) -> np.ndarray:
    """Words wanted per source: the sum of ``sizes`` shared by weight, none above ``max_epochs`` times its size."""
    limits, weights = np.asarray(sizes, float) * max_epochs, np.asarray(weights, float)
    wanted, full = np.zeros(len(limits)), np.zeros(len(limits), bool)
    while not full.all():
        free = float(np.sum(sizes)) - limits[full].sum()
        wanted = np.where(full, limits, free * weights / weights[~full].sum())
        above = ~full & (wanted >= limits)
        if not above.any():
            break
        full |= above
    return np.minimum(wanted, limits)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        block: int = BLOCK_WORDS, seed: int = SEED, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``taken`` added.

    ``size`` is the document's words, ``taken`` those that the mix takes of it,
    repeats counted, at most ``max_epochs`` times its size.  ``weights`` repeat
    over the sources in code-point order, NULL last.  A source's quota of blocks
    is shared out to its shards by their words.  A shard gives whole passes
    first, and the rest from documents drawn by ``seed``, at most one of them in
    part.  Rows without words give nothing; repeated rows share what they give
    evenly.  One row per source and shard reaches the driver, of shards at most
    ``MAX_SHARDS`` more than sources; the documents themselves do not move.
    """
    thin = docs.select("source", "doc_id", "size")
    sources = thin.groupBy("source").agg(F.sum("size").alias("held")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    if not sources:
        return docs.drop("source_size", "target", "taken").selectExpr("*", "0L AS source_size", "0D AS target", "0L AS taken")
    sizes = [r["held"] for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_epochs)
    quotas = sainte_lague(wanted, round(wanted.sum() / block))
    least = max(shard_words, sum(sizes) // MAX_SHARDS)
    # Spark knows the size of a stored table, so it can send a small one to the documents instead of moving these.
    table = written(docs.sparkSession.createDataFrame(
        [(r["source"], i, r["held"], float(t), 1 + r["held"] // least) for i, (r, t) in enumerate(zip(sources, wanted, strict=True))],
        "source string, _place int, source_size long, target double, _shards long"), "source-targets")

    def dealt(rows: DataFrame) -> DataFrame:
        return join_on(rows, table, ["source"], "inner").withColumns({
            "_shard": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("_shards")),
            "_draw": F.xxhash64(F.lit(seed + 1), "doc_id", "size")})

    drawn = written(dealt(thin).groupBy("_place", "_shard", "_draw").agg(F.sum("size").alias("_equal")), "drawn-documents")
    shards: dict[int, list] = {}
    for r in drawn.groupBy("_place", "_shard").agg(F.sum("_equal").alias("held")).orderBy("_place", "_shard").collect():
        shards.setdefault(r["_place"], []).append(r)
    given = []
    for place, parts in shards.items():
        held = [r["held"] for r in parts]
        for r, blocks in zip(parts, sainte_lague(held, int(quotas[place])), strict=True):
            words = min(int(blocks) * block, r["held"] * max_epochs)
            given.append((place, r["_shard"], *divmod(words, max(r["held"], 1))))
    shares = docs.sparkSession.createDataFrame(given, "_place int, _shard long, _passes long, _rest long")
    # Where the rest of a shard's quota ends in the drawn order.
    order = Window.partitionBy("_place", "_shard").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("_rest") - F.col("_through") + F.col("_equal")
    cuts = written(drawn.withColumn("_through", F.sum("_equal").over(order)).join(shares, ["_place", "_shard"])
                   .where((left > 0) & (left <= F.col("_equal")))
                   .select("_place", "_shard", F.col("_draw").alias("_cut"), left.alias("_left"), "_equal"), "shard-cuts")
    ends = written(shares.join(cuts, ["_place", "_shard"], "left"), "shard-quotas")
    part = F.when(F.col("_draw") < F.col("_cut"), F.col("size")).when(
        F.col("_draw") == F.col("_cut"), F.floor(F.col("_left") * F.col("size") / F.col("_equal"))).otherwise(0)
    return (dealt(docs.drop("source_size", "target", "taken")).join(ends, ["_place", "_shard"])
            .withColumn("taken", (F.col("_passes") * F.col("size") + part).cast("long"))
            .select(*[c for c in docs.columns if c not in ("source_size", "target", "taken")], "source_size", "target", "taken"))


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the words of ``text`` (NULL: none)."""
    return docs.withColumn("size", F.regexp_count(text_of("text"), F.lit(WORD)).cast("long"))


def mixture(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered by ``copy``.

    A last copy of which the mix takes only some words has a passage of as many
    words, whose place in the text is drawn from ``seed``.  ``taken`` has the
    words of the copy.  Both names are lengthened if ``docs`` has them already.
    """
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("doc"))
    rows = mix(sized(packed), seed=seed, **options).where("taken > 0")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    rows = rows.withColumn("taken", F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")))
    blank = WORD.replace("^", "")[:-1]
    skipped = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.col("size") - F.col("taken") + 1)
    passage = F.concat(F.lit(f"^(?:{blank}*+{WORD}+){{"), skipped, F.lit(f"}}+{blank}*+((?:{blank}*+{WORD}+){{"),
                       F.col("taken"), F.lit("}+)"))
    text = F.when(F.col("taken") < F.col("size"), F.regexp_extract_all("text", passage, F.lit(1))[0]).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
                       *[F.col(c).alias(unused(docs, c)) for c in ("copy", "taken")])
