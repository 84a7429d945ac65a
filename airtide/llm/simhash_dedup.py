"""Near-duplicate documents by SimHash fingerprints compared in bit-sliced blocks.

Two fingerprints within ``radius`` bits agree on at least ``intact`` of
``radius + intact`` blocks of bits, so grouping by every choice of ``intact``
blocks brings each such pair together.  Inside a group 64 fingerprints form
one block of bit planes: a few machine words hold the distances of one
fingerprint to all 64, and a block is left as soon as all of them are too far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import text_key, text_of, unused, written
from airtide.llm.components import components

HASH_SEED = 42
GROUP_ROWS = 8192
TASK_ROWS = 32768
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    pairs = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digests = [xxhash.xxh64_digest(joined[s:e], HASH_SEED) for s, e in pairs]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), TASK_ROWS):
        part = np.frombuffer(b"".join(digests[at:at + TASK_ROWS]), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, key, fingerprint`` of every row of ``docs(doc_id, text)``; ``key`` is a hash of the text, NULL is empty."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", text_key().alias("key"), of_texts(text_of("text")).alias("fingerprint"))


def near_links(prints: DataFrame, radius: int = 4, intact: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint``.  Of the links inside a
    dense group only a spanning forest is returned.  ``intact`` trades rows
    (more choices of blocks) for smaller groups: raise it with the corpus.
    Groups above ``GROUP_ROWS`` are cut into tiles that meet pair by pair, each
    pair in a task's share of its own.
    """
    edges = [round(64 * i / (radius + intact)) for i in range(radius + intact + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
             for chosen in combinations(range(radius + intact), intact)]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.inline(keys))
    crowded = written(keyed.groupBy("band", "bits").count().where(F.col("count") > GROUP_ROWS)
                      .select("band", "bits", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("tiles")),
                      "crowded-groups")
    tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    placed = (keyed.join(crowded, ["band", "bits"], "left").withColumns({"tiles": tiles, "tile": tile})
              .withColumn("other", F.explode(_partners())))
    group = F.xxhash64("band", "bits", F.least("tile", "other"), F.greatest("tile", "other"))
    return (placed.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group")
            .mapInPandas(lambda batches: _links_of_groups(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, intact: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits, the row's own included.  Texts without words have
    fingerprint zero and link like any other.  Repeated rows repeat.  Rows
    without ``doc_id`` are linked but name no component (NULL if nothing in
    theirs has an id).  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, shingle, radius, intact).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle: int, radius: int, intact: int = 2) -> DataFrame:
    """``doc_id, key, fingerprint, component_id, root``: the group of every row, with an id and as one fingerprint."""
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), radius, intact))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of ``docs``, all columns kept: that with the smallest ``doc_id``.

    Rows are known by id and text, so a text is only dropped for one like it.
    Rows without ``doc_id`` stay.
    """
    groups = written(_grouped(docs, shingle, radius).where("doc_id IS NOT NULL"), "near-duplicate-groups")
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    sizes = groups.groupBy("root", "doc_id", "key").agg(F.count("*").alias("n")).join(first, "root")
    kept = F.struct("doc_id", "key") == F.col("first")
    others = written(sizes.where(~kept).select("doc_id", "key"), "near-duplicates")
    again = written(sizes.where(kept & (F.col("n") > 1)).select("doc_id", "key"), "repeated-rows")
    id_name, key = unused(docs, "_id"), unused(docs, "_key")
    known = docs.withColumns({id_name: F.col("doc_id"), key: text_key()})
    same = lambda table: (known[id_name] == table["doc_id"]) & (known[key] == table["key"])
    single = known.join(others, same(others), "left_anti")
    once = single.join(again, same(again), "left_semi").dropDuplicates([id_name, key])
    return single.join(again, same(again), "left_anti").unionByName(once).select(*docs.columns)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _partners() -> Column:
    """The tiles that a row's tile meets: itself if it is alone, else all others."""
    return F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("tile")))


def _links_of_groups(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by group; whole groups are compared, about ``TASK_ROWS`` rows at once."""
    waiting: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= TASK_ROWS:
            held = pd.concat(waiting)
            open_group = (held["group"] == held["group"].iloc[-1]).to_numpy()
            yield _links(held[~open_group], radius)
            waiting, rows = [held[open_group]], 0
    if waiting:
        yield _links(pd.concat(waiting), radius)


def _links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    group, prints = rows["group"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    trees = np.arange(len(rows))
    if len(rows):
        ends = np.flatnonzero(np.append(group[1:] != group[:-1], True))
        last = ends[np.searchsorted(ends, trees)]
        for a, b in close_pairs(prints, last, radius):
            _join_trees(trees, a, b)
    linked = np.flatnonzero(trees != np.arange(len(rows)))
    signed = prints.view(np.int64)
    return pd.DataFrame({"a": signed[linked], "b": signed[trees[linked]]})


def close_pairs(prints: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``a < b`` within ``radius`` bits, for every ``b`` up to ``last[a]`` at least.

    ``planes[i]`` holds bit ``i`` of all fingerprints, 64 of them to a word.
    """
    n = len(prints)
    padded = np.concatenate([prints, np.zeros(-n % 64, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    first = np.arange(n) // 64
    blocks = np.where(last > np.arange(n), last // 64 - first + 1, 0)
    total = np.cumsum(blocks)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS_AT_ONCE, "right")))
        one = np.repeat(np.arange(begin, end), blocks[begin:end])
        step = np.arange(len(one)) - np.repeat(total[begin:end] - blocks[begin:end] - total[begin] + blocks[begin],
                                               blocks[begin:end])
        block = first[one] + step
        one, block, near = _within(planes, prints, one, block, radius)
        at, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = one[at], block[at] * 64 + lane
        real = (b > a) & (b < n)
        yield a[real], b[real]
        begin = end


def _within(planes: np.ndarray, prints: np.ndarray, one: np.ndarray, block: np.ndarray,
            radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each fingerprint and block: the lanes within ``radius``, as a bit mask; blocks without any are left out."""
    counters = [np.zeros(len(one), np.uint64) for _ in range(max(1, radius.bit_length()))]
    far = np.zeros(len(one), np.uint64)
    for bit in range(64):
        carry = planes[bit][block] ^ (np.uint64(0) - (prints[one] >> np.uint64(bit) & np.uint64(1)))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far |= carry
        if bit % 8 == 7:
            beyond, level = far.copy(), ~far
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    level &= counters[i]
                else:
                    beyond |= level & counters[i]
                    level &= ~counters[i]
            alive = beyond != ~np.uint64(0)
            one, block, far = one[alive], block[alive], far[alive]
            counters = [c[alive] for c in counters]
            near = ~beyond[alive]
    return one, block, near


def _join_trees(trees: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of ``a`` and ``b``; every node then points at the smallest of its tree."""
    while len(a):
        x, y = trees[a], trees[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(trees, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(trees, higher := trees[trees]):
            trees[:] = higher
