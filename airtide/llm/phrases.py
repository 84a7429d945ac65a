"""Phrases whose words occur together far more often than apart.

Each task counts the phrases of its texts and cuts the sorted counts by ranges
of hashed prefixes, a weighted automaton per range.  The automata of a range are
united and their counts added up.  Then the phrases of a range are composed with
an automaton of their parts' counts, which gives their scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.llm.common import text_of, written
from airtide.llm.count_automaton import NONE, CountAutomaton, union

# Phrases never reach over these; blank and tab part words.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
RANGE_BYTES = 1 << 24
SLICE_BYTES = 1 << 22
TEXTS_AT_ONCE = 500
TABLE_PHRASES = 3 << 20
# Words of a table are numbered with 21 bits, three to a key.
MAX_WORDS = 1 << 20
SCALE = 1_000_000
NO_LANGUAGE = "und"
SALTS = 64

_CODES = bytes.maketrans(SEPARATORS + b"\t", b"." * len(SEPARATORS) + b" ")


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words per language of ``docs(lang, text)``.

    ``lang, rank, phrase, a, l, r, n, score``: ``a`` is how often the phrase
    occurs, ``l`` and ``r`` its two parts at the cut with the lowest score
    ``SCALE * a * a / (l * r)``, ``n`` all words of the language.  A phrase is left
    out if a longer one that holds it occurs at least ``covered_percent`` as
    often.  NULL texts are empty, a NULL language is ``und``; repeated rows count
    each time.
    """
    counted = written(_counted(docs, min_count), "phrase-counts")
    totals = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counted.where("phrase IS NOT NULL")
    phrases = frequent.where("size > 1")
    # Whatever holds a phrase holds one that is longer by a word, and is no more frequent than that one.
    shorter = F.explode(F.array(_part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size") - 1))).alias("phrase")
    longer = phrases.where("size > 2").select("lang", "a", shorter).groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("held") < covered_percent * F.col("a"), F.lit(True))))
    wanted = written(kept.select("lang", "range", "phrase", "size", "a"), "collocation-candidates")
    cuts = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.array(
        _part(F.lit(1), k), _part(k + 1, F.col("size") - k))))).alias("phrase")
    # A range asks once for each part, however many of its phrases have it.
    parts = wanted.select("lang", "range", cuts).distinct().join(
        frequent.select("lang", "phrase", "a"), ["lang", "phrase"]).select(F.col("lang").alias("of"), F.col("range").alias("at"), "phrase", "a")
    scored = wanted.groupBy("lang", "range").cogroup(parts.groupBy("of", "at")).applyInPandas(
        _scores, "lang string, phrase string, a long, l long, r long, score long")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    salted = first(scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))), "lang", "salt")
    return first(salted, "lang").join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _counted(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, range, phrase, size, a`` of phrases with ``min_count``, and all words of each range (phrase NULL)."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        text_of("text").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 32 + size // RANGE_BYTES
    shards = texts.mapInPandas(lambda batches: _shard_automata(batches, ranges), "lang string, range long, automaton binary")

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        words, phrases, counts = union([CountAutomaton.from_bytes(a) for a in rows["automaton"]])
        single = (phrases[:, 1:] == NONE).all(axis=1)
        often = counts >= min_count
        found = [b" ".join(words[w] for w in row if w != NONE).decode() for row in phrases[often]]
        return pd.DataFrame({
            "lang": rows["lang"].iloc[0], "range": rows["range"].iloc[0], "phrase": [*found, None],
            "size": [*(phrases[often] != NONE).sum(axis=1), 0], "a": [*counts[often], counts[single].sum()]})

    return shards.groupBy("lang", "range").applyInPandas(added, "lang string, range long, phrase string, size int, a long")


class _Table:
    """Counts of phrases of up to three words, by words numbered as they come; 0 is no word."""

    def __init__(self):
        self.number: dict[bytes, int] = defaultdict(count(1).__next__, {b".": 0})
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.merged = self.waiting = 0

    def __len__(self) -> int:
        return self.merged + self.waiting

    def add(self, texts: Iterator[str]) -> None:
        """Count the phrases of some texts, slice by slice; the last two words of a slice lead into the next."""
        data = b" . ".join(t.encode("utf-8", "replace") for t in texts).lower().translate(_CODES).replace(b".", b" . ")
        before, start, number = [0, 0], 0, self.number
        while start < len(data):
            end = data.find(b" ", start + SLICE_BYTES)
            end = len(data) if end < 0 else end
            ids = np.fromiter(chain(before, map(number.__getitem__, data[start:end].split())), np.int64)
            third, second, first = ids[2:], ids[1:-1], ids[:-2]
            one = third > 0
            two = one & (second > 0)
            three = two & (first > 0)
            self._count(np.concatenate([third[one] << 42, (second << 42 | third << 21)[two],
                                        (first << 42 | second << 21 | third)[three]]))
            before, start = ids[-2:].tolist(), end

    def _count(self, keys: np.ndarray) -> None:
        found = np.unique(keys, return_counts=True)
        self.parts.append(found)
        self.waiting += len(found[0])
        if self.waiting > self.merged:
            self.parts = [self.counts()]
            self.merged, self.waiting = len(self.parts[0][0]), 0

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        keys, times = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return keys[begins], np.add.reduceat(times, begins) if len(begins) else times

    def automata(self, ranges: int) -> Iterator[tuple[int, bytes]]:
        """The counts of each range of prefixes: a phrase of three words has the range of its first two."""
        if not self.parts:
            return
        keys, counts = self.counts()
        words = sorted(self.number.keys() - {b"."})
        place = np.full(len(self.number), NONE, np.int32)
        place[[self.number[w] for w in words]] = np.arange(len(words))
        columns = [place[keys >> 42], place[keys >> 21 & 0x1FFFFF], place[keys & 0x1FFFFF]]
        digest = np.array([xxhash.xxh64_intdigest(w) >> 1 for w in words] + [0], np.int64)
        begins = ((digest[columns[0]] >> 8) + (digest[columns[1]] >> 2)) % ranges
        order = np.argsort((columns[0].astype(np.int64) << 42) + (columns[1].astype(np.int64) << 21) + columns[2])
        order = order[np.argsort(begins[order], kind="stable")]
        phrases, counts, begins = np.column_stack(columns)[order], counts[order], begins[order]
        edges = np.flatnonzero(np.append(True, begins[1:] != begins[:-1])[:len(begins)])
        for a, b in pairwise(np.append(edges, len(begins)).tolist()):
            used, local = np.unique(phrases[a:b], return_inverse=True)
            # NONE is the smallest place wherever it occurs.
            shift = int(used[0] == NONE)
            automaton = CountAutomaton.build([words[w] for w in used[shift:]], local.reshape(-1, 3) - shift, counts[a:b])
            yield int(begins[a]), automaton.to_bytes()


def _shard_automata(batches: Iterator[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    tables: dict[str, _Table] = {}

    def finished() -> Iterator[pd.DataFrame]:
        for lang, table in tables.items():
            for at, automaton in table.automata(ranges):
                yield pd.DataFrame({"lang": [lang], "range": [at], "automaton": [automaton]})
        tables.clear()

    for batch in (rows[at:at + TEXTS_AT_ONCE] for rows in batches for at in range(0, len(rows), TEXTS_AT_ONCE)):
        for lang, texts in batch.groupby("lang", sort=False)["text"]:
            tables.setdefault(lang, _Table()).add(texts)
        if (sum(map(len, tables.values())) > TABLE_PHRASES
                or max((len(t.number) for t in tables.values()), default=0) > MAX_WORDS):
            yield from finished()
    yield from finished()


def _scores(phrases: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """The lowest score over all cuts of each phrase, the first of equal ones."""
    if phrases.empty:
        return pd.DataFrame(columns=["lang", "phrase", "a", "l", "r", "score"])
    words = sorted({w for p in parts["phrase"] for w in p.encode().split(b" ")})
    place = {w: i for i, w in enumerate(words)}
    width = int(phrases["size"].max())

    def rows(texts: pd.Series) -> np.ndarray:
        split = [[place[w] for w in t.encode().split(b" ")] for t in texts]
        return np.array([r + [NONE] * (width - len(r)) for r in split], np.int64).reshape(-1, width)

    known = rows(parts["phrase"])
    order = np.lexsort(known.T[::-1])
    automaton = CountAutomaton.build(words, known[order], parts["a"].to_numpy()[order])
    whole, size = rows(phrases["phrase"]), phrases["size"].to_numpy()
    a = phrases["a"].to_numpy().astype(object)
    best = np.full(len(a), None)
    left, right = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for k in range(1, width):
        at = np.flatnonzero(size > k)
        l = automaton.counts(whole[at, :k])
        r = automaton.counts(whole[at, k:])
        # Python's integers: the products may pass 64 bits.
        score = SCALE * a[at] * a[at] // (l.astype(object) * r.astype(object))
        lower = np.array([b is None or s < b for s, b in zip(score, best[at], strict=True)], bool)
        best[at[lower]], left[at[lower]], right[at[lower]] = score[lower], l[lower], r[lower]
    return pd.DataFrame({"lang": phrases["lang"], "phrase": phrases["phrase"], "a": phrases["a"], "l": left, "r": right,
                         "score": best.astype(np.int64)})
