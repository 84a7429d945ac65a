import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from airtide.llm import simhash_dedup as dedup
from airtide.llm.components import components


def plain_fingerprint(text, shingle=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius):
    """Component by repeated comparison of every pair."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            for j, q in prints.items():
                if bin(p ^ q).count("1") <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(300)]
    rows = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        rows.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append("\n".join(words).title() if rng.random() < 0.3 else " ".join(words))
    rows += ["", " \t\r\n", None, "one", "one two three", "One TWO three", "x" * 200_000, rows[0], rows[0]]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_a_comparison_of_every_pair(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: r for r in dedup.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(prints, 4)


def test_crowded_groups_are_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(dedup, "GROUP_ROWS", 16)
    monkeypatch.setattr(dedup, "TASK_ROWS", 64)
    monkeypatch.setattr(dedup, "PAIRS_AT_ONCE", 100)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 5))) for c in centres for _ in range(40)}
    signed = [(dedup._signed(p),) for p in prints]
    links = dedup.near_links(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r.node: r.root for r in components(links).collect()}
    expected = smallest_reachable({s: p for (s,), p in zip(signed, prints, strict=True)}, 4)
    assert {s: roots.get(s, s) for (s,) in signed} == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**63, 150, dtype=np.uint64)
    prints[75:] = prints[:75] ^ (np.uint64(2) ** rng.integers(0, 9, 75, dtype=np.uint64) - np.uint64(1))
    found = {(int(a), int(b)) for x, y in dedup.close_pairs(prints, np.full(150, 149), radius)
             for a, b in zip(x, y, strict=True)}
    assert found == {(i, j) for i in range(150) for j in range(i + 1, 150)
                     if bin(int(prints[i]) ^ int(prints[j])).count("1") <= radius}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(7, 7), (100, 101), (101, 100), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text, "a"), (2, text, "b"), (2, text, "b"), (9, "else where here now", "a"),
                                  (None, text, "c")], "doc_id long, text string, component_id string")
    kept = dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "c"), (2, "b"), (9, "a")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert dedup.near_duplicates(docs).count() == 0
    assert dedup.drop_near_duplicates(docs).count() == 0


def test_dropping_keeps_every_text_of_a_repeated_id(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(50)) for x in "abc")
    rows = [(2, a), (2, b), (5, a), (5, c), (5, c), (None, a), (None, b), (7, "")]
    kept = dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(2, a), (2, b), (5, c), (7, ""), (None, a), (None, b)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
