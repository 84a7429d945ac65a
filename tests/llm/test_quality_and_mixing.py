import random
import re
from fractions import Fraction

import pytest

from airtide.llm import mixing, quality_rules

WORD = "[^ \t\n\v\f\r]+"


def plain_measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n")]
    again = [line for i, line in enumerate(lines) if re.search(WORD, line) and line in lines[:i]]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(again), len(inside))


@pytest.mark.parametrize("text", ["", " \n\n ", "a b c a b c", "a a a a", "x y z\x85\nx y z\x85\n\n",
                                  "a b c d a b c x b c d", "é# ü*\n é# ü*\né# ü*", "1 2 3 " * 40 + "end"])
def test_measures(text):
    assert quality_rules.measure(text) == plain_measures(text)


def test_a_host_of_failures_takes_its_passing_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "good", good if i % 10 else "short") for i in range(200)]
    rows += [(i, "bad", "short" if i % 20 else good) for i in range(200, 400)]
    rows += [(400, "new", "short"), (401, "new", good), (402, None, good), (403, None, None), (403, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumnRenamed("text", "text")
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == len(rows)
    for row in judged:
        assert row.quality.base_failed == (row.text != good)
        assert row.quality.kept == (row.text == good and row.source != "bad")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 182
    assert quality_rules.judge(docs.where("false")).count() == 0


def plain_sainte_lague(weights, seats):
    given = [0] * len(weights)
    for _ in range(seats):
        best = max(range(len(weights)), key=lambda i: (Fraction(weights[i], 2 * given[i] + 1), -i))
        given[best] += 1
    return given


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(200):
        weights = [rng.choice([0, 1, 1, 2, 5, rng.randint(1, 1000)]) for _ in range(rng.randint(1, 9))]
        seats = rng.randint(0, 60) if any(weights) else 0
        assert mixing.sainte_lague(weights, seats).tolist() == plain_sainte_lague(weights, seats)


def test_targets_share_the_excess():
    assert mixing.targets([100, 100, 100], [5, 2, 1]).tolist() == [187.5, 75, 37.5]
    assert mixing.targets([10, 100, 100], [5, 2, 1]).tolist() == [30, 120, 60]
    assert mixing.targets([0, 10, 90], [5, 2, 1]).tolist() == [0, 30, 70]
    assert mixing.targets([0, 0], [5, 2]).tolist() == [0, 0]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None, "d"]), " ".join("w" * rng.choice([1, 30, 400])))
            for i in range(600)]
    return spark.createDataFrame(rows + rows[:3] + [(900, "e", ""), (901, "e", None), (902, "b", "x y " * 3000)],
                                 "doc_id long, source string, text string")


def test_sources_come_near_their_targets(docs):
    rows = mixing.mix(mixing.sized(docs)).collect()
    assert len(rows) == docs.count()
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.size for r in rows))
    for source, any_row in sources.items():
        own = [r for r in rows if r.source == source]
        assert any_row.source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - any_row.target) <= 0.02 * any_row.target + 16
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert sorted(rows, key=str) == sorted(mixing.mix(mixing.sized(docs.repartition(7))).collect(), key=str)


def test_mixture_holds_the_taken_words(docs):
    taken = {}
    for r in mixing.mix(mixing.sized(docs)).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    words = {}
    mixed = mixing.mixture(docs)
    for r in mixed.collect():
        assert len(re.findall(WORD, r.text)) == r.taken
        words[r.doc_id] = words.get(r.doc_id, 0) + r.taken
    assert words == {k: v for k, v in taken.items() if v}
    assert mixed.columns == [*docs.columns, "copy", "taken"]


def test_at_most_one_document_of_a_source_is_cut(spark):
    rows = [(i, f"s{i % 4}", " ".join(f"{i}-{k}" for k in range(100))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    texts = {i: text for i, _, text in rows}
    cut = [r for r in mixing.mixture(docs).collect() if r.text != texts[r.doc_id]]
    assert len({r.source for r in cut}) == len(cut) > 0
    assert all(r.text in texts[r.doc_id] and len(r.text.split()) == r.taken for r in cut)
    assert any(not texts[r.doc_id].startswith(r.text) for r in cut)


def test_a_small_source_of_short_texts_meets_its_target(spark):
    rows = [(i, "a", "two words") for i in range(500)] + [(i, "b", "w " * 300) for i in range(500, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = {"a": 0, "b": 0}
    for r in mixing.mix(mixing.sized(docs)).collect():
        taken[r.source] += r.taken
    assert taken == {"a": 3000, "b": 148000}


def test_no_documents(docs):
    assert mixing.mix(mixing.sized(docs.where("false"))).count() == 0
    assert mixing.mix(mixing.sized(docs.where("source = 'e'"))).agg({"taken": "sum"}).first()[0] == 0
    assert mixing.mixture(docs.where("false")).count() == 0


def test_shards_meet_their_quotas_from_drawn_documents(spark):
    rows = [(i, "ab"[i % 3 == 0], 10 + i % 7) for i in range(3000)] + [(None, "b", 50)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs, weights=(3, 1), shard_words=3000).toPandas()
    for _, own in got.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) < 100
        rest = own["taken"] % own["size"]
        assert (own["taken"] // own["size"]).nunique() <= 3 and 0 < (rest[own["doc_id"].notna()] > 0).sum() <= 12


def test_mixing_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "a", f"w{i} x", 7, "kept", True) for i in range(9)],
                                 "doc_id long, source string, text string, size int, copy string, taken boolean")
    mixed = mixing.mixture(docs)
    assert mixed.columns == [*docs.columns, "copy_", "taken_"]
    assert {(r["size"], r["copy"], r["taken"]) for r in mixed.collect()} == {(7, "kept", True)}
