import random
from collections import Counter

import pytest

from airtide.llm import decontaminate


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgé", k=6)) for _ in range(2000)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (15, 24, 40, 40, 59, 59, 4)]
    around = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(0, 80)))
    docs = []
    for item in items:
        words = item.split()
        changed = [*words[:30], "other", *words[31:]]
        for passage in (item, item.upper().replace(" ", ", \n"), " ".join(changed), " ".join(words[: len(words) // 2]),
                        " ".join(words[1:]), f"{item} {item}"):
            docs.append(f"{around()} {passage} {around()}")
    docs += [around() for _ in range(20)] + ["", None, docs[0], items[1], items[4][:60]]
    return list(enumerate(docs)), list(enumerate(items)) + [(50, None), (51, "")]


def tokens(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def plain_leaks(docs, items):
    """Every window of every document against every item."""
    found = {}
    for doc_id, text in docs:
        hashes = tokens(text)
        for item_id, item in items:
            wanted = tokens(item)
            if not wanted or not hashes:
                continue
            for start in range(max(1, len(hashes) - len(wanted) + 1)):
                window = hashes[start:start + len(wanted)]
                shared = sum((Counter(window) & Counter(wanted)).values())
                value = shared / (len(window) + len(wanted) - shared)
                if value >= 0.8:
                    found[doc_id, item_id] = max(value, found.get((doc_id, item_id), 0))
    return found


def test_leaks_equal_a_search_of_every_window(spark, case):
    docs, items = case
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = plain_leaks(docs, items)
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in found} == expected
    assert len(found) == len(expected) > 20


def test_contaminated_rows_go_and_others_stay(spark, case):
    docs, items = case
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    kept = decontaminate.drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    leaks = {doc_id for doc_id, _ in plain_leaks(docs, items)}
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in docs if i not in leaks]


def test_empty_tables(spark, case):
    docs = spark.createDataFrame(case[0], "doc_id long, text string")
    items = spark.createDataFrame(case[1], "item_id long, text string")
    assert decontaminate.find_leaks(docs.where("false"), items).count() == 0
    assert decontaminate.find_leaks(docs, items.where("false")).count() == 0
