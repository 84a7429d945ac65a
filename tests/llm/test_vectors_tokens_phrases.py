"""Whitening, token files and phrases against plain versions of what they compute."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtide.llm import phrases, token_files, whitening
from airtide.llm.count_automaton import NONE, CountAutomaton, union


def test_strongest_components_of_a_matrix():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = np.concatenate([[1e5, 300.0, 299.9], np.linspace(20, 10, 37)])
    matrix = turn * values @ turn.T
    found, vectors = whitening.strongest(lambda block: matrix @ block, 40, 6)
    assert np.allclose(found, values[:6], rtol=1e-9)
    assert np.allclose(np.abs((vectors * turn[:, :6]).sum(axis=0)), 1, atol=1e-9)


def test_whitened_vectors_equal_the_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 2
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist(), "x") for i in range(300)]
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 10, ""), (902, [float("nan")] * 12, ""), (903, [], ""),
           (904, [float("inf")] * 12, ""), (905, [1.0] * 5, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    got = whitening.whiten(table.select("*", whitening.quantised(F.col("embedding")).alias("x")), 5).toPandas()
    got = got.sort_values("vec_id").reset_index(drop=True)
    assert got["vec_id"].tolist() == list(range(800))

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - total) / n
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    values, parts = values[::-1][:5], parts[:, ::-1][:, :5]
    expected = (n * x - total) / n @ parts / np.sqrt(values)
    found = np.stack(got["whitened"][:500])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert got["deviation"][:500].tolist() == [int(((n * r.astype(object) - total) ** 2).sum()) for r in x]
    assert np.allclose(got["explained"][0], values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_whitening_without_spread_or_rows(spark):
    schema = "vec_id long, x array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    alone = whitening.whiten(spark.createDataFrame([(1, [5, 6]), (None, [5, 6])], schema)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alone] == [(1, 0, [None] * 2, [None] * 2)] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [0, 7]), (2, [2, 7])], schema)).collect()
    assert all(abs(abs(r["whitened"][0]) - 1) < 1e-12 and r["whitened"][1] is None for r in line)


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 50_000, 65_535, 65_536, 2**32 - 1], 5000).astype(np.uint32)
    documents, lengths = [None, -5, 2**60], [0, 1234, 3766]
    file = token_files.TokenFile(_Source(token_files.encoded(documents, lengths, ids)))
    assert file.documents()[0] == documents and file.documents()[1].tolist() == [0, 0, 1234, 5000]
    assert [int(file.tokens(i, i + 1)[0]) for i in range(5000)] == ids.tolist()
    for start, end in [(0, 5000), (511, 513), (4999, 5000), (7, 7), (512, 1024)]:
        assert file.tokens(start, end).tolist() == ids[start:end].tolist()
    empty = token_files.TokenFile(_Source(token_files.encoded([], [], np.zeros(0, np.uint32))))
    assert empty.tokens(0, 0).tolist() == []


class _Source:
    def __init__(self, data: bytes):
        self.data = data

    def size(self) -> int:
        return len(self.data)

    def read_at(self, count: int, offset: int) -> bytes:
        return self.data[offset:offset + count]


TEXTS = ["", "  two  blanks   three\n\n lines \t\ttabs ", "it's a  don't , stop ... <|endoftext|> end", "été 日本語 \x1c x \xa0 y",
         "a" * 5000, "word " * 3000, "Tschüß, déjà!? vu.\nnext\rline x\r y\n", "naïve' l'été d'où 3rd a1 ªº ×2", " x", "x ", "\n x\n  y", None, "it's a  don't , stop ... <|endoftext|> end"]


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i if i != 3 else None, t, "n") for i, t in enumerate(TEXTS)] + [(4, "other", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = token_files.write(docs, str(tmp_path / "tokens"), path, 2, roll_tokens=100)
    got = token_files.read(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for d, t, _ in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == expected
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda d: -1 if d is None else d)
    nothing = token_files.write(docs.limit(0), str(tmp_path / "empty"), path, 2)
    assert token_files.read(spark, nothing).collect() == []


def test_automata_add_up_counts():
    rng = np.random.default_rng(2)
    tables = [Counter(tuple(rng.integers(0, 6, rng.integers(1, 4)).tolist()) for _ in range(n)) for n in (200, 50, 1)]
    words = [b"a", b"ab", b"b", b"\xc3\xa9", b"x", b"z"]
    automata = []
    for table in tables:
        order = sorted(table)
        rows = np.array([[*p, *[NONE] * (3 - len(p))] for p in order])
        automaton = CountAutomaton.from_bytes(CountAutomaton.build(words, rows, np.array([table[p] for p in order])).to_bytes())
        assert automaton.counts(rows).tolist() == [table[p] for p in order]
        assert automaton.counts(np.array([[5, 5, 5]])).tolist() == [table[5, 5, 5]]
        automata.append(automaton)
    named, rows, counts = union(automata)
    got = {tuple(named[w] for w in row if w != NONE): c for row, c in zip(rows.tolist(), counts.tolist(), strict=True)}
    assert got == {tuple(words[w] for w in p): c for p, c in sum(tables, Counter()).items()}


def plain_collocations(rows, min_count: int, top: int) -> list[tuple]:
    out = []
    langs = sorted({lang or "und" for lang, _ in rows})
    for lang in langs:
        f = Counter()
        for of, text in rows:
            if (of or "und") != lang:
                continue
            text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in often.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return out


@pytest.mark.parametrize(("slice_bytes", "table"), [(1 << 22, 1 << 22), (64, 100)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, slice_bytes, table):
    rng = np.random.default_rng(4)
    names = ["New", "york", "city", "is", "big", "a", "b", "é", "Ünion", "\x1cx", "\x85"]
    rows = []
    for i in range(150):
        words = rng.choice(names, 60, p=np.array([5, 5, 4, 3, 3, 2, 2, 2, 1, 1, 1]) / 29)
        text = " ".join(words).replace("New a", "new york  city").replace("is", rng.choice(["is", "is.", "is\n", "is\t"]))
        rows.append(([None, "en", "fr"][i % 3], text))
    rows += [("en", None), ("en", ""), ("de", ". .. !"), ("fr", "new york city " * 500)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(3)
    shards = phrases._shard_automata

    def small(batches, ranges):
        phrases.SLICE_BYTES, phrases.TABLE_PHRASES = slice_bytes, table
        phrases.TEXTS_AT_ONCE = 20
        return shards(batches, ranges)

    monkeypatch.setattr(phrases, "_shard_automata", small)
    got = phrases.collocations(docs, min_count=5, top=40).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_scores_are_exact_beyond_64_bits():
    big = 3 * 10**12
    found = phrases._scores(pd.DataFrame({"lang": "en", "phrase": ["x y"], "size": [2], "a": [big]}),
                            pd.DataFrame({"lang": "en", "phrase": ["x", "y"], "a": [big + 1, big + 7]}))
    assert found["score"].tolist() == [1_000_000 * big * big // ((big + 1) * (big + 7))]
    assert pa.Table.from_pandas(found).num_rows == 1
