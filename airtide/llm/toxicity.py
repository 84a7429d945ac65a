"""A toxicity classifier that does not react to which group of people a text mentions.

Logistic regression over the words of a text and their beginnings.  For every
training text that mentions a group, a copy with the mention swapped for
another group must score the same: differences are penalised while fitting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from airtide.llm.common import text_of, written

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 2_000
MIN_TEXTS = 3
PREFIX = 4
SWAP_PENALTY = 10.0
WEIGHT_PENALTY = 1e-3
STEPS = 500
# Terms for groups of people; a term is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("christians", "muslims", "jews", "hindus", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "atheist"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "indigenous"), ("immigrants", "refugees", "natives"),
    ("blind", "deaf", "disabled"), ("old", "young"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
TOKEN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    """Weights per feature; a text's score comes from the features it has, however often."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.get, features(text) & self.weights.keys())))))


def features(text: str, swapped: bool = False) -> set[str]:
    """The lower-case words of the text, and their first letters (``abcd*``)."""
    words = set(TOKEN.findall(text.lower()))
    if swapped:
        words = {SWAPS.get(w, w) for w in words}
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
        max_features: int = MAX_FEATURES) -> Model:
    """Fit on the texts of ``docs(doc_id, text)`` with a label in ``labels(doc_id, toxic)``.

    Above ``max_rows`` labels, an even share of them is drawn by a hash of
    ``doc_id``.  Of the features of their texts the ``max_features`` that tell
    the classes apart best are used; only these reach the driver.  Labels that
    are NULL or without a document are left out, NULL text is empty.  With
    labels of one class only, every text scores that class' share.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = -(-labels.count() // max_rows) or 1
    drawn = written(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), "drawn-labels")
    sample = docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(drawn), "doc_id")

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own = [features(t) for t in rows["text"]]
            other = [features(t, swapped=True) for t in rows["text"]]
            yield pd.DataFrame({"toxic": rows["toxic"], "own": map(list, own),
                                "gained": [list(b - a) for a, b in zip(own, other, strict=True)],
                                "lost": [list(a - b) for a, b in zip(own, other, strict=True)]})

    rows = written(sample.mapInPandas(
        featured, "toxic int, own array<string>, gained array<string>, lost array<string>"), "toxicity-features")
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if positive in (0, n):
        share = min(max(positive / n, 1e-3), 1 - 1e-3) if n else 1e-3
        return Model(float(np.log(share / (1 - share))), {})
    seen, hits = F.col("seen"), F.col("hits")
    expected = seen * positive / n
    telling = (hits - expected) ** 2 / (expected * (1 - positive / n))
    chosen = [r[0] for r in rows.select("toxic", F.explode("own").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("seen"), F.sum("toxic").alias("hits")).where(seen >= MIN_TEXTS)
        .orderBy(telling.desc(), "feature").limit(max_features).collect()]
    changed = [r[0] for r in rows.select(F.explode(F.concat("gained", "lost"))).distinct().collect()]
    known = sorted({*chosen, *changed})
    place = {f: i for i, f in enumerate(known)}

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{c: [[place[f] for f in found if f in place] for found in batch[c]]
                                  for c in ("own", "gained", "lost")})

    vectors = rows.mapInPandas(indexed, "toxic int, own array<int>, gained array<int>, lost array<int>").collect()
    return _fit(vectors, known)


def score(text: Column, model: Model) -> Column:
    """The toxicity of ``text`` from 0 to 1; NULL scores like empty text."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return of_texts(text_of(text))


def _fit(rows: list[Row], known: list[str]) -> Model:
    """Weighted logistic regression by accelerated gradient steps; both classes weigh the same."""
    y = np.array([r["toxic"] for r in rows], float)
    n, m = len(y), len(known)
    at, feature = _entries([r["own"] for r in rows])
    changed = [_entries([r[c] for r in rows]) for c in ("gained", "lost")]
    swap_at, swap_feature = (np.concatenate(x) for x in zip(*changed, strict=True))
    sign = np.repeat([1.0, -1.0], [len(c[0]) for c in changed])
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (n - y.sum()))
    # A bound on the curvature: the mean squared length of the rows that are multiplied with the weights.
    curve = 0.25 * (1 + weight @ np.bincount(at, minlength=n)) + WEIGHT_PENALTY + SWAP_PENALTY * len(sign) / n
    old = ahead = np.zeros(m + 1)
    for step in range(STEPS):
        logit = ahead[m] + np.bincount(at, ahead[feature], n)
        error = weight * (1 / (1 + np.exp(-logit)) - y)
        moved = np.bincount(swap_at, sign * ahead[swap_feature], n)
        slope = np.bincount(feature, error[at], m) + WEIGHT_PENALTY * ahead[:m]
        slope += SWAP_PENALTY / n * np.bincount(swap_feature, sign * moved[swap_at], m)
        new = ahead - np.append(slope, error.sum()) / curve
        old, ahead = new, new + step / (step + 3) * (new - old)
    return Model(float(old[m]), {f: float(v) for f, v in zip(known, old, strict=False) if abs(v) > 1e-4})


def _entries(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of each entry."""
    return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
            np.fromiter((f for r in rows for f in r), np.int64))
