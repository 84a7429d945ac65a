"""Phrase counts as weighted acyclic automata: small to send, quick to add up and to look phrases up in.

Reading a phrase word by word from the root, the weight of its last arc is its
count (0 if it was not counted).  Phrases that begin alike share their first
arcs, and states that continue alike, with equal counts and equally deep, are one state.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

NONE = -1


class CountAutomaton:
    """``words`` are the labels, sorted; the arcs of state ``s`` are ``first[s]`` to ``first[s + 1]``, exclusive.

    The last state is the root, state 0 has no arcs.
    """

    def __init__(self, words: Sequence[bytes], first: np.ndarray, label: np.ndarray, target: np.ndarray, weight: np.ndarray):
        self.words, self.first, self.label, self.target, self.weight = list(words), first, label, target, weight

    @classmethod
    def build(cls, words: Sequence[bytes], phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From sorted distinct ``phrases``: rows of places in ``words``, shorter ones filled with ``NONE``.

        The deepest arcs come first.  As the phrases are sorted, a state is
        finished where its prefix ends, and then joins an equal one if there is any.
        """
        arcs: list[np.ndarray] = []
        ends, made = [0], 1
        # Every prefix once, with the count of the phrase that ends there and the state that follows.
        rows, weight, target = phrases, counts, np.zeros(len(phrases), np.int64)
        for depth in range(phrases.shape[1] - 1, -1, -1):
            deep = rows[:, depth] != NONE
            of_level = np.column_stack([rows[deep, depth], target[deep], weight[deep]]).astype(np.int64)
            prefixes = rows[deep, :depth]
            starts = np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))[:len(prefixes)])
            lengths = np.diff(np.append(starts, len(prefixes)))
            states = np.empty(len(starts), np.int64)
            # Most states have one arc: equal ones are found at once.
            alone = np.flatnonzero(lengths == 1)
            order, begins = _grouped(of_level[starts[alone]])
            states[alone[order]] = made + np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
            singles = of_level[starts[alone[order[begins]]]]
            sizes = [1] * len(singles)
            arcs.append(singles)
            made += len(singles)
            known: dict[bytes, int] = {}
            for i in np.flatnonzero(lengths > 1).tolist():
                state = of_level[starts[i]:starts[i] + lengths[i]]
                key = state.tobytes()
                if key not in known:
                    known[key] = made
                    made += 1
                    arcs.append(state)
                    sizes.append(len(state))
                states[i] = known[key]
            ends += sizes
            if depth == 0:
                break
            # The prefixes that have longer phrases join those that end here.
            longer = np.full((len(starts), rows.shape[1]), NONE, rows.dtype)
            longer[:, :depth] = prefixes[starts]
            rows = np.concatenate([rows[~deep], longer])
            weight = np.concatenate([weight[~deep], np.zeros(len(starts), np.int64)])
            target = np.concatenate([target[~deep], states])
            order, begins = _grouped(rows)
            rows = rows[order][begins]
            weight, target = np.add.reduceat(weight[order], begins), np.maximum.reduceat(target[order], begins)
        table = np.concatenate(arcs) if arcs else np.zeros((0, 3), np.int64)
        first = np.cumsum([0, *ends])
        return cls(words, first, *table.T)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a count, as rows that ``build`` takes once they are sorted."""
        root = len(self.first) - 2
        state, path, found = np.array([root]), np.zeros((1, 0), np.int64), []
        while len(state):
            n = self.first[state + 1] - self.first[state]
            arc = np.repeat(self.first[state] - np.cumsum(n) + n, n) + np.arange(n.sum())
            path = np.column_stack([np.repeat(path, n, axis=0), self.label[arc]])
            state = self.target[arc]
            found.append((path, self.weight[arc]))
        width = max(1, len(found) - 1)
        rows = np.concatenate([np.full((0, width), NONE), *[np.pad(p, ((0, 0), (0, width - p.shape[1])), constant_values=NONE)
                                                            for p, _ in found if len(p)]])
        counts = np.concatenate([np.zeros(0, np.int64), *[w for p, w in found if len(p)]])
        return rows[counts > 0], counts[counts > 0]

    def counts(self, phrases: np.ndarray) -> np.ndarray:
        """The counts of many phrases at once, reading all of them in step."""
        size = len(self.words) + 1
        arcs = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)) * size + self.label
        state = np.full(len(phrases), len(self.first) - 2)
        found = np.zeros(len(phrases), np.int64)
        for word in phrases.T:
            reading = word != NONE
            wanted = state * size + word
            at = np.minimum(np.searchsorted(arcs, wanted), max(len(arcs) - 1, 0))
            hit = arcs[at] == wanted if len(arcs) else np.zeros(len(phrases), bool)
            found = np.where(reading, np.where(hit, self.weight[at] if len(arcs) else 0, 0), found)
            state = np.where(reading, np.where(hit, self.target[at] if len(arcs) else 0, 0), state)
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        small = [a.astype(np.min_scalar_type(int(a.max(initial=0))))
                 for a in (np.diff(self.first), self.label, self.target, self.weight)]
        np.savez(out, np.frombuffer(b" ".join(self.words), np.uint8), *small)
        return zstandard.compress(out.getvalue())

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        with np.load(io.BytesIO(zstandard.decompress(data))) as parts:
            words, arcs, *rest = (parts[f"arr_{i}"] for i in range(5))
        return cls(words.tobytes().split(), np.append(0, np.cumsum(arcs, dtype=np.int64)), *[a.astype(np.int64) for a in rest])


def union(automata: Sequence[CountAutomaton]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words, phrases and counts of all ``automata``, the counts of equal phrases added up."""
    words = sorted(set().union(*[a.words for a in automata]))
    place = {w: i for i, w in enumerate(words)}
    rows, counts = [], []
    for automaton in automata:
        local, weight = automaton.phrases()
        rows.append(np.append([place[w] for w in automaton.words], NONE).astype(np.int64)[local])
        counts.append(weight)
    width = max(r.shape[1] for r in rows)
    every = np.concatenate([np.pad(r, ((0, 0), (0, width - r.shape[1])), constant_values=NONE) for r in rows])
    order, begins = _grouped(every)
    if not len(order):
        return words, every, np.zeros(0, np.int64)
    return words, every[order][begins], np.add.reduceat(np.concatenate(counts)[order], begins)


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorting order of ``rows``, and where equal ones begin in it."""
    size = int(rows.max(initial=0)) + 2
    key = np.zeros(len(rows), np.int64)
    for column in rows.T:
        if key.max(initial=0) >= 2**62 // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column + 1
    order = np.argsort(key, kind="stable")
    return order, np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[:len(rows)])
