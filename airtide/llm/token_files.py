"""Token ids of documents in files that give any token without decoding its neighbours.

An id is cut into chunks of eight bits.  The first chunks of all ids form level
0, the second chunks of those ids that have one form level 1, and so on.  A bit
per chunk says whether the id goes on, and a directory counts these bits up to
every 512th, which gives the place of the next chunk.

A file is its levels (chunks, bits, directory), the ids and starts of its
documents, and a description of these sections with its length at the end.
All numbers are little-endian.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airtide.llm.common import text_of

MAGIC = b"CHUNKED1"
BLOCK_BITS = 512
ROLL_TOKENS = 1 << 24
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 20_000
KNOWN_CHARACTERS = 1 << 26
BOUNDARY = re.compile(r"(?= \S)")
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([.,;:!?]*)")
MANIFEST = "part int, number int, file string, documents long, tokens long"


class Encoder:
    """A tokenizer file of the ``tokenizers`` library that encodes each distinct word once.

    Texts are cut into words only for byte-level tokenizers, whose tokens never
    reach over a blank that a word follows.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        before = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(before, ByteLevel) and before.use_regex and not before.add_prefix_space
                        and self.tokenizer.normalizer is None and len(self._ids("\r")) == 1)
        if self.by_word:
            # How the vocabulary writes letters and a blank.
            self.written = {ord(c): "".join(p for p, _ in before.pre_tokenize_str(c)) for c in LETTERS + " "}
            # A word as it is after a blank; with a blank before it, as it is at the start of a text.
            self.known: dict[str, bytes] = {}
            self.marks: dict[str, bytes] = {}
            self.characters = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [self._ids(t) for t in texts]
        if self.characters > KNOWN_CHARACTERS:
            self.known, self.marks, self.characters = {}, {}, 0
        pieces = [t.split(" ") for t in texts]
        unseen = self._unseen(pieces)
        if any(not w or w[0].isspace() and w[0] != " " for w in unseen):
            # White space may join the blank before it.
            pieces = [[p[at > 0:] for at, p in enumerate(BOUNDARY.split(t))] for t in texts]
            unseen = self._unseen(pieces)
        self._learn(unseen)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.uint32) for p in pieces]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _unseen(self, pieces: list[list[str]]) -> set[str]:
        for p in pieces:
            p[0] = " " + p[0]
        return set(chain.from_iterable(pieces)).difference(self.known)

    def _learn(self, words: set[str]) -> None:
        others, model = [], self.tokenizer.model
        self.characters += sum(map(len, words)) + 50 * len(words)
        for word in words:
            if found := PLAIN_WORD.fullmatch(word):
                letters, marks = found.groups()
                if letters not in self.known:
                    tokens = model.tokenize((" " + letters).translate(self.written))
                    self.known[letters] = array("I", [t.id for t in tokens]).tobytes()
                if marks:
                    if marks not in self.marks:
                        self.marks[marks] = self._ids(marks).tobytes()
                    self.known[word] = self.known[letters] + self.marks[marks]
            elif word[:1] == " " or "\r" in word or word[-1].isspace():
                self.known[word] = self._ids(word[1:] if word[0] == " " else " " + word).tobytes()
            else:
                others.append(word)
        for at in range(0, len(others), WORDS_AT_ONCE):
            # Many words at once, parted by a token that joins none of them.
            part = others[at:at + WORDS_AT_ONCE]
            ids = self._ids("".join(f" {w}\r" for w in part))
            ends = (4 * np.flatnonzero(ids == self._ids("\r")[0])).tolist()
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(part, [0, *(e + 4 for e in ends[:-1])], ends, strict=True))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """Later tasks of a worker go on with the words that earlier ones encoded."""
    return Encoder(path)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, roll_tokens: int = ROLL_TOKENS) -> str:
    """Encode every row of ``docs(doc_id, text)`` into files in a new ``folder``, and return it.

    Documents follow each other by ``doc_id`` (NULL first, repeated ids by text),
    each closed by ``end_id``; NULL is an empty text.  ``tokenizer`` is a file that every task
    can read.  A file is closed at ``roll_tokens``.  The manifest lists the
    files that belong to the folder, which leaves out those of lost tasks.
    """
    # As text, ids keep all digits where some are missing.
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), text_of("text").alias("text"))
    order = [F.col("id").cast("long"), F.xxhash64("text"), F.col("text")]
    placed = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    placed.mapInPandas(lambda batches: _write_files(batches, folder, tokenizer, end_id, roll_tokens),
                       MANIFEST).write.parquet(f"{folder}/manifest")
    return folder


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the tokens of all documents before it, ``ids`` has four
    little-endian bytes per token.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file, so the running sum is small.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return files.repartition(max(1, manifest.count())).mapInPandas(
        lambda batches: _read_files(batches, folder), "doc_id long, start long, n_tokens long, ids binary")


def encoded(documents: Sequence[int | None], lengths: Sequence[int], ids: np.ndarray) -> bytes:
    """The file of ``ids``, which belong to ``documents`` by ``lengths``."""
    sections, levels, rest = [], 0, ids
    while True:
        more = rest > 0xFF
        sections.append((rest & 0xFF).astype(np.uint8))
        levels += 1
        if not more.any():
            break
        bits = np.packbits(np.append(more, np.zeros(-len(more) % BLOCK_BITS, bool)), bitorder="little")
        ones = np.bitwise_count(bits).reshape(-1, BLOCK_BITS // 8).sum(axis=1)
        sections += [bits, np.concatenate([[0], np.cumsum(ones)]).astype("<u8")]
        rest = rest[more] >> 8
    named = np.array([d is not None for d in documents], np.uint8)
    numbers = np.array([d or 0 for d in documents], "<i8")
    sections += [named, numbers, np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")]
    ends = np.cumsum([s.nbytes for s in sections]).tolist()
    description = json.dumps({"levels": levels, "documents": len(documents), "tokens": len(ids), "ends": ends}).encode()
    return b"".join([*(s.tobytes() for s in sections), description, len(description).to_bytes(4, "little"), MAGIC])


class TokenFile:
    """Random access to a file of ``encoded``; ``source`` has ``size()`` and ``read_at(bytes, offset)``."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail = source.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError("not a file of token ids")
        length = int.from_bytes(tail[:4], "little")
        about = json.loads(source.read_at(length, size - 12 - length))
        self.levels, self.n_documents, self.n_tokens = about["levels"], about["documents"], about["tokens"]
        self.begins = [0, *about["ends"]]

    def _section(self, index: int, kind: str, start: int, end: int) -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.source.read_at((end - start) * width, self.begins[index] + start * width), kind)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The documents' ids, and where each starts (and the last ends)."""
        first = 3 * self.levels - 2
        named = self._section(first, "u1", 0, self.n_documents)
        numbers = self._section(first + 1, "<i8", 0, self.n_documents)
        starts = self._section(first + 2, "<i8", 0, self.n_documents + 1)
        return [int(i) if known else None for i, known in zip(numbers, named, strict=True)], starts

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids ``start`` to ``end``, exclusive; reads only their own chunks."""
        chunks = self._section(3 * level, "u1", start, end).astype(np.uint32)
        if level + 1 == self.levels or start == end:
            return chunks
        block = start // BLOCK_BITS
        bits = np.unpackbits(self._section(3 * level + 1, "u1", block * BLOCK_BITS // 8, (end + 7) // 8), bitorder="little")
        at = start - block * BLOCK_BITS
        following = int(self._section(3 * level + 2, "<u8", block, block + 1)[0]) + int(bits[:at].sum())
        more = bits[at:at + end - start].astype(bool)
        chunks[more] |= self.tokens(following, following + int(more.sum()), level + 1) << 8
        return chunks


def _write_files(batches: Iterator[pd.DataFrame], folder: str, tokenizer: str, end_id: int,
                 roll_tokens: int) -> Iterator[pd.DataFrame]:
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
    documents: list[int | None] = []
    held: list[np.ndarray] = []
    tokens, done = 0, []

    def close() -> None:
        name = f"tokens-{part:06d}-{len(done):04d}-{uuid.uuid4().hex}"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            out.write(encoded(documents, [len(h) for h in held], np.concatenate(held)))
        done.append((part, len(done), name, len(documents), tokens))

    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            few = batch[at:at + TEXTS_AT_ONCE]
            for doc, ids in zip(few["id"], encoder.encode(few["text"].tolist()), strict=True):
                documents.append(None if doc is None else int(doc))
                held.append(np.append(ids, np.uint32(end_id)))
                tokens += len(held[-1])
                if tokens >= roll_tokens:
                    close()
                    documents, held, tokens = [], [], 0
    if documents:
        close()
    yield pd.DataFrame(done, columns=[c.split()[0] for c in MANIFEST.split(", ")])


def _read_files(batches: Iterator[pd.DataFrame], folder: str, at_once: int = 1 << 22) -> Iterator[pd.DataFrame]:
    store, path = FileSystem.from_uri(folder)
    for batch in batches:
        for name, before in zip(batch["file"], batch["before"], strict=True):
            with store.open_input_file(f"{path}/{name}") as source:
                file = TokenFile(source)
                documents, starts = file.documents()
                first = 0
                while first < len(documents):
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + at_once, "right")) - 1)
                    ids = file.tokens(int(starts[first]), int(starts[last])).astype("<u4")
                    places = starts[first:last + 1] - starts[first]
                    yield pd.DataFrame({
                        "doc_id": pd.array(documents[first:last], "Int64"), "start": before + starts[first:last],
                        "n_tokens": np.diff(places), "ids": [ids[a:b].tobytes() for a, b in zip(places, places[1:])]})
                    first = last
