"""Packing tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barworks.llm import text_arrays

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 2_000_000
END_ID = 1
CACHED_WORDS = 1_000_000
OUTPUT_PIECES = 2_000

#: Cost of a piece of n tokens: n + n * n / QUADRATIC, as dense layers grow with
#: the tokens and attention with their square.
QUADRATIC = 1024.0


class WordEncoder:
    """Token ids of whole texts, one tokenizer call per new word.

    For vocabularies that never join tokens over white space: a text's ids are
    then those of its words.  Where the vocabulary also ignores case and splits
    a final stop or comma from a word, such forms share one call.  Known words
    are kept, over all tasks of a process, until there are ``CACHED_WORDS``.
    """

    _of_process: dict[str, "WordEncoder"] = {}

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        low, high, stop, ended = self._ids(["ab", "AB", ".", "ab."])
        self.shares_forms = low == high and ended == low + stop

    @classmethod
    def shared(cls, definition: str) -> "WordEncoder":
        if definition not in cls._of_process:
            cls._of_process = {definition: cls(definition)}
        return cls._of_process[definition]

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (f.ids for f in found)]

    def _learn(self, words: set[str]) -> None:
        known, forms = self.known, []
        if self.shares_forms:
            for word in words:
                end = word[-1:] if word.endswith((".", ",")) and word[-2:-1].isalpha() else ""
                core = word[:-1] if end else word
                core = core.lower() if core.isascii() else core
                if core is not word and core != word:
                    forms.append((word, core, end))
            words = words.difference([form[0] for form in forms]).union([form[1] for form in forms], ".,")
        new = list(words.difference(known))
        known.update(zip(new, self._ids(new)))
        for word, core, end in forms:
            known[word] = known[core] + known[end] if end else known[core]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        parts = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = set().union(*parts)
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        end = np.array([END_ID], "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, part)) + end, "<u4") for part in parts]


def balance(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Places pieces shorter than ``capacity`` into as few sequences as their sum needs.

    Longest first, each goes to the sequence of lowest cost that has room for
    all of it; what then fits nowhere whole is cut over the free ends, cheapest
    sequence first.  Returns (piece, start in the piece, length, sequence).
    """
    n = -(-int(lengths.sum()) // capacity)
    cost, free = np.zeros(n), np.full(n, capacity)
    placed, rest = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        best = int(np.where(free >= length, cost, np.inf).argmin())
        if free[best] < length:
            rest.append(piece)
            continue
        placed.append((int(piece), 0, length, best))
        cost[best] += length + length * length / QUADRATIC
        free[best] -= length
    open_ends = iter([s for s in np.argsort(cost, kind="stable") if free[s] > 0])
    at = next(open_ends, None)
    for piece in rest:
        start, length = 0, int(lengths[piece])
        while start < length:
            if free[at] == 0:
                at = next(open_ends)
            take = min(int(free[at]), length - start)
            placed.append((int(piece), start, take, int(at)))
            free[at] -= take
            start += take
    return placed


def _pack(batches: Iterator[pa.RecordBatch], definition: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder.shared(definition)
    context = TaskContext.get()
    first_free = (context.partitionId() if context else 0) << 40

    def window(ids: list, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        nonlocal first_free
        sizes = np.array([len(t) for t in tokens])
        rows = []
        for doc, size in enumerate(sizes):
            for start in range(0, size - size % capacity, capacity):
                rows.append((first_free, doc, start, capacity))
                first_free += 1
        tails = np.flatnonzero(sizes % capacity)
        lengths = sizes[tails] % capacity
        placed = balance(lengths, capacity)
        for tail, start, length, sequence in placed:
            doc = int(tails[tail])
            rows.append((first_free + sequence, doc, int(sizes[doc] - lengths[tail]) + start, length))
        first_free += -(-int(lengths.sum()) // capacity)
        rows.sort()
        offset, last = 0, None
        for begin in range(0, len(rows), OUTPUT_PIECES):
            part = rows[begin:begin + OUTPUT_PIECES]
            offsets = []
            for sequence, _, _, length in part:
                offset = offset if sequence == last else 0
                offsets.append(offset)
                offset, last = offset + length, sequence
            sequence, doc, start, length = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[d] for d in doc], pa.int64()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array([int(sizes[d]) for d in doc], pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offsets, pa.int64()),
                 pa.array([tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    ids, tokens, held = [], [], 0
    for batch in batches:
        for part in text_arrays.slices(batch):
            ids += part.column("doc_id").to_pylist()
            new = encoder.encode(part.column("text").to_pylist())
            tokens += new
            held += sum(map(len, new))
            if held >= WINDOW_TOKENS:
                yield from window(ids, tokens)
                ids, tokens, held = [], [], 0
    if ids:
        yield from window(ids, tokens)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenises whole texts and packs them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition (JSON); the driver
    reads it and sends it along.  Each document is its text's ids and an end id.
    Returns a row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, sequence_id, offset (in the sequence) and ids
    (little-endian unsigned 32-bit).

    Each task packs its documents in windows of about ``WINDOW_TOKENS``, so
    texts are never shuffled, memory is bounded, and at most one sequence per
    window is not full.  Null and empty texts are an end id alone; a row without
    doc_id or with a repeated one is packed like any other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        functools.partial(_pack, definition=definition, capacity=capacity),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
