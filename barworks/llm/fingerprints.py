"""MinHash fingerprints of texts, and how alike neighbouring documents are."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.llm import text_arrays
from barworks.llm.near_duplicates import near_duplicates
from barworks.session import staged

PERMUTATIONS = 64
WORDS = 5
_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _coefficients(n: int) -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(20).integers(0, 1 << 63, (2, n), np.int64).astype(np.uint64)
    return draws[0] * np.uint64(2) + np.uint64(1), draws[1]


def minima(doc: np.ndarray, element: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """Smallest value of each set under ``slots`` universal hash functions
    (multiply, add, keep the high half).  An empty set has the largest value."""
    result = np.full((n_docs, slots), 0xFFFFFFFF, np.uint32)
    if not len(doc):
        return result
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    for slot, (factor, shift) in enumerate(zip(*_coefficients(slots))):
        value = ((element * factor + shift) >> np.uint64(32)).astype(np.uint32)
        result[doc[starts], slot] = np.minimum.reduceat(value, starts)
    return result


def minhash_signatures(doc: np.ndarray, element: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    return minima(doc, element, n_docs, slots).astype(np.float64)


def fingerprint_groups(docs: DataFrame, words: int = WORDS, percent: int = 80) -> DataFrame:
    """Documents grouped by joined signature bands and verified Jaccard similarity;
    columns and odd rows as in ``near_duplicates``."""
    return near_duplicates(docs, words, percent, minhash_signatures)


def _prints(texts: list[str], words: int) -> np.ndarray:
    """The lower half of each minimum: the upper half tends to 0 as a text grows."""
    column = pa.array(texts, pa.large_string())
    doc, shingle = text_arrays.shingle_hashes(column, words)
    return (minima(doc, shingle, len(texts), PERMUTATIONS) & np.uint32(0xFFFF)).astype(">u2")


def edit(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


def _compare(ids: list, texts: list[str], last_follower: str, words: int) -> pa.RecordBatch:
    following = texts[1:] + [last_follower]
    edited = [edit(text, after) for text, after in zip(texts, following)]
    own = _prints(texts + [last_follower], words)
    changed = _prints(edited, words)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
         pa.array([row.tobytes().hex() for row in own[:-1]]), pa.array([row.tobytes().hex() for row in changed]),
         pa.array((own[:-1] == changed).mean(axis=1)), pa.array((own[:-1] == own[1:]).mean(axis=1))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
               "near_next"])


def _with_edges(batch: pa.RecordBatch, part: int, head: str | None, tail: str | None) -> pa.RecordBatch:
    edge = lambda text: pa.array([text] + [None] * (batch.num_rows - 1), pa.string())
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()), edge(head), edge(tail)],
        names=[*batch.schema.names, "part", "head", "tail"])


def _in_order(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Compares each document of a sorted partition with the next.  The last one's
    follower lies in another partition: its row carries its text as ``tail``,
    as the first row carries the partition's first text as ``head``."""
    part = TaskContext.get().partitionId()
    held_id, held, head = None, None, None
    for batch in batches:
        for piece in text_arrays.slices(batch):
            ids, texts = piece.column("doc_id").to_pylist(), [t or "" for t in piece.column("text").to_pylist()]
            if held is None:
                head = texts[0]
            else:
                ids, texts = [held_id, *ids], [held, *texts]
            held_id, held = ids[-1], texts[-1]
            if len(ids) > 1:
                yield _with_edges(_compare(ids[:-1], texts[:-1], held, words), part, None, None)
    if held is not None:
        yield _with_edges(_compare([held_id], [held], "", words), part, head, held)


def _edges(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            doc_id, text, after = (batch.column(c)[i].as_py() for c in ("doc_id", "tail", "follower"))
            yield _compare([doc_id], [text], after, words)


def fingerprint_neighbours(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Fingerprints every text, its edited text (last quarter replaced by the next
    document's start) and compares both, and the text with the next document's.

    Documents follow each other by doc_id, then by text hash; rows without
    doc_id come last; after the last comes the first.  Returns doc_id, n_chars
    (code points), edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (share of equal minima, 0 to 1).  A null text counts as
    empty; texts without words have equal fingerprints.  A single document
    follows itself; an empty table gives an empty result.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.col("text_key").asc_nulls_last()]
    ranged = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
              .repartitionByRange(*order).sortWithinPartitions(*order).drop("text_key"))
    found = staged(ranged.mapInArrow(functools.partial(_in_order, words=words),
                                     f"{_RESULT}, part int, head string, tail string"), "fingerprints")
    # one row per partition
    ends = found.where("tail is not null").select("doc_id", "part", "head", "tail")
    sequence = Window.orderBy("part")
    everything = sequence.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.withColumn("follower", F.coalesce(F.lead("head").over(sequence), F.first("head").over(everything)))
    return found.where("tail is null").drop("part", "head", "tail").unionByName(
        ends.select("doc_id", "tail", "follower").mapInArrow(functools.partial(_edges, words=words), _RESULT))
