"""Language identification by mixture inference.

A text is read in short segments.  Each segment has a likelihood under every
language's byte n-gram model; expectation-maximisation finds the proportions
of languages that explain the segments best, for a growing set of languages,
and a larger set is chosen only if its likelihood gains more than a penalty.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm import text_arrays

NGRAM = 4
BUCKETS = 1 << 16
SEGMENT = 48
PENALTY = 6.0
ROUNDS = 10
UNKNOWN = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, text number and place of each n-gram of small letters and spaces."""
    data, offsets = text_arrays.text_bytes(column)
    if len(data) < NGRAM:
        none = np.empty(0, np.int64)
        return none, none, none
    small = text_arrays.lower_ascii(data)
    small = np.where((small >= 97) & (small <= 122) | (small >= 128), small, np.uint8(32)).astype(np.uint64)
    code = np.zeros(len(small) - NGRAM + 1, np.uint64)
    for k in range(NGRAM):
        code = (code << np.uint64(8)) | small[k:k + len(code)]
    lengths = np.diff(offsets)
    doc = np.repeat(np.arange(len(column)), lengths)[:len(code)]
    place = np.arange(len(code)) - offsets[doc]
    own = place + NGRAM <= lengths[doc]
    bucket = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    return bucket[own].astype(np.int64), doc[own], place[own]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_arrays.slices(batch):
            bucket, doc, _ = _ngrams(part.column("text"))
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts += np.bincount(bucket[(langs == lang)[doc]], minlength=BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
            names=["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their log-probabilities (BUCKETS, languages), counted
    over every row of ``labelled`` (text, lang) with a language.  The model's
    size depends on the number of languages only."""
    counts = (labelled.where("lang is not null and text is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.5)
    at = np.searchsorted(names, counts.column("lang").to_pylist()) if names else []
    if names:
        np.add.at(table, (counts.column("bucket").to_numpy(), at), counts.column("n").to_numpy())
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(likelihood: np.ndarray, starts: np.ndarray, doc: np.ndarray,
             allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text over its ``allowed`` languages, and the log-likelihood
    they reach; ``likelihood`` is relative to each segment's best language."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    size = np.bincount(doc)[:, None]
    for _ in range(ROUNDS):
        part = likelihood * share[doc]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, starts) / size
    reached = np.log((likelihood * share[doc]).sum(axis=1))
    return share, np.add.reduceat(reached, starts)


def proportions(column: pa.Array, model: np.ndarray) -> np.ndarray:
    """(texts, languages) proportions; all 0 for a text shorter than one n-gram."""
    result = np.zeros((len(column), model.shape[1]))
    bucket, doc, place = _ngrams(column)
    if not len(bucket):
        return result
    heads = np.flatnonzero((place % SEGMENT == 0))
    segment = np.add.reduceat(model[bucket], heads).astype(np.float64)
    texts, starts, doc = np.unique(doc[heads], return_index=True, return_inverse=True)
    likelihood = np.exp(np.maximum(segment - segment.max(axis=1, keepdims=True), -200))
    order = np.argsort(-_mixture(likelihood, starts, doc, np.ones((len(texts), model.shape[1])))[0], axis=1)
    best, best_value = None, None
    for size in range(1, model.shape[1] + 1):
        allowed = np.zeros((len(texts), model.shape[1]))
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        share, reached = _mixture(likelihood, starts, doc, allowed)
        value = reached - PENALTY * (size - 1) * np.log1p(np.bincount(doc))
        if best is None:
            best, best_value = share, value
        better = value > best_value
        if size > 1 and not better.any():
            break
        best, best_value = np.where(better[:, None], share, best), np.where(better, value, best_value)
    result[texts] = best
    return result


def _has_letter(text: str | None) -> bool:
    """Some word characters are no letters, such as raised or Roman numerals."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text or ""))


def _identify(batches: Iterator[pa.RecordBatch], names: list[str], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch):
            share = proportions(part.column("text"), model)
            letters = np.array(list(map(_has_letter, part.column("text").to_pylist())), bool)
            top = share.argmax(axis=1)
            known = letters & (share.sum(axis=1) > 0)
            guess = np.where(known, top, 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([names[g] if has else UNKNOWN for g, has in zip(guess, letters)]),
                 pa.array(np.where(known, share[np.arange(len(top)), top], 0.0).clip(0, 1)),
                 pa.array([{n: float(p) for n, p in zip(names, row) if p > 0} for row in share],
                          pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "mixture"])


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predicts each whole text's language from the texts of ``labelled``.

    Returns (doc_id, lang_pred, score, mixture): the language with the largest
    proportion, that proportion, and all proportions.  A null text or one
    without a letter is ``und`` with score 0; a text with letters but shorter
    than one n-gram gets the first learned language with score 0.  Without
    labelled rows every text is ``und``.  Rows are judged one by one.
    """
    names, model = learn_languages(labelled)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, lang_pred string, score double, mixture map<string, double>"
    if not names:
        return texts.selectExpr("doc_id", f"'{UNKNOWN}' as lang_pred", "0d as score",
                                "cast(map() as map<string, double>) as mixture")
    return texts.mapInArrow(functools.partial(_identify, names=names, model=model), schema)
