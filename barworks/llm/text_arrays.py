"""Texts of an Arrow batch as flat numpy arrays: bytes, words, rolling hashes.

A column of texts is one byte array plus offsets, so words and shingles of a
thousand documents are found with a few array operations instead of a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so each part holds about ``limit`` bytes of text, or values of
    a list; a longer text or list is a part of its own, never cut."""
    values = batch.column(column)
    size = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    lengths = pc.fill_null(size(values), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (with the
    end as last entry).  A null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        factor[0] = 1
        _powers[kind] = np.multiply.accumulate(factor)
    return _powers[kind][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``span_hashes`` reads any span from it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for arrays of spans, the same wherever the span lies."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start])


def not_space(data: np.ndarray) -> np.ndarray:
    """False at space, tab, line feed, vertical tab, form feed, carriage return."""
    return (data != 32) & ((data < 9) | (data > 13))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word: runs of bytes that are ``inside``
    (by default, not white space), never across two texts."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    inside = not_space(data) if inside is None else inside
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word shingles of each text in order, as (text number, 64-bit hash).

    ASCII capitals count as small letters.  A text with fewer than ``size``
    words has its whole word sequence as its only shingle; a text without
    words has none.
    """
    data, offsets = text_bytes(column)
    start, end, doc = word_spans(data, offsets)
    if not len(start):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    words = span_hashes(prefix_hashes(lower_ascii(data)), start, end)
    counts = np.bincount(doc, minlength=len(column))
    begin = np.cumsum(counts) - counts
    length = np.minimum(counts, size)[doc]
    place = np.arange(len(doc)) - begin[doc]
    heads = np.flatnonzero(place + length <= counts[doc])
    value = np.zeros(len(heads), np.uint64)
    for k in range(size):
        here = k < length[heads]
        at = np.minimum(heads + k, len(words) - 1)
        value = np.where(here, mix(value * _BASE + words[at] + np.uint64(k)), value)
    return doc[heads], value


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``shingle_hashes`` of each text, sorted by text and hash."""
    doc, value = shingle_hashes(column, size)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]
