"""Removal of passages that repeat anywhere in the corpus, byte for byte.

The idea is a suffix array over the whole corpus in which equal strings meet as
neighbours.  A full one would hold every byte position with its text, so this
one is sparse:

1. Every string of ``length`` bytes is represented by its anchor, the position
   inside it whose next bytes have the smallest hash.  Equal strings have equal
   anchors, and neighbouring strings mostly share one, so a run of strings is
   one suffix entry: the anchor's hash and the hash of all text the run covers.
2. Splitters from a sample of documents cut the entries into ranges; each range
   is sorted on its own.  Among neighbours with equal text, all but the first
   are repeats, whole runs at a time.
3. Runs that share an anchor but not all of their text, and runs that may
   continue in another range, are compared string by string.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm import text_arrays
from barworks.session import staged

LENGTH = 100
ANCHOR = 32
SAMPLE_DOCUMENTS = 2_000
RANGE_BYTES = 32 << 20
OUTPUT_ROWS = 200_000


def _strings(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start positions of all whole strings, their text numbers, the text offsets
    and the running hash."""
    data, offsets = text_arrays.text_bytes(column)
    sums = text_arrays.prefix_hashes(data)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    doc = np.repeat(np.arange(len(column)), counts)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[doc]
    return start, doc, offsets, sums


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)])
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _runs(column: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: anchor hash, text hash, text number,
    first and last start (within the text)."""
    start, doc, offsets, sums = _strings(column, length)
    if not len(start):
        none = np.empty(0, np.int64)
        return dict(anchor=none.astype(np.uint64), context=none.astype(np.uint64), doc=none, low=none, high=none)
    places = np.arange(len(sums) - ANCHOR)
    hashes = text_arrays.span_hashes(sums, places, places + ANCHOR)
    bits = np.uint64(int(len(sums)).bit_length())
    ranked = (hashes >> bits << bits) | places.astype(np.uint64)
    anchor = (_window_minimum(ranked, length - ANCHOR + 1)[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)] - 1
    own = doc[first]
    return dict(anchor=hashes[anchor[first]], context=text_arrays.span_hashes(sums, start[first], start[last] + length),
                doc=own, low=start[first] - offsets[own], high=start[last] - offsets[own])


def _entries(batches: Iterator[pa.RecordBatch], length: int, splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch):
            runs = _runs(part.column("text"), length)
            # an anchor as frequent as whole ranges has several: deal it out by document
            left = np.searchsorted(splitters, runs["anchor"], "left")
            right = np.searchsorted(splitters, runs["anchor"], "right")
            deal = text_arrays.mix(runs["doc"].astype(np.uint64) + runs["context"])
            target = left + (deal % (right - left + 1).astype(np.uint64)).astype(np.int64)
            take = pa.array(runs["doc"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(target.astype(np.int32)), pa.array(runs["anchor"].view(np.int64)),
                 pa.array(runs["context"].view(np.int64)), part.column("place").take(take),
                 part.column("twin").take(take), pa.array(runs["low"].astype(np.int32)),
                 pa.array(runs["high"].astype(np.int32)), pa.array(right > left)],
                names=["range", "anchor", "context", "place", "twin", "low", "high", "dealt"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs, without ``anchor``, and runs to compare string by string, with it."""
    held = None
    opening = True

    def judge(table: pa.RecordBatch, opening: bool, closing: bool) -> pa.RecordBatch:
        anchor, context = table.column("anchor").to_numpy(), table.column("context").to_numpy()
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        new_context = np.r_[True, (context[1:] != context[:-1]) | new_anchor[1:]]
        group = np.cumsum(new_anchor) - 1
        unsure = np.bincount(group, new_context)[group] > 1
        unsure |= table.column("dealt").to_numpy(zero_copy_only=False)
        unsure |= (group == 0) & opening | (group == group[-1]) & closing
        keep = pa.array(~new_context | unsure)
        kept = [table.column(c).filter(keep) for c in ("place", "twin", "low", "high", "dealt")]
        anchors = pa.array(anchor, mask=~new_context).filter(keep)
        return pa.RecordBatch.from_arrays(
            [*kept, anchors], names=["place", "twin", "low", "high", "dealt", "anchor"])

    for batch in batches:
        table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor = table.column("anchor").to_numpy()
        cut = int(np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])[-1])
        if cut == 0 and table.num_rows >= OUTPUT_ROWS:
            # one anchor fills the buffer: judge it in parts, the later comparison joins them
            yield judge(table, True, True)
            held, opening = None, True
            continue
        if cut:
            yield judge(table.slice(0, cut), opening, False)
            opening = False
        held = table.slice(cut)
    if held is not None and held.num_rows:
        yield judge(held, True, True)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text that each of the documents' ``runs`` covers."""
    for batch in batches:
        for part in text_arrays.slices(_unpacked(batch)):
            data, offsets = text_arrays.text_bytes(part.column("text"))
            runs = part.column("runs")
            doc = np.repeat(np.arange(part.num_rows), pc.list_value_length(runs).to_numpy())
            low, high, dealt, anchor = runs.flatten().flatten()
            start = low.to_numpy() + offsets[doc]
            end = high.to_numpy() + offsets[doc] + length
            take = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [anchor, dealt, part.column("place").take(take), part.column("twin").take(take), low,
                 pa.array([data[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
                names=["anchor", "dealt", "place", "twin", "low", "piece"])


def _strings_of(pieces: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece number and start in the piece of every whole string."""
    sizes = pc.binary_length(pieces).to_numpy()
    sums = text_arrays.prefix_hashes(np.frombuffer(b"".join(pieces.to_pylist()), np.uint8))
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start + (np.cumsum(sizes) - sizes)[piece]
    return text_arrays.span_hashes(sums, at, at + length), piece, start


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings, from pieces sorted by anchor and position."""
    held, seen = None, np.empty(0, np.uint64)

    def judge(table: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        string, piece, start = _strings_of(table.column("piece"), length)
        known, first = np.unique(string, return_index=True)
        again = np.ones(len(string), bool)
        again[first] = np.isin(known, seen)
        at = np.flatnonzero(again)
        new = np.r_[True, (at[1:] != at[:-1] + 1) | (piece[at[1:]] != piece[at[:-1]])][:len(at)]
        low, high = at[new], at[np.r_[new[1:], True][:len(at)]]
        take = pa.array(piece[low])
        base = table.column("low").to_numpy()[piece[low]]
        return pa.RecordBatch.from_arrays(
            [table.column("place").take(take), table.column("twin").take(take),
             pa.array((base + start[low]).astype(np.int32)), pa.array((base + start[high]).astype(np.int32))],
            names=["place", "twin", "low", "high"]), known

    for batch in batches:
        for part in text_arrays.slices(batch, "piece"):
            table = part if held is None else pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
            anchor = table.column("anchor").to_numpy()
            cut = int(np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])[-1])
            if cut:
                yield judge(table.slice(0, cut))[0]
                seen = np.empty(0, np.uint64)
            held = table.slice(cut)
            if held.nbytes > text_arrays.SLICE_BYTES:
                found, known = judge(held)
                yield found
                # the anchor may go on: its strings stay known
                seen, held = np.union1d(seen, known), None
    if held is not None and held.num_rows:
        yield judge(held)[0]


def _single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch, "piece"):
            string, piece, start = _strings_of(part.column("piece"), length)
            take = pa.array(piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(string.view(np.int64)), part.column("place").take(take), part.column("twin").take(take),
                 pa.array((part.column("low").to_numpy()[piece] + start).astype(np.int32))],
                names=["string", "place", "twin", "low"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(3)
    for batch in batches:
        texts = [packer.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    unpacker = zstandard.ZstdDecompressor()
    texts = pa.array([unpacker.decompress(t) for t in batch.column("text").to_pylist()], pa.large_binary())
    return batch.set_column(batch.schema.get_field_index("text"), "text", texts.cast(pa.large_string()))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its runs of repeated strings cover."""
    for batch in batches:
        for part in text_arrays.slices(_unpacked(batch)):
            data, offsets = text_arrays.text_bytes(part.column("text"))
            kept, removed = [], []
            for i, runs in enumerate(part.column("runs")):
                own = data[offsets[i]:offsets[i + 1]]
                low, high = ((np.empty(0, np.int64),) * 2 if not runs.is_valid or not len(runs.values) else
                             (runs.values.field(k).to_numpy() for k in (0, 1)))
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, low, 1)
                np.add.at(change, high.astype(np.int64) + length, -1)
                covered = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.r_[False, covered, False]))
                kept.append(own[~covered].tobytes())
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_bytes", "kept", "removed"])


def _splitters(texts: DataFrame, length: int) -> np.ndarray:
    """Anchor hashes that cut the corpus into ranges of about RANGE_BYTES of text."""
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = -(-(size or 0) // RANGE_BYTES)
    if ranges < 2:
        return np.empty(0, np.uint64)
    share = min(1.0, SAMPLE_DOCUMENTS / rows)
    sample = texts.sample(share, seed=7).mapInArrow(
        functools.partial(_entries, length=length, splitters=np.empty(0, np.uint64)), _ENTRY)
    anchors = np.sort(sample.select("anchor").toArrow().column("anchor").to_numpy().view(np.uint64))
    if not len(anchors):
        return anchors
    return anchors[np.arange(1, ranges) * len(anchors) // ranges]


_ENTRY = "range int, anchor long, context long, place long, twin int, low int, high int, dealt boolean"
_DOCUMENT = ["place", "twin"]


def _by_document(runs: DataFrame, *columns: str) -> DataFrame:
    return runs.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct(*columns)).alias("runs"))


def _single_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors too frequent for one task, by their hashes."""
    strings = pieces.mapInArrow(functools.partial(_single_strings, length=length),
                                "string long, place long, twin int, low int")
    at = F.struct(*_DOCUMENT, "low")
    first = strings.groupBy("string").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(first, "string").where(at > F.col("first")).select(*_DOCUMENT, "low", F.col("low").alias("high"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cuts every byte covered by a ``length``-byte string that also starts earlier:
    in a smaller doc_id, or earlier in the same text.

    Texts count as UTF-8 bytes, and strings are judged on the whole input, not on
    what is left.  Returns (doc_id, n_bytes, kept, removed): the remaining bytes
    and the cut spans.  A null or short text loses nothing.  Rows without doc_id
    come after all others; those, and rows that repeat a doc_id, are ordered by a
    hash of their texts, and rows equal in both count as one document.  An
    empty table gives an empty result.
    """
    ids, different = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        (F.lit(0) if ids == different else F.hash("text")).alias("twin"), "text")
    splitters = _splitters(texts, length)
    entries = (texts.mapInArrow(functools.partial(_entries, length=length, splitters=splitters), _ENTRY)
               .repartitionById(len(splitters) + 1, F.col("range"))
               .sortWithinPartitions("anchor", "context", "place", "twin", "low"))
    runs = staged(entries.mapInArrow(
        _neighbours, "place long, twin int, low int, high int, dealt boolean, anchor long"), "runs")

    packed = texts.mapInArrow(_packed, "doc_id long, place long, twin int, text binary")
    unsure = _by_document(runs.where("anchor is not null"), "low", "high", "dealt", "anchor")
    pieces = staged(
        packed.drop("doc_id").dropDuplicates(_DOCUMENT).join(unsure, _DOCUMENT).mapInArrow(
            functools.partial(_pieces, length=length),
            "anchor long, dealt boolean, place long, twin int, low int, piece binary"), "pieces")
    compared = (pieces.where("not dealt").drop("dealt").repartition("anchor")
                .sortWithinPartitions("anchor", *_DOCUMENT, "low")
                .mapInArrow(functools.partial(_compared, length=length), "place long, twin int, low int, high int"))
    span = [*_DOCUMENT, "low", "high"]
    repeats = _by_document(
        runs.where("anchor is null").select(span).unionByName(compared)
        .unionByName(_single_repeats(pieces.where("dealt"), length)), "low", "high")
    return packed.join(repeats, _DOCUMENT, "left").mapInArrow(
        functools.partial(_cut, length=length),
        "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
