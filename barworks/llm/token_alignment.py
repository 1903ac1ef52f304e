"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers spell the same bytes.  Where a token of each ends at the same
byte, the text can be cut; between two cuts lies a group of tokens that stand for
the same bytes.  The last tokens of a group are linked, and how often two ids are
linked over the corpus tells which id of one vocabulary fits an id of the other.

Most groups are one token of each side with the same bytes.  These are known
from the vocabularies, so they are counted in an array with a place per id; only
the other groups' links are counted, and looked up, by shuffles.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barworks.llm import text_arrays
from barworks.llm.piece_encoding import surfaces
from barworks.session import staged

#: A link that makes up one part in so many of all links, or more, is looked up in
#: memory; there can't be more of them than this.
COMMON_LINKS = 1 << 16

#: The split rule of byte-level tokenizers; matches never give back characters.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs that the faster of two encoders for the same vocabulary takes too long for.
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
#: Bytes of text that are encoded at once.
TEXT_BYTES = 1 << 17


def _spelling_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers and the table from ids of the first to the ids of the second
    that spell the same bytes."""

    _of_process: dict[tuple[str, bytes], "Aligner"] = {}

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        definition = json.loads(byte_level)
        split = definition["pre_tokenizer"]
        if definition["normalizer"] or (split["type"], split["add_prefix_space"], split["use_regex"]) != (
                "ByteLevel", False, True):
            raise ValueError("the first tokenizer must be byte-level and keep texts as they are")
        self.definition = byte_level
        byte_of, added = _spelling_of_bytes(), {token["id"] for token in definition["added_tokens"]}
        ranks = {bytes(map(byte_of.get, token)): i for token, i in definition["model"]["vocab"].items()
                 if i not in added}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)

        spelled = [b""] * (max(ranks.values()) + 1)
        for data, i in ranks.items():
            spelled[i] = data
        self.surfaces = [pa.array(spelled, pa.binary()), surfaces(self.second)]
        self.lengths = [pc.binary_length(surface).to_numpy() for surface in self.surfaces]
        same = {data: i for i, data in enumerate(self.surfaces[1].to_pylist()) if data}
        self.identity = np.array([same.get(data, -1) for data in spelled])
        size = max(map(len, self.lengths))
        self.decimals = pa.array([str(i) for i in range(size)])
        self.stored = np.dtype("<u2" if size <= 1 << 16 else "<u4")

    @functools.cached_property
    def careful(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @classmethod
    def shared(cls, byte_level: str, pieces: bytes) -> "Aligner":
        if (byte_level, pieces) not in cls._of_process:
            cls._of_process = {(byte_level, pieces): cls(byte_level, pieces)}
        return cls._of_process[byte_level, pieces]

    def _first(self, text: str) -> list[int]:
        if LONG_RUN.search(text):
            return self.careful.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts in a row, and how many each text has, by both tokenizers.
        Texts that one of them does not spell out byte by byte have none."""
        spaced = [" " + text if text else "" for text in texts]
        found = [list(map(self._first, spaced)), self.second.encode([text or "" for text in texts], num_threads=1)]
        wanted = pa.array([text.encode() for text in spaced], pa.binary())
        good, sides = np.ones(len(texts), bool), []
        for lists, surface in zip(found, self.surfaces):
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(sizes.sum()))
            good &= pc.equal(pc.binary_join(_lists(surface.take(pa.array(ids)), sizes), b""), wanted).to_numpy(
                zero_copy_only=False)
            sides.append((ids, sizes))
        return [(ids[np.repeat(good, sizes)], sizes * good) for ids, sizes in sides]


class Groups(NamedTuple):
    """The groups of a batch of texts, in order."""
    ids: list[np.ndarray]
    """Ids by each tokenizer, of all texts in a row."""
    ends: list[np.ndarray]
    """Where each group ends in either of them."""
    per_text: np.ndarray


def find_groups(aligner: Aligner, sides: list[tuple[np.ndarray, np.ndarray]]) -> Groups:
    """Cuts the texts wherever tokens of both sides end at the same byte."""
    ids, offsets = [side[0] for side in sides], np.append(0, np.cumsum(sides[0][1]))
    stops = [np.cumsum(lengths[found]) for lengths, found in zip(aligner.lengths, ids)]
    ends = []
    for own, other in (stops, stops[::-1]):
        stop = np.zeros(int(own[-1]) + 1 if len(own) else 1, bool)
        stop[other] = True
        ends.append(np.flatnonzero(stop[own]) + 1)
    return Groups(ids, ends, np.diff(np.searchsorted(ends[0], offsets, "right")))


def find_links(aligner: Aligner, found: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last ids of each group, and whether it is one token of each side with the same bytes."""
    first, second = (ids[ends - 1] for ids, ends in zip(found.ids, found.ends))
    single = (np.diff(found.ends[0], prepend=0) == 1) & (np.diff(found.ends[1], prepend=0) == 1)
    return first, second, single & (aligner.identity[first] == second)


def _write_groups(aligner: Aligner, found: Groups) -> pa.Array:
    sides = []
    for ids, ends in zip(found.ids, found.ends):
        names = aligner.decimals.take(pa.array(ids))
        sides.append(pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), names), ","))
    return pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), found.per_text), ";")


def _packed(ids: np.ndarray, sizes: np.ndarray, kind: np.dtype) -> pa.Array:
    """The ids of each text as bytes; as arrays of numbers they take Spark several
    times the memory."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * kind.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.append(ids, 0).astype(kind))])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    ids = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].view(kind) if data else np.empty(0, kind)
    return ids.astype(np.int64), np.diff(offsets) // kind.itemsize


def _lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact sums of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], np.cumsum(sizes)])])


class TokenAlignment:
    """The texts of ``docs`` by two tokenizers: a byte-level one (``byte_level``, the
    path of a JSON definition) and a sentencepiece BPE model (``pieces``, a path).

    The first one gets each text with a space in front, as the second one adds one.
    Null and empty texts have no tokens, nor have texts that the second one does
    not spell out byte by byte (it reads U+2581 as a space).  doc_ids may repeat
    or be null: ``row`` tells the rows apart.  Other columns are not read.

    The ids are written once to the shared folder; all results read them there.
    """

    def __init__(self, docs: DataFrame, byte_level: str, pieces: str) -> None:
        with open(byte_level, encoding="utf-8") as file:
            definition = file.read()
        with open(pieces, "rb") as file:
            model = file.read()
        self._aligner = lambda: Aligner.shared(definition, model)
        self._row = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}"
        rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        self.tokens = staged(rows.mapInArrow(
            self._encode, f"{self._row}, first binary, second binary"), "tokens")

    def __getstate__(self) -> dict:
        return {"_aligner": self._aligner}

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = self._aligner()
        for batch in batches:
            for part in text_arrays.slices(batch, limit=TEXT_BYTES):
                sides = aligner.tokens(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), *[_packed(ids, sizes, aligner.stored) for ids, sizes in sides]],
                    names=["row", "doc_id", "first", "second"])

    def _grouped(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Groups]]:
        for batch in batches:
            for part in text_arrays.slices(batch, "first"):
                yield part, find_groups(self._aligner(), [
                    _unpacked(part.column(side), self._aligner().stored) for side in ("first", "second")])

    def groups(self) -> DataFrame:
        """Per text: row, doc_id, n_first and n_second (its tokens by each side),
        n_groups, and groups, written as ``a1,a2|b1;a3|b2,b3``."""
        return self.tokens.mapInArrow(self._write_groups, f"{self._row}, n_first long, n_second long, "
                                                          "n_groups long, groups string")

    def _write_groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in self._grouped(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"),
                 *[pa.array(_unpacked(batch.column(side), self._aligner().stored)[1], pa.int64())
                   for side in ("first", "second")],
                 pa.array(found.per_text, pa.int64()), _write_groups(self._aligner(), found)],
                names=["row", "doc_id", "n_first", "n_second", "n_groups", "groups"])

    def links(self) -> DataFrame:
        """How often the corpus links each pair of ids: first, second, same (both spell
        the same bytes), links, and best (no other id is linked to ``second`` more
        often).  At most one row per pair of vocabulary entries."""
        counts = self.tokens.select("first", "second").mapInArrow(
            self._count_links, "first int, second int, same boolean, links long")
        return counts.groupBy("first", "second", "same").agg(F.sum("links").alias("links")).withColumn(
            "best", F.col("links") == F.max("links").over(Window.partitionBy("second")))

    def _count_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(first: np.ndarray, second: np.ndarray, same: bool, links: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(np.full(len(first), same)),
                 pa.array(links, pa.int64())], names=["first", "second", "same", "links"])

        identity = self._aligner().identity
        singles = np.zeros(len(identity), np.int64)
        for _, found in self._grouped(batches):
            first, second, same = find_links(self._aligner(), found)
            singles += np.bincount(first[same], minlength=len(singles))
            key, links = np.unique(_key(first, second)[~same], return_counts=True)
            yield rows(key >> 32, key & 0xFFFFFFFF, False, links)
        seen = np.flatnonzero(singles)
        yield rows(seen, identity[seen], True, singles[seen])

    def agreement(self) -> DataFrame:
        """Per text: row, n_links, n_best (links whose first id is the one the corpus
        links to their second id most often, ties included) and links_sum (the
        corpus-wide counts of its links, added up).

        Links of equal bytes and common links are looked up in arrays bounded by the
        vocabulary and ``COMMON_LINKS``; only rare ones are joined.
        """
        links = staged(self.links(), "links")
        total = links.agg(F.sum("links")).first()[0] or 0
        common = F.col("same") | (F.col("links") * COMMON_LINKS >= total)
        known = links.where(common).select("first", "second", "links", "best").toPandas()
        key = _key(known["first"].to_numpy(np.int64), known["second"].to_numpy(np.int64))
        order = np.argsort(key)
        table = key[order], known["links"].to_numpy()[order], known["best"].to_numpy(bool)[order]

        looked_up = staged(self.tokens.select("row", "first", "second").mapInArrow(
            functools.partial(self._look_up, table=table),
            "row long, n_links long, n_best long, links_sum long, rare array<long>"), "agreement")
        rare = looked_up.select("row", F.explode("rare").alias("key")).join(
            links.where(~common).select(F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(
                F.col("second").cast("long")).alias("key"), "links", "best"), "key")
        return looked_up.drop("rare").unionByName(rare.select(
            "row", F.lit(0).cast("long").alias("n_links"), F.col("best").cast("long").alias("n_best"),
            F.col("links").alias("links_sum"))).groupBy("row").agg(
                *[F.sum(c).alias(c) for c in ("n_links", "n_best", "links_sum")])

    def _look_up(self, batches: Iterator[pa.RecordBatch],
                 table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, links, best = (np.append(column, 0) for column in table)
        for batch, found in self._grouped(batches):
            first, second, _ = find_links(self._aligner(), found)
            key = _key(first, second)
            at = np.searchsorted(keys[:-1], key)
            known = keys[at] == key
            sizes = found.per_text
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(_sums(best[at] * known, sizes)),
                 pa.array(_sums(links[at] * known, sizes)), _lists(key[~known], _sums(~known, sizes))],
                names=["row", "n_links", "n_best", "links_sum", "rare"])


def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 32) | second
