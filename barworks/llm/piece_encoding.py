"""Encoding texts into the pieces of a sentencepiece BPE model, and decoding them."""

from __future__ import annotations

import codecs
import functools
import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barworks.llm import text_arrays
from barworks.llm.unit_encoder import UnitEncoder

SPACE = "▁"
LONG_RUN = 1_000
_NO_PAIR = np.iinfo(np.int64).max

codecs.register_error("mark_each_byte", lambda error: ("�" * (error.end - error.start), error.end))


def surfaces(processor: SentencePieceProcessor) -> pa.Array:
    """The bytes that each piece id stands for; none for control pieces."""
    found = []
    for i in range(processor.vocab_size()):
        piece = processor.id_to_piece(i)
        found.append(b"" if processor.is_control(i) else processor.decode([i]).encode() if processor.is_unknown(i)
                     else bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode())
    return pa.array(found, pa.binary())


class PieceModel:
    """Merge and spelling tables of a BPE model that changes no characters.

    Symbols are piece ids; a character without a piece of its own is the
    negative of its code point less one, and becomes byte pieces at the end.
    """

    _of_process: dict[bytes, "PieceModel"] = {}

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        probe = " A  ﬁ\t"
        if "".join(processor.encode(probe, out_type=str)[:-1]) != (" " + probe[:-1]).replace(" ", SPACE):
            raise ValueError("only models that keep characters as they are and mark the start with a space")
        ids = list(range(processor.vocab_size()))
        spelled = processor.id_to_piece(ids)
        special = [processor.is_control(i) or processor.is_unknown(i) for i in ids]
        byte = [processor.is_byte(i) for i in ids]
        normal = {spelled[i]: i for i in ids if not special[i] and not byte[i] and not processor.is_unused(i)}
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        scores = processor.get_score(ids)
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))}
        pairs = {(normal[piece[:cut]] << 32) + normal[piece[cut:]]: (rank_of[scores[i]], i)
                 for piece, i in normal.items() for cut in range(1, len(piece))
                 if piece[:cut] in normal and piece[cut:] in normal}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64).T
        self.symbol_of = {ord(piece): i for piece, i in normal.items() if len(piece) == 1}
        self.neighbours = np.unique([(ord(a) << 32) + ord(b) for p in normal for a, b in zip(p, p[1:])])

        self.surface = surfaces(processor)
        self.control = np.array([processor.is_control(i) for i in ids])
        self.opens_with_space = np.array([piece[:1] == SPACE for piece in spelled])
        self.encoder = UnitEncoder(self._units(normal), self.encode_units)

    @staticmethod
    def _units(pieces: Iterable[str]) -> re.Pattern:
        """Finds the parts of a text that no piece reaches across: in most models, a
        word or a run of other characters with the spaces before it."""
        letter = re.compile(r"[^\W\d_]")
        cores = [piece.lstrip(SPACE) for piece in pieces]
        if any(SPACE in core for core in cores):
            return re.compile("(?s:.+)")
        if any("\n" in a + b or bool(letter.match(a)) != bool(letter.match(b)) for c in cores for a, b in zip(c, c[1:])):
            return re.compile(" *[^ ]+| +")
        return re.compile(r" *[^\W\d_]+| *(?:[^\w \n]|[\d_])+| +|\n")

    @classmethod
    def shared(cls, model: bytes) -> "PieceModel":
        """One instance per worker process, so that known words serve later tasks too."""
        if model not in cls._of_process:
            cls._of_process = {model: cls(model)}
        return cls._of_process[model]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts; nulls have none."""
        return self.encoder.encode([" " + text.replace(SPACE, " ") if text else "" for text in texts])

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Merges all units at once: in every round each run of symbols merges its
        leftmost pair of best rank, until no run has a pair."""
        code = np.frombuffer("".join(units).replace(" ", SPACE).encode("utf-32-le"), "<u4").astype(np.int64)
        if not len(code):
            return [b""] * len(units)
        ends = np.cumsum([len(unit) for unit in units])
        chars, back = np.unique(code, return_inverse=True)
        symbols = np.array([self.symbol_of.get(c, -1 - c) for c in chars.tolist()])[back]
        cut = ~np.isin((code[:-1] << 32) + code[1:], self.neighbours)
        cut[ends[:-1] - 1] = True
        run = np.concatenate([[0], np.cumsum(cut)])
        place = np.arange(len(code))

        done = []
        lengths = np.bincount(run)
        for long in np.flatnonzero(lengths > LONG_RUN):
            start, stop = np.searchsorted(run, [long, long + 1])
            done.append(self._merge_one_by_one(symbols[start:stop], place[start:stop]))
        active = (lengths <= LONG_RUN)[run]
        symbols, run, place = symbols[active], run[active], place[active]
        while len(symbols):
            rank, merged = self._pair_ranks(symbols[:-1], symbols[1:], run[:-1] == run[1:])
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            order = np.where(rank < _NO_PAIR, rank * len(symbols) + np.arange(len(symbols)), _NO_PAIR)
            best = np.minimum.reduceat(order, starts)
            merging = best < _NO_PAIR
            at = best[merging] % len(symbols)
            symbols[at] = merged[at]
            keep = np.repeat(merging, np.diff(np.append(starts, len(symbols))))
            done.append((symbols[~keep], place[~keep]))
            keep[at + 1] = False
            symbols, run, place = symbols[keep], run[keep], place[keep]

        symbols, place = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        ids, sizes = self._with_bytes(symbols[order])
        stops = 4 * np.append(0, np.cumsum(sizes))[np.searchsorted(place[order], ends)]
        data = ids.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the piece that each symbol forms with the next one, and its id."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = together & (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.append(np.where(found, self.ranks[at], _NO_PAIR), _NO_PAIR), np.append(self.merged[at], 0)

    def _merge_one_by_one(self, symbols: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one very long run (a line of spaces, encoded data),
        which would need as many rounds as it has symbols."""
        ids, after, before = symbols.tolist(), [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        rank, merged = (x.tolist() for x in self._pair_ranks(symbols[:-1], symbols[1:], np.True_))
        waiting = [(r, i, ids[i], ids[i + 1], m) for i, (r, m) in enumerate(zip(rank, merged)) if r < _NO_PAIR]
        heapq.heapify(waiting)
        table = self._pair_table
        while waiting:
            _, i, left, right, new = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = new, None
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and ids[a] >= 0 and ids[b] >= 0 and (ids[a] << 32) + ids[b] in table:
                    heapq.heappush(waiting, (table[(ids[a] << 32) + ids[b]][0], a, ids[a], ids[b],
                                             table[(ids[a] << 32) + ids[b]][1]))
        left = [i for i, symbol in enumerate(ids) if symbol is not None]
        return np.array([ids[i] for i in left]), place[left]

    @functools.cached_property
    def _pair_table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, with byte pieces for characters that have none, and how many each symbol became."""
        unknown = symbols < 0
        code = -1 - symbols[unknown]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] += (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.repeat(symbols, sizes)
        data = code.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(data, np.uint8)]
        return ids, sizes

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes that the ids of each text stand for, with the space before the first word."""
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, self.surface.take(pa.array(ids))), b"")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the ids.  Bytes that form no character become U+FFFD each;
        control pieces are not shown, and end a run of bytes."""
        control = self.control[ids]
        cuts = np.union1d(offsets, np.flatnonzero(control))
        parts = [data.decode("utf-8", "mark_each_byte") for data in self.spell(ids, cuts).to_pylist()]
        shown = np.append(ids[~control], 0)
        first = shown[np.concatenate([[0], np.cumsum(~control)])[offsets[:-1]]]
        place = np.searchsorted(cuts, offsets).tolist()
        texts = ["".join(parts[a:b]) for a, b in zip(place, place[1:])]
        return [text[1:] if opens else text for text, opens in zip(texts, self.opens_with_space[first].tolist())]


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, decode: bool) -> Iterator[pa.RecordBatch]:
    pieces = PieceModel.shared(model)
    for batch in batches:
        for part in text_arrays.slices(batch):
            ids, offsets = pieces.encode(part.column("text").to_pylist())
            columns = {"doc_id": part.column("doc_id"),
                       "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids))}
            if decode:
                columns["text"] = pa.array(pieces.decode(ids, offsets), pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = PieceModel.shared(model)
    for batch in batches:
        for part in text_arrays.slices(batch, "ids"):
            ids = part.column("ids")
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            texts = pieces.decode(flat, np.concatenate([[0], np.cumsum(lengths)]))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """Piece ids of every whole text, as the sentencepiece library gives them
    without begin and end ids.

    ``model`` is the path of a BPE model file; Spark's driver reads it and sends it
    along.  Returns doc_id and ids (an array, empty for a null or empty text) in
    one row per row of ``docs``; doc_ids may repeat or be null, and other columns
    are not read.  Texts are encoded where they are read, nothing is shuffled.
    ``decode`` adds the text as it decodes from the ids, in the same pass.
    """
    return docs.select("doc_id", "text").mapInArrow(
        functools.partial(_encode, model=_model_bytes(model), decode=decode),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + decode * ", text string")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Adds the text that ``ids`` stand for to rows of doc_id and ids (null ids: an
    empty text).  Other columns are not read."""
    return encoded.select("doc_id", "ids").mapInArrow(
        functools.partial(_decode, model=_model_bytes(model)),
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
