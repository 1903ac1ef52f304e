"""Tokenizer operators against the tokenizers' own libraries, on small rows made up here."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barworks.llm import fill_in_middle, piece_encoding, queries, token_alignment

PARTS = [" ", " ", "  ", "\n", "\t", "▁", "the", "ing", "a", "é", "漢字", "😀", "\x00", "\x1c", "\xa0", "!", "'s", "12",
         "<s>", "<0x41>", "<P>", "<S", "M>", "<|endoftext|>", "\r\n", "ا", "word", "Über"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(40))) for _ in range(400)]
    long = [" " * 3000 + "x", "ab" * 3000, "".join(draw.choice("abcdefgh") for _ in range(5000)), "plain words " * 9000]
    return dict(enumerate([*made, *long, None, "", " ", made[3], made[3]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "r", "f") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, ids string").repartition(3)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=queries.tokenizer_path(file=queries.PIECE_MODEL_FILE))


def test_piece_ids_and_texts_equal_the_library(docs, texts, processor):
    model = queries.tokenizer_path(file=queries.PIECE_MODEL_FILE)
    encoded = piece_encoding.encode_pieces(docs, model, decode=True)
    found = encoded.collect()
    again = piece_encoding.decode_pieces(encoded.drop("text"), model)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == processor.encode(texts[row.doc_id] or "")
        assert row.text == processor.decode(row.ids)


def test_any_ids_decode_as_in_the_library(processor):
    model = piece_encoding.PieceModel(processor.serialized_model_proto())
    draw = random.Random(6)
    rows = [[draw.choice([draw.randrange(32000), draw.randrange(260), 0, 1, 2, 35, 259]) for _ in range(n % 9)]
            for n in range(3000)]
    offsets = np.cumsum([0, *map(len, rows)])
    assert model.decode(np.array(sum(rows, []), np.int32), offsets) == [processor.decode(ids) for ids in rows]


def example_by_force(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    start, end = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    form = "spm" if draws[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_examples_fill_the_middle_and_can_be_restored(docs, texts):
    found = fill_in_middle.fill_in_middle(docs).withColumn(
        "restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == example_by_force(row.doc_id, text) and row.restored == text


def alignment_by_force(texts, processor):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(file=queries.BYTE_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    aligned = {}
    for i, text in texts.items():
        if not text or "▁" in text:
            aligned[i] = (0, 0, "", [])
            continue
        first, second = tokenizer.encode(" " + text).ids, processor.encode(text)
        byte_of = token_alignment._spelling_of_bytes()
        bytes_of = [[bytes(map(byte_of.get, tokenizer.id_to_token(t))) for t in first],
                    [bytes([int(p[3:5], 16)]) if processor.is_byte(t) else p.replace("▁", " ").encode()
                     for t in second for p in [processor.id_to_piece(t)]]]
        stops = [np.cumsum([len(b) for b in side]).tolist() for side in bytes_of]
        cuts = sorted(set(stops[0]) & set(stops[1]))
        names, links, before = [], [], [0, 0]
        for cut in cuts:
            at = [side.index(cut) + 1 for side in stops]
            group = [ids[a:b] for ids, a, b in zip((first, second), before, at)]
            names.append("|".join(",".join(map(str, ids)) for ids in group))
            links.append((group[0][-1], group[1][-1]))
            before = at
        aligned[i] = (len(first), len(second), ";".join(names), links)
    return aligned


@pytest.mark.parametrize("common", [1 << 16, 20])
def test_alignment_matches_plain_python(docs, texts, processor, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    expected = alignment_by_force({i: t for i, t in texts.items() if not t or len(t) < 2000}, processor)
    aligned = token_alignment.TokenAlignment(
        docs.where("text is null or length(text) < 2000"), *[
            queries.tokenizer_path(file=f) for f in (queries.BYTE_TOKENIZER_FILE, queries.PIECE_MODEL_FILE)])
    counts = collections.Counter(link for row in expected.values() for link in row[3])
    best = collections.Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    assert {(r.first, r.second): r.links for r in aligned.links().select(
        "links", F.col("first"), F.col("second")).collect()} == dict(counts)
    found = aligned.groups().join(aligned.agreement(), "row").collect()
    assert len(found) == len(expected)
    for row in found:
        n_first, n_second, groups, links = expected[row.doc_id]
        assert (row.n_first, row.n_second, row.groups, row.n_groups) == (n_first, n_second, groups, len(links))
        assert (row.n_links, row.n_best, row.links_sum) == (
            len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_empty_tables_and_null_ids(docs):
    model = queries.tokenizer_path(file=queries.PIECE_MODEL_FILE)
    byte_level = queries.tokenizer_path(file=queries.BYTE_TOKENIZER_FILE)
    odd = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    for frame, n in ((docs.limit(0), 0), (odd, 2)):
        assert piece_encoding.decode_pieces(piece_encoding.encode_pieces(frame, model), model).count() == n
        assert fill_in_middle.fill_in_middle(frame).count() == n
        aligned = token_alignment.TokenAlignment(frame, byte_level, model)
        assert aligned.groups().count() == n and aligned.agreement().count() == n
