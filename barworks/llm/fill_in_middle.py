"""Turning documents into fill-in-the-middle examples, and back.

A text is cut at two random word boundaries into prefix, middle and suffix.  The
example puts the middle last, so a model learns to fill a gap from both sides:

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm import text_arrays

SEED = 42
CHANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def draws(key: Column, seed: int) -> Column:
    """Four 32-bit numbers from a checksum of seed and key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the white space before them, and white space at the end of a
    text, of all texts in a row; and how many each text has."""
    gaps, words = pc.split_pattern_regex(texts, WORDS), pc.split_pattern_regex(texts, SPACES)
    parent = pc.list_parent_indices(words).to_numpy()
    words = pc.list_flatten(words)
    real = pc.greater(pc.binary_length(words), 0)
    n_words = np.bincount(parent[real.to_numpy(zero_copy_only=False)], minlength=len(texts))
    words = words.filter(real)

    # A text of n words has n + 1 gaps; the last one is a unit unless it is empty.
    gaps = pc.list_flatten(gaps)
    last = np.cumsum(n_words + 1) - 1
    ended = pc.binary_length(gaps.take(pa.array(last))).to_numpy() > 0
    follows = np.ones(len(gaps), bool)
    follows[last] = False
    word_at = np.where(follows, np.cumsum(follows) - 1, len(words))
    joined = pc.binary_join_element_wise(gaps, pa.concat_arrays([words, pa.array([""], words.type)]).take(
        pa.array(word_at)), "")
    follows[last] = ended
    return joined.filter(pa.array(follows)), n_words + ended


def _rearrange(batch: pa.RecordBatch, changed: int, suffix_first: int) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text"), "").cast(pa.string())
    draw = np.array(batch.column("draws").to_pylist(), np.int64).reshape(-1, 4)
    flat, n = units(texts)
    cuts = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1)
    parent = np.repeat(np.arange(len(n)), n)
    ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(n) - n, n)
    role = (ordinal >= cuts[parent, 0]).astype(int) + (ordinal >= cuts[parent, 1])
    prefix, middle, suffix = (
        pc.binary_join(_lists(flat.filter(pa.array(role == r)), np.bincount(parent[role == r], minlength=len(n))), "")
        for r in range(3))

    reserved = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    plain = (n == 0) | reserved.to_numpy(zero_copy_only=False) | (draw[:, 2] % 100 >= changed)
    form = pa.array(np.where(plain, "plain", np.where(draw[:, 3] % 100 < suffix_first, "spm", "psm")))
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    output = pc.if_else(pa.array(plain), texts, pc.if_else(pc.equal(form, "spm"), spm, psm))
    lengths = [pc.if_else(pa.array(plain), None, pc.utf8_length(part)).cast(pa.int64()) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), form, *lengths,
                                       output],
                                      names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = SEED, changed: int = CHANGED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearranges ``changed`` percent of the documents, ``suffix_first`` percent of
    those with the suffix in front.

    Returns doc_id, n_units (words with their leading white space), form (plain,
    psm, spm), prefix_chars, middle_chars (null if plain) and output, one row per
    row of ``docs``.  The draw depends on seed and doc_id only.  Null and empty
    texts, and texts that contain a marker, stay plain (a null text becomes an
    empty one); a null doc_id draws like an empty one, repeated ids draw alike.
    Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch):
                yield _rearrange(part, changed, suffix_first)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(
        run, f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an example; exact, since no rearranged text contains a marker."""
    def between(start: str, end: str) -> Column:
        rest = F.substring_index(output, end, 1)
        return F.substring(rest, F.lit(len(start) + 1), F.length(rest))

    def after(marker: str) -> Column:
        return F.substring_index(output, marker, -1)

    head, tail = F.substring_index(output, MIDDLE, 1), after(MIDDLE)
    prefix = F.when(form == "psm", between(PREFIX, SUFFIX)).otherwise(F.substring_index(head, PREFIX, -1))
    suffix = F.when(form == "psm", F.substring_index(head, SUFFIX, -1)).otherwise(between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, tail, suffix))
