"""The corpus operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import (fill_in_middle, fingerprints, language_mixture, line_templates, mixing, near_duplicates,
                          packing, piece_encoding, quality_rules, repeated_passages, sharding, token_alignment,
                          toxic_spans)

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.7


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer (by default the packing one) in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def held_out() -> Column:
    """A third of the documents, by a checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order over eight shards of equal row counts."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return sharding.shuffle_into_shards(documents(spark, root), 8).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as pieces of 2,048-token training sequences."""
    return packing.pack_documents(documents(spark, root), tokenizer_path(tokenizers)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines whose template recurs across the corpus."""
    return line_templates.drop_recurring_lines(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = documents(spark, root)
    found = language_mixture.identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "mixture")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from labels not held out."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = toxic_spans.score_toxicity(docs, toxic_spans.labelled_sample(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, root), words=4, percent=80).drop("text_key")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_neighbours(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge_quality(documents(spark, root)).select(
        "row.doc_id", *[F.col(f"quality.{c}") for c in counts], "base_failed", "kept")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated sampling probability of every document, and the draw."""
    return mixing.mix_sources(documents(spark, root)).select(
        "row.doc_id", "row.source", "row.lang", "topic", "tokens", "weight", "probability", "kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    return repeated_passages.remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's piece ids, and of the text they decode to."""
    model = tokenizer_path(tokenizers, PIECE_MODEL_FILE)
    return piece_encoding.encode_pieces(documents(spark, root), model, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text restored from it."""
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return fill_in_middle.fill_in_middle(documents(spark, root)).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def tokenizer_agreement(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = token_alignment.TokenAlignment(
        documents(spark, root), tokenizer_path(tokenizers, BYTE_TOKENIZER_FILE),
        tokenizer_path(tokenizers, PIECE_MODEL_FILE))
    groups = aligned.groups().select(
        "row", "doc_id", "n_first", "n_second", "n_groups",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return groups.join(aligned.agreement(), "row").select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
        F.col("links_sum").alias("count_sum"), "groups_sha256")
