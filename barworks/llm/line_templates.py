"""Boilerplate lines, found as recurring templates of a fixed-depth parse tree.

A line's path in the tree is its number of tokens, then its leading tokens; a
token with a digit counts as a variable field, and so does every token below
the tree's depth.  Lines on one path are one template, so a notice keeps its
template when its year, number or trailing name changes.  A template that
recurs in enough different texts is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.session import staged

DEPTH = 8
MIN_TEXTS = 10
#: A text that consists of recurring lines from this share of its characters on is
#: itself a copy, which the removal of near duplicates finds at this similarity.
COPY_SHARE = 0.8
SHARES = 32
_FIELD = "<*>"


def template_key(line: Column, depth: int = DEPTH) -> Column:
    """Hash of a line's path in the tree; null for a line of white space.
    Tokens are what lies between runs of white space, so indented or aligned
    lines are told apart by their words.  A line that leads with more fields
    than words, such as a row of figures, is compared as it is."""
    bare = F.btrim(line, F.lit(" \t\x0b\f\r"))
    # most lines have single spaces already and need no pattern
    aligned = F.contains(bare, F.lit("  ")) | (F.translate(bare, "\t\x0b\f\r", "") != bare)
    spaced = F.when(aligned, F.regexp_replace(bare, r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(bare)
    # as an array's only entry, the spaced line is made once for all its uses
    return F.get(F.transform(F.array(spaced), lambda x: _path_key(line, x, depth)), F.lit(0))


def _path_key(line: Column, spaced: Column, depth: int) -> Column:
    n_tokens = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1
    leading = F.slice(F.split(spaced, " ", depth + 1), 1, depth)
    fixed = F.filter(leading, lambda t: ~t.rlike("[0-9]"))
    path = F.transform(leading, lambda t: F.when(t.rlike("[0-9]"), F.lit(_FIELD)).otherwise(t))
    return (F.when(spaced == "", F.lit(None))
            .when(~spaced.rlike("[0-9]"), F.xxhash64(n_tokens, leading))
            .when(2 * F.size(fixed) < F.size(leading), F.xxhash64(line))
            .otherwise(F.xxhash64(n_tokens, path)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_key() -> Column:
    return F.struct(F.xxhash64("text").alias("hash"), F.length("text").alias("length"))


def recurring_templates(docs: DataFrame, depth: int = DEPTH, min_texts: int = MIN_TEXTS) -> DataFrame:
    """(text_key, template) for each template of a text that recurs in at
    least ``min_texts`` different texts.  Exact copies count as one text."""
    found = staged(
        docs.select(_text_key().alias("text_key"),
                    F.explode_outer(F.array_distinct(F.transform(_lines(F.col("text")),
                                                           lambda x: template_key(x, depth)))).alias("template"))
        .where("template is not null").distinct(), "line-templates")
    recurring = found.groupBy("template").count().where(F.col("count") >= min_texts)
    # one notice may stand in a third of all texts: its rows are dealt over SHARES tasks
    shares = recurring.select("template", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    dealt = found.withColumn("share", F.pmod(F.xxhash64("text_key"), F.lit(SHARES)).cast("int"))
    return dealt.join(shares, ["template", "share"], "left_semi").drop("share")


def drop_recurring_lines(docs: DataFrame, depth: int = DEPTH, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; same rows, same columns.

    Only a text that recurring lines make up almost whole (``COPY_SHARE`` of its
    characters) stays as it is: it is a copy of other documents, of which the
    removal of near duplicates keeps one, and all of them would end up empty
    here.  So do null, empty and one-line texts.  ``n_chars``, where present,
    is brought in line with the new text.  Repeated rows get equal results; an
    empty table gives an empty result.
    """
    drops = (recurring_templates(docs, depth, min_texts)
             .groupBy("text_key").agg(F.collect_set("template").alias("templates")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       _text_key().alias("text_key"))
    kept = F.array_join(F.filter(
        _lines(F.col("row.text")),
        lambda x: ~F.coalesce(F.array_contains("templates", template_key(x, depth)), F.lit(False))), "\n")
    cleaned = (rows.join(drops, "text_key", "left")
               .withColumn("kept", F.when(F.col("templates").isNotNull(), kept))
               .withColumn("clean", F.when(F.length("kept") > (1 - COPY_SHARE) * F.length("row.text"), F.col("kept"))
                           .otherwise(F.col("row.text"))))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("clean").eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(
            F.length("clean").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
