"""Text quality rules: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "are",
    "de", "la", "le", "les", "et", "des", "un", "une", "du", "est", "que", "dans", "pour", "qui",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "ist", "ein", "nicht",
    "el", "los", "en", "se", "las", "por", "con", "una", "su", "para", "del", "al",
)


class Rule(NamedTuple):
    """``part / whole`` must lie between ``least`` and ``most`` (None: no bound)."""

    part: str
    whole: str
    least: float | None
    most: float | None


#: Bounds loose enough for ordinary prose in any of the four languages.
RULES = (
    Rule("word_chars", "n_words", 2.0, 12.0),
    Rule("n_symbols", "n_words", None, 0.25),
    Rule("n_stop_words", "n_words", 0.02, None),
    Rule("n_dup_lines", "n_lines", None, 0.5),
)


def _measured(docs: DataFrame) -> DataFrame:
    """Adds one struct column ``quality`` of counts; three array steps, then sums.

    Words and eight-word windows are compared by 64-bit hashes within one text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    step = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.when(bare == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split(bare, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    window = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                         lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    step = step.withColumn("windows", F.when(F.size("words") >= WINDOW, window)
                           .otherwise(F.array().cast("array<bigint>")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("ranked", F.when(repeats, F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda at, h: F.coalesce(F.get("ranked", at)["h"] == h, F.lit(False))
    twice = F.array_sort(F.transform(
        F.filter("ranked", lambda w, i: same(i - 1, w["h"]) | same(i + 1, w["h"])), lambda w: w["i"]))
    covered = F.aggregate(
        twice, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"])
    stop_hashes = [F.xxhash64(F.lit(w)) for w in sorted({f(w) for w in STOP_WORDS for f in (str, str.title, str.upper)})]
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter("words", lambda h: h.isin(stop_hashes))),
    }
    return step.select("row", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]).alias("quality"))


def _passes(rule: Rule) -> Column:
    """Whether the counts of a row meet the rule, if its whole is 0 then as if it were 1."""
    part, whole = F.col(f"quality.{rule.part}"), F.greatest(F.col(f"quality.{rule.whole}"), F.lit(1))
    held = F.lit(True)
    if rule.least is not None:
        held &= part >= rule.least * whole
    if rule.most is not None:
        held &= part <= rule.most * whole
    return held


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                  max_repeat_percent: int = 30) -> DataFrame:
    """Judges every whole text: returns (row, quality, base_failed, kept).

    ``row`` holds the columns of ``docs`` unchanged, whatever their names;
    ``quality`` the counts.  A text fails the base with fewer than
    ``min_words`` words or when repeated eight-word windows cover more than
    ``max_repeat_percent`` of its words; it is kept if it passes the base and
    every rule; the rule on stop words holds for texts without a ``lang`` or with one
    of ``STOP_WORD_LANGUAGES``.  A null or empty text has no words and fails.  Each row is
    judged alone, so repeated rows get equal verdicts, and an empty table
    gives an empty result.
    """
    judged = _measured(docs).withColumn(
        "base_failed", (F.col("quality.n_words") < min_words)
        | (100 * F.col("quality.n_repeat_words") > max_repeat_percent * F.col("quality.n_words")))
    verdict = ~F.col("base_failed")
    # texts labelled with a language that has no stop words listed are judged without them
    listed = F.coalesce(F.col("row.lang").isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    for rule in rules:
        verdict &= _passes(rule) | ~listed if rule.part == "n_stop_words" else _passes(rule)
    return judged.withColumn("kept", verdict)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns."""
    # A row number in the verdict holds the filter above the projections that
    # compute it; pushed down, it would repeat their expressions many times over.
    once = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judge_quality(docs).select("row", once.alias("kept")).where("kept").select("row.*")
