"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted into cells of (source, language, topic).  The cells'
token weights are scaled to each marginal target in turn until all hold, and
each document is kept with its cell's probability.  A token budget sets the size
of the sample: cells too scarce for their share of it are kept whole, and the
others make up for them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from barworks.session import staged

#: Topic by the first pattern that a text holds; other texts are "general".
TOPICS = {
    "legal": r"(?i)licen[sc]ed? |copyright|all rights reserved",
    "contact": r"[\w.+-]+@[\w-]+\.\w+",
    "tabular": r" \| .* \| ",
}

#: Exponent on each marginal's present token shares: 1 keeps them, smaller
#: values flatten them, so a source that dominates gives way to the others.
TEMPERATURES = {"source": 0.7, "lang": 0.9, "topic": 1.0}

#: Share of all tokens that a sample by tempered shares keeps.
BUDGET = 0.75

TOLERANCE = 1e-4
SWEEPS = 4
MAX_ROUNDS = 25


def topic_of(text: Column) -> Column:
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(F.coalesce(text, F.lit("")).rlike(pattern), F.lit(name)).otherwise(found)
    return found


def n_tokens(text: Column) -> Column:
    """Words of a text, at least one, so that every document has a weight."""
    return F.greatest(F.size(F.split(F.btrim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("double")


def tempered_targets(cells: DataFrame, temperatures: Mapping[str, float]) -> dict[str, DataFrame]:
    """For each marginal, (value, target): its token shares to a power, summing to 1."""
    targets = {}
    for name, power in temperatures.items():
        shares = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
        total = shares.agg(F.sum("part").alias("total"))
        targets[name] = shares.join(F.broadcast(total)).select(name, (F.col("part") / F.col("total")).alias("target"))
    return targets


def _within_reach(held: DataFrame, name: str) -> DataFrame:
    """Lowers the targets of values whose cells cannot hold them to what they
    hold, and raises the others in proportion."""
    values = held.groupBy(name).agg(F.sum("most").alias("most"), F.first(f"_{name}").alias("target"))
    scale = 1.0
    while True:
        full = F.col("target") * scale >= F.col("most")
        taken, free = values.where("target > 0").agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("target")))).first()
        if not free or (1 - taken) / free <= scale * (1 + 1e-9):
            break
        scale = (1 - taken) / free
    return held.withColumn(f"_{name}", F.least(F.col(f"_{name}") * scale,
                                               F.sum("most").over(Window.partitionBy(name))))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], limit: float | None = None) -> DataFrame:
    """``cells`` with a ``weight`` each (summing to 1) whose marginals meet ``targets``.

    A value without a target gets weight 0.  The weights keep the cells' own
    association otherwise: each is its tokens times one factor per marginal, but
    at most its tokens times ``limit``.  What a value cannot hold under that
    limit goes to the others.  Targets that no weights meet together are approached,
    and a warning is logged.
    """
    held = cells
    for name, target in targets.items():
        wanted = target.select(F.col(name).alias("_value"), F.col("target").alias(f"_{name}"))
        held = (held.join(wanted, held[name].eqNullSafe(wanted["_value"]), "left").drop("_value")
                .fillna(0.0, [f"_{name}"]))
    # weights start below their bounds, as cells far above them would come down slowly
    held = held.withColumn("weight", F.col("tokens") * (1.0 if limit is None else limit / 2)).withColumn(
        "most", F.lit(float("inf")) if limit is None else F.col("tokens") * limit)
    if limit is not None:
        held = staged(held, "cells")
        for name in targets:
            held = _within_reach(held, name)
    bound = F.least("weight", "most")
    full = F.col("weight") >= F.col("most")
    for _ in range(MAX_ROUNDS):
        for _ in range(SWEEPS):
            for name in targets:
                value = Window.partitionBy(name)
                mass, taken = F.sum(bound).over(value), F.sum(F.when(full, F.col("most")).otherwise(0.0)).over(value)
                free, wanted = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(value), F.col(f"_{name}")
                # above its mass a value grows by its free cells alone
                factor = F.when(wanted < mass, wanted / mass).when(free > 0, (wanted - taken) / free).otherwise(1.0)
                held = held.withColumn("weight", F.when(mass > 0, F.col("weight") * factor).otherwise(0.0))
        held = staged(held, "cells")
        gaps = []
        for name in targets:
            sums = held.groupBy(name).agg(F.sum(bound).alias("w"), F.first(f"_{name}").alias("t"))
            gaps.append(sums.agg(F.max(F.abs(F.col("w") - F.col("t"))).alias("gap")))
        worst = gaps[0]
        for gap in gaps[1:]:
            worst = worst.unionByName(gap)
        gap = worst.agg(F.max("gap")).first()[0] or 0.0
        if gap < TOLERANCE:
            break
    else:
        logging.getLogger(__name__).warning(
            "the mixture misses a target share by %.4f after %d rounds: the targets may contradict each other",
            gap, MAX_ROUNDS)
    return held.withColumn("weight", bound).drop("most", *[f"_{name}" for name in targets])


def mix_sources(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, seed: int = 17,
                budget: float | None = None) -> DataFrame:
    """Adds ``weight``, ``probability`` and ``kept`` to (row, topic, tokens) of ``docs``.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to tables (value,
    target share); by default the present shares are tempered.  ``budget`` is the
    share of all tokens to keep, by default ``BUDGET`` for tempered shares.  A
    cell's probability is its raked weight over its share of the budget; cells
    too scarce for their weight are kept whole and the others raked to make up
    for them, so a rare value does not shrink the sample.  Given targets without
    a budget are met exactly: the scarcest cell is kept whole and sets the size
    of the sample.  No document is repeated.  Whether a document is kept follows from its id, text
    and ``seed``; rows that repeat both go together.  Null sources or languages
    are values of their own; a null text counts one token.  An empty table
    gives an empty result.
    """
    dims = ["source", "lang", "topic"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("source"), F.col("lang"), topic_of(F.col("text")).alias("topic"),
        n_tokens(F.col("text")).alias("tokens"))
    cells = staged(rows.groupBy(*dims).agg(F.sum("tokens").alias("tokens")), "cells")
    if targets is None:
        targets = tempered_targets(cells, TEMPERATURES)
        budget = BUDGET if budget is None else budget
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    limit = None if budget is None else 1 / (budget * total)
    raked = rake(cells, targets, limit).withColumn("ratio", F.col("weight") / F.col("tokens"))
    top = limit or raked.agg(F.max("ratio")).first()[0] or 1.0
    odds = raked.select(*[F.col(d).alias(f"_{d}") for d in dims], "weight",
                        F.least(F.col("ratio") / top, F.lit(1.0)).alias("probability"))
    match = rows[dims[0]].eqNullSafe(odds[f"_{dims[0]}"])
    for d in dims[1:]:
        match &= rows[d].eqNullSafe(odds[f"_{d}"])
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(odds, match, "left")
            .select("row", "topic", "tokens", "weight", "probability",
                    (draw < F.col("probability")).alias("kept")))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` drawn by ``mix_sources``, with their own columns."""
    return mix_sources(docs).where("kept").select("row.*")
