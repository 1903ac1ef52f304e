"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it
as Parquet to the shared folder and reads it back for the next stage, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.llm import line_templates, mixing, near_duplicates, packing, quality_rules, queries
from barworks.session import staged


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules.drop_low_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes lines out of the texts whose template recurs across documents."""
    return line_templates.drop_recurring_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Samples documents so that sources and languages meet their target weights."""
    return mixing.sample_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality", keep_quality),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = queries.documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
