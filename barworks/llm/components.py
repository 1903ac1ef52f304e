"""Connected components of a link table, as Spark joins.

Each round links every node to the smallest node it has seen, first from the
side of its larger neighbours, then of its smaller ones ("large star, small
star"), until the links no longer change; they then form one star per
component.  Every round is written to the shared folder, so a lost executor
recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.session import staged


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (low, high) with one node's neighbours joined to their smallest."""
    around = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("other")))
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    larger = (around.where("other > node").join(smallest, "node")
              .select(F.least("least", "node").alias("low"), F.col("other").alias("high")))
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    linked = larger.join(least, "high")
    return (linked.select(F.col("least").alias("low"), F.col("low").alias("high"))
            .unionByName(linked.select(F.col("least").alias("low"), "high"))
            .where("low < high").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links(low, high)``, ``low < high``;
    a component is named by its smallest node.  Nodes without a link are not
    listed.  Repeated links are harmless; no links give an empty table."""
    links = staged(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = staged(_towards_smallest(links), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
