"""Near-duplicate documents: SuperMinHash bands propose, full shingle sets decide.

1. Each text becomes a set of word shingles, a signature and band keys.
   Texts with equal sets form one class; only one document per class goes on.
2. Classes that share a band key belong to one candidate group (the connected
   components of "has the same band key as its smallest holder").
3. Candidate groups are cut into blocks of bounded size.  A task holds the
   shingle sets of one block, or of two, and finds every pair above the
   threshold exactly, by a product of membership matrices; it returns a
   spanning star per cluster, never the pairs.
4. Connected components of the stars are the duplicate groups.

A group of one block is settled by one task.  In a larger group the blocks are
first clustered on their own, each with the group's first document; then only
documents outside the group's largest cluster are compared with other blocks,
so a huge group of close copies costs about its size, not its square.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm import superminhash, text_arrays
from barworks.llm.components import components
from barworks.operators.dims import broadcast_if_small
from barworks.session import staged

SLOTS = 128
BAND_ROWS = 4
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 400


def _sketch(batches: Iterator[pa.RecordBatch], words: int,
            signatures: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch):
            doc, shingle = text_arrays.shingles(part.column("text"), words)
            n = part.num_rows
            sizes = np.bincount(doc, minlength=n)
            ends = np.cumsum(sizes)
            keys = []
            for salt in (np.uint64(1), np.uint64(2)):
                running = np.concatenate([np.zeros(1, np.uint64),
                                          np.cumsum(text_arrays.mix(shingle + salt))])
                keys.append(pa.array((running[ends] - running[ends - sizes]).view(np.int64)))
            bands = superminhash.band_keys(
                signatures(doc, shingle, n, SLOTS), BAND_ROWS).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(sizes.astype(np.int64)), *keys,
                 pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands.shape[1],
                                          pa.array(bands.ravel()))],
                names=["doc_id", "text_key", "n_shingles", "key_a", "key_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch):
            doc, shingle = text_arrays.shingles(part.column("text"), words)
            edges = np.searchsorted(doc, np.arange(part.num_rows + 1)) * 8
            values = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), part.num_rows,
                [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(shingle.tobytes())])
            columns = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in columns] + [values.cast(pa.binary())], names=columns + ["shingles"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of 0/1 matrices a few thousand
    shingles wide."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[shingle] > 1
    owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        low, high = np.searchsorted(shingle, [start, start + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[low:high], shingle[low:high] - start] = 1
        common += member @ member.T
    common[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return common


def _clusters(table: pa.Table, percent: int) -> pa.Table:
    """Links each set of a task to the smallest node of its cluster."""
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    column = table.column("shingles")
    common = _overlaps([np.frombuffer(column[int(i)].as_py(), np.uint64) for i in first])
    sizes = common.diagonal()
    linked = (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])
    head = np.full(len(nodes), -1)
    for i in range(len(nodes)):
        if head[i] >= 0:
            continue
        reached = np.zeros(len(nodes), bool)
        fresh = np.array([i])
        while len(fresh):
            reached[fresh] = True
            fresh = np.flatnonzero(linked[fresh].any(axis=0) & ~reached)
        head[reached] = i
    other = head != np.arange(len(nodes))
    return pa.table({"low": nodes[head[other]], "high": nodes[other]})


def _links(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    def clusters(table: pa.Table) -> pa.Table:
        return _clusters(table, percent)

    return members.groupBy(*keys).applyInArrow(clusters, "low long, high long")


def _blocks(count: F.Column, shingles: F.Column) -> F.Column:
    return F.ceil(F.greatest(count / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)).cast("int")


def _verified(members: DataFrame, percent: int) -> DataFrame:
    """True links inside candidate groups.  ``members``: node, n_shingles,
    shingles, group, blocks (of the group) and block (of the node)."""
    small = _links(members.where("blocks = 1"), ["group"], percent)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return small
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    heads = large.where("node = group").withColumn("block", every_block)
    within = staged(_links(large.where("node <> group").unionByName(heads),
                           ["group", "block"], percent), "links")
    named = (large.select("node", "group", "n_shingles")
             .join(components(within), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    main = (named.groupBy("group", "component").count().groupBy("group")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    apart = staged(named.join(main, "group").where("component <> main"), "apart")
    shares = apart.groupBy("group").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("shares"))
    outside = (large.join(apart.select("node"), "node", "left_semi").join(shares, "group")
               .withColumn("share", F.pmod(F.xxhash64("node", F.lit(1)), "shares").cast("int"))
               .withColumn("block", every_block))
    inside = large.join(shares, "group").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    across = _links(inside.unionByName(outside), ["group", "share", "block"], percent)
    return small.unionByName(within).unionByName(across)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    signatures: Callable = superminhash.signatures) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Returns (doc_id, n_shingles, component_id, kept, text_key) for each row of
    ``docs``: the set's size, the smallest doc_id of the group, whether this
    document is that one, and a hash of its text.  ASCII capitals count as small letters.  A text of fewer words
    is one shingle.  A null, empty or wordless text has no shingle and no
    partner.  A row without doc_id is in no group: component_id is null and the
    row is kept.  Rows that repeat a doc_id are judged by their own texts.
    Other columns are ignored; an empty table gives an empty result.
    ``signatures`` makes the signatures that propose candidates.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_key"))
    sketches = staged(texts.mapInArrow(
        functools.partial(_sketch, words=words, signatures=signatures),
        "doc_id long, text_key long, n_shingles long, key_a long, key_b long, bands array<long>"),
        "sketches")
    sketches = sketches.withColumn("node", F.when(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.xxhash64("key_a", "key_b", "n_shingles")))

    classes = staged(
        sketches.where("node is not null").groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands")), "classes")
    held = classes.select("node", F.explode("bands").alias("band"))
    lowest = held.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("top")).where("low < top")
    proposed = (held.join(lowest, "band").where("node > low")
                .select("low", F.col("node").alias("high")))
    groups = components(proposed).withColumnRenamed("component", "group")

    candidates = staged(groups.join(classes.select("node", "first.*", "n_shingles"), "node"), "candidates")
    blocks = candidates.groupBy("group").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    members = (candidates.join(blocks, "group")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    members = staged(
        texts.join(broadcast_if_small(members), ["doc_id", "text_key"])
        .select("node", "n_shingles", "group", "blocks", "block", "text")
        .mapInArrow(functools.partial(_sets, words=words),
                    "node long, n_shingles long, group long, blocks int, block int, shingles binary"),
        "shingle-sets")

    component = components(_verified(members, percent))
    named = (classes.select("node", "first.doc_id").join(component, "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = named.join(smallest, "component").select("node", "component_id")
    own = classes.select("node", F.col("first.doc_id").alias("class_id"))
    labels = own.join(grouped, "node", "left").select(
        "node", F.coalesce("component_id", "class_id").alias("component_id"))
    return (sketches.join(labels, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_key"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document is kept by ``near_duplicates``, with
    their own columns.  Different texts under one doc_id are judged apart; of rows
    that repeat both one stays; rows without doc_id all stay."""
    gone = near_duplicates(docs, words, percent).where(~F.col("kept")).select(
        F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_text")).distinct()
    text = F.xxhash64("text")
    rest = docs.join(gone, (F.col("doc_id") == F.col("_gone_id")) & (text == F.col("_gone_text")), "left_anti")
    known = rest.where("doc_id is not null").withColumn("_text", text).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return known.unionByName(rest.where("doc_id is null"))
