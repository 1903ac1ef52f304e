"""Global shuffle into shards in two passes, with bounded memory.

Pass one scatters rows over buckets by a seeded hash; the number of buckets
follows from the size of the texts, so that one bucket fits in a task.  Pass two
puts each bucket in random order (Fisher-Yates) and writes it.  Buckets are
then laid end to end and dealt out to the shards in turn, so shard sizes
differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from barworks.operators.dims import broadcast_if_small
from barworks.session import run_folder

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 100_000


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 11,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Returns (row, shard, slot) for every row of ``docs``, read from the
    written buckets: ``row`` has its columns unchanged, ``slot`` counts from 0
    without gaps in each shard.

    ``docs`` must come from stored files, so that a repeated task numbers its
    rows as before.  A row's bucket depends on its place in the files, not on
    its values: null ids, null texts and thousands of equal rows are spread
    like all others.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    total, rows = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets = max(1, -(-total // bucket_bytes), -(-rows // BUCKET_ROWS))
    scattered = (
        docs.select(F.monotonically_increasing_id().alias("place"),
                    F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
        .withColumn("bucket", F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(buckets)))
        .repartition("bucket"))
    gathered = scattered.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("place", "row"))).alias("rows"))
    path = f"{run_folder(spark, 'shards')}/buckets"
    (gathered.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("position", "item"))
     .select("bucket", "position", "item.row").write.option("compression", "zstd").parquet(path))

    written = spark.read.parquet(path)
    # one row per bucket: at most total / bucket_bytes + rows / BUCKET_ROWS + 1
    sizes = written.groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("position")
    return written.join(broadcast_if_small(starts), "bucket").select(
        "row", (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot"))
