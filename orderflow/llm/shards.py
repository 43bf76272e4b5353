"""Global shuffle into shards of equal row counts, in two passes over the data.

The first pass scatters rows by a seeded hash into buckets that fit in memory, the
second shuffles each bucket (Fisher-Yates, Spark's ``shuffle``) and writes it.  The
buckets one after another are a random order of all rows, which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text in one bucket.  A task holds one bucket in memory.
BUCKET_BYTES = 64 << 20


def _shard(place: Column, rows: Column, shards: int) -> tuple[Column, Column]:
    """Shard and slot of the row at ``place`` of ``rows``; the first shards take one row more if it doesn't divide."""
    size = F.floor(rows / shards)
    more = rows % shards
    edge = more * (size + 1)
    early = place < edge
    shard = F.when(early, F.floor(place / (size + 1))).otherwise(more + F.floor((place - edge) / F.greatest(size, F.lit(1))))
    start = F.when(early, shard * (size + 1)).otherwise(edge + (shard - more) * size)
    return shard.cast("int"), (place - start).cast("long")


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in it), in random order.

    Row counts of shards differ by one at most.  Rows are scattered by doc_id and text, so
    copies of a text spread over all buckets; the same rows, seed and number of buckets give the
    same buckets.  Null texts are rows like any other.  Other columns are kept; input columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket")
    counts = docs.select(bucket).groupBy("bucket").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")
    starts = counts.select("bucket", before.alias("before"), F.sum("rows").over(Window.partitionBy()).alias("all_rows"))
    # One bucket for each partition: the aggregate would hold all buckets of a partition at once.
    scattered = docs.select(bucket.cast("int").alias("bucket"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    scattered = scattered.repartitionById(buckets, F.col("bucket"))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
    # The list of buckets has a row of some bytes for each 64 MB of text.
    placed = shuffled.join(F.broadcast(starts), "bucket").select("before", "all_rows", F.posexplode("rows").alias("at", "row"))
    shard, slot = _shard(F.col("before") + F.col("at"), F.col("all_rows"), shards)
    return placed.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the shuffled rows as Parquet, a folder ``shard=N`` for each shard, and return them read back."""
    placed = shuffled_shards(docs, shards, seed, bucket_bytes)
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
