"""Shuffling a corpus into training shards in two passes.

The first pass scatters records by seeded hashes: a record's shard is the one whose
hash with the record's key is highest, so adding a shard moves records only into the
new one, and a second hash spreads each shard over buckets that fit in memory. The
second pass shuffles every bucket with Fisher-Yates and writes it.

A task takes one part of a shard, which is many buckets, one after another. Parts grow
with the corpus once there are MAX_PARTS of them; buckets stay small, so neither the number
of tasks nor a task's memory follows the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import shared_folder

#: Records that are shuffled together in memory.
BUCKET_BYTES = 1 << 20
#: What one task writes, until there are MAX_PARTS parts.
PART_BYTES = 16 << 20
MAX_PARTS = 40_000
RECORD_OVERHEAD = 16


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard in ``0..shards-1`` that scores highest for ``key``; NULL keys share one shard."""
    scores = F.array(*[F.struct(F.xxhash64(F.lit(seed), F.lit(s), key), F.lit(s).alias("s")) for s in range(shards)])
    return F.array_max(scores)["s"]


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text`` (NULL: none) plus a fixed overhead for framing."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("bigint")


def write_shards(
    records: DataFrame,
    path: str,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write ``records`` shuffled into ``shards`` shards below ``path`` and return what was written.

    The files hold ``record`` (all input columns), ``shard``, ``part`` and ``position`` in
    the part. The returned frame adds ``slot``, the record's gapless position in its shard.
    Equal rows are kept as separate records; an empty input gives an empty result. Input
    columns keep their names inside ``record``, so none can clash.
    """
    spark = records.sparkSession
    total = records.agg(F.sum(record_bytes(F.col(text)))).first()[0] or 0
    parts = max(1, min(-(-total // (part_bytes * shards)), MAX_PARTS // shards))
    buckets = max(1, -(-total // (bucket_bytes * shards * parts)))
    # The text takes part, so that many records of one key do not share a bucket.
    drawn = lambda name: F.xxhash64(F.lit(seed), F.lit(name), F.col(key), F.col(text))
    scattered = records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"),
        (shard_of(F.col(key), shards, seed) * parts + F.pmod(drawn("part"), F.lit(parts)).cast("int")).alias("part"),
        F.pmod(drawn("bucket"), F.lit(buckets)).alias("bucket"),
        drawn("order").alias("order"),
    )
    # Sorting first makes the shuffle repeatable when a task runs again elsewhere.
    filled = (
        scattered.repartitionById(shards * parts, "part")
        .groupBy("part", "bucket")
        .agg(F.collect_list(F.struct("order", "record")).alias("rows"))
        .sortWithinPartitions("part", "bucket")
    )
    by_order = lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
    shuffled = F.shuffle(F.array_sort("rows", by_order), seed=seed)
    # A task holds one part, and the low bits of a row's id count the rows of its task.
    filled.select("part", F.explode(shuffled).alias("row")).select(
        F.floor(F.col("part") / parts).cast("int").alias("shard"),
        "part",
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("position"),
        "row.record",
    ).write.parquet(path)

    written = spark.read.parquet(path)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    # One row per part, of which there are at most MAX_PARTS or one per shard.
    return written.join(F.broadcast(starts), "part").select(
        "record", "shard", "part", (F.col("start") + F.col("position")).alias("slot")
    )


def shuffled_shards(documents: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shuffle ``documents`` into shards on shared storage and list where each one went.

    ``grown_shard`` is the shard each document would take with one shard more.
    """
    documents = documents.select("doc_id", "text")
    written = write_shards(documents, shared_folder(documents.sparkSession), shards, seed=seed)
    text, key = F.col("record.text"), F.col("record.doc_id")
    return written.select(
        key.alias("doc_id"),
        record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(key, shards + 1, seed).alias("grown_shard"),
    )
