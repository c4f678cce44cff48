"""Mixing sources to target weights.

The words of each source are packed into fixed-length blocks, numbered along the
source. Each source gets as many output slots as its target asks for, scattered over
output shards by a multinomial draw. Slot k of a source reads the block at place k of a
pseudorandom permutation of its blocks, and a new permutation starts when all have
been read, so blocks repeat evenly. Slots and blocks meet in a join by block index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.words import unused_name, word_count, words
from tallyframe.operators.windows import slice_count

BLOCK_WORDS = 64
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: Rows that one task numbers; larger sources are numbered in several parts.
NUMBERED_TOGETHER = 2_000
SLOTS_PER_SHARD = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share the sum of
    all sizes by them. A target stops at ``max_epochs`` times its source's size and the
    excess is shared again among the others. Only sums reach the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    )
    weighed = stored(sizes.withColumn("weight", weight))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    per_weight = 0.0
    while True:
        full = F.col("weight") * F.lit(per_weight) >= limit
        total, at_limit, free = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        share = ((total or 0) - (at_limit or 0.0)) / free if free else per_weight
        if share <= per_weight:
            break
        per_weight = share
    return weighed.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight))).drop("weight")


def _starts(sizes: DataFrame) -> DataFrame:
    """Add ``start``: the words before each document in its source, by hash order of doc_id.

    Documents are numbered in parts of bounded size; a table with one row per part
    carries the sums across parts.
    """
    parts = max(1, sizes.count() // NUMBERED_TOGETHER)
    dealt = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        dealt.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .withColumn("carried", F.coalesce(F.sum("part_size").over(before("source", "part")), F.lit(0)))
        .select(F.col("source").alias("s"), F.col("part").alias("p"), "carried")
    )
    local = F.coalesce(F.sum("size").over(before("source", "part", "doc_id")), F.lit(0))
    return (
        dealt.withColumn("local", local)
        # With many sources nearly every document has a part of its own: too many rows to broadcast.
        .join(carried.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .withColumn("start", F.col("local") + F.col("carried"))
        .drop("s", "p", "part", "local", "carried")
    )


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in a pseudorandom permutation of ``0..size-1`` chosen by ``key``.

    A four-round Feistel network over the next even power of two, walked until the
    value falls below ``size``.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, size, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.ones(len(value), bool)
    while todo.any():
        v, h, m, k = value[todo], half[todo], mask[todo], key[todo]
        left, right = v >> h, v & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        value[todo] = (left << h) | right
        todo[todo] = value[todo] >= size[todo]
    return value.astype(np.int64)


def drawn_blocks(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Blocks that fill the mix: source_key, block, shard and slot, one row per slot.

    ``sources`` has source_key, source_size and target. A source's slots are drawn over
    the shards by a multinomial with equal chances.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    planned = sources.where("source_size > 0").select(
        "source_key",
        blocks.alias("blocks"),
        F.round(blocks * F.col("target") / F.col("source_size")).cast("bigint").alias("slots"),
    )
    total = planned.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, total // SLOTS_PER_SHARD)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = np.random.default_rng([seed, row.source_key & (2**63 - 1)]).multinomial(
                    row.slots, np.full(shards, 1 / shards)
                )
                yield pd.DataFrame({
                    "source_key": row.source_key, "blocks": row.blocks, "shard": np.arange(shards),
                    "first": np.cumsum(counts) - counts, "n": counts,
                })

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, slot = batch["blocks"].to_numpy(), batch["slot"].to_numpy()
            key = batch["source_key"].to_numpy() + (slot // size + seed) * 7919
            yield pd.DataFrame({
                "source_key": batch["source_key"], "shard": batch["shard"], "slot": slot,
                "block": permuted(slot % size, size, key),
            })

    counts = planned.mapInPandas(draw, "source_key long, blocks long, shard long, first long, n long")
    slots = (
        counts.where("n > 0")
        # A stated number keeps few large shards from being merged into one task.
        .repartition(slice_count(sources.sparkSession), "source_key", "shard")
        .select("source_key", "blocks", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
    )
    return slots.mapInPandas(place, "source_key long, shard long, slot long, block long")


def _source_key(source: Column) -> Column:
    return F.xxhash64(source, source.isNull())


def _drawn_parts(
    sizes: DataFrame, weights: tuple[float, ...], max_epochs: float, block_words: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the parts of documents that the mix takes.

    A part is what one block holds of a document: doc_id, ``first`` (words before it in the
    document), ``words`` and how many ``times`` the mix takes it.
    """
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    sources = stored(sources.withColumn("source_key", _source_key(F.col("source"))))
    spans = _starts(sizes).where("size > 0").withColumn("source_key", _source_key(F.col("source")))
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    begin = F.greatest("start", F.col("block") * block_words)
    parts = spans.select(
        "doc_id", "source_key", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"),
    ).select(
        "doc_id",
        "source_key",
        "block",
        (begin - F.col("start")).alias("first"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - begin).alias("words"),
    )
    times = drawn_blocks(sources, block_words, seed).groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("times"))
    # Blocks grow with the corpus, but Spark takes them for as few as the sources they come from and would broadcast them.
    return sources, parts.join(times.hint("merge"), ["source_key", "block"]).select("doc_id", "first", "words", "times")


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixed_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes from every document, repeats counted.

    Returns doc_id, size, source_size, target, taken and source. Documents without words
    and sources without words are listed with zeros; an empty input gives an empty
    result. ``doc_id`` must be unique.
    """
    sizes = _sizes(documents)
    sources, parts = _drawn_parts(sizes, weights, max_epochs, block_words, seed)
    taken = parts.groupBy("doc_id").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (
        sizes.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "source")
    )


def mixed_texts(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself, in the columns of ``documents``: one row per copy of a document.

    Copy k holds the words that the mix takes at least k times. A copy of the whole text
    keeps its white space; in others one space parts the words. ``n_chars``, if there is
    such a column, is the new length.
    """
    _, parts = _drawn_parts(_sizes(documents), weights, max_epochs, block_words, seed)
    own, times, split, copy = (unused_name(name, documents.columns) for name in ("parts", "times", "split", "copy"))
    drawn = parts.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias(own), F.max("times").alias(times)
    )
    copies = documents.join(drawn, "doc_id").select(
        *documents.columns, own, words(F.col("text")).alias(split),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times))).alias(copy),
    )
    taken = copies.withColumn(own, F.expr(f"filter({own}, p -> p.times >= {copy})"))
    n = F.aggregate(own, F.lit(0).cast("bigint"), lambda total, part: total + part["words"])
    cut = F.expr(f"array_join(flatten(transform({own}, p -> slice({split}, int(p.first) + 1, int(p.words)))), ' ')")
    mixed = taken.withColumn("text", F.when(n == F.size(split), F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)
