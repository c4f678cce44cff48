"""Approximate nearest neighbours by inner product on a neighbour graph.

NN-descent finds near vectors among the neighbours of neighbours. Vectors are dealt twice, by
two random-projection trees that are fitted on a bounded sample. Groups of the first tree
link every vector with its nearest ones there, which the second tree has dealt over its
blocks. A query starts from its own links, follows those of the best vectors that it knows,
and is compared with every vector of the blocks to which they lead. This repeats until hardly
any query is led to a new block.

Only queries travel from block to block. Of all other vectors a round sends one copy, and
what it keeps of them are the numbers of a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import slices
from tallyframe.llm.storage import stored
from tallyframe.operators.windows import slice_count

#: Vectors that are linked among each other, and the fewest in a block.
BLOCK_VECTORS = 2048
#: A table has this many blocks, more when they would hold over LARGE_BLOCK vectors.
BLOCKS = 16
LARGE_BLOCK = 131_072
#: Vectors on which the trees are fitted, and how many of them a leaf has at least.
SAMPLE, LEAF_SAMPLE = 16_384, 16
#: Links of every vector.
NEIGHBOURS = 8
#: The search ends when a smaller share of all visits to blocks would be new.
STILL_NEW = 0.02
#: Scores that are computed at once.
SCORED_TOGETHER = 4_000_000
#: Scores of which only the best one is looked at first.
GROUPED = 32
#: Rounding of a product, as a share of both vectors' lengths, in the precision of the table.
ROUNDING = 1e-5


class Tree:
    """Halves vectors again and again, each time across the line between two of the sample."""

    def __init__(self, sample: np.ndarray, leaves: float, seed: int):
        self.depth = max(0, int(np.ceil(np.log2(max(1.0, min(leaves, len(sample) / LEAF_SAMPLE))))))
        rng = np.random.default_rng(seed)
        self.normals = np.zeros((2**self.depth - 1, sample.shape[1]), sample.dtype)
        self.middles = np.zeros(len(self.normals), sample.dtype)
        parts = [np.arange(len(sample))]
        for node in range(len(self.normals)):
            part = parts[node]
            if len(part):
                one, other = sample[rng.choice(part, 2)]
                self.normals[node] = one - other if (one != other).any() else rng.normal(size=len(one))
            along = sample[part] @ self.normals[node]
            self.middles[node] = np.median(along) if len(part) else 0
            parts += [part[along <= self.middles[node]], part[along > self.middles[node]]]

    def leaf(self, matrix: np.ndarray) -> np.ndarray:
        node = np.zeros(len(matrix), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", matrix, self.normals[node]) > self.middles[node])
        return node - len(self.normals)


def _best(matrix: np.ndarray, ids: np.ndarray, asking: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
    """The ``k`` best rows of ``matrix`` for every vector in ``asking``, as far as they reach its floor.

    Returns the places of both, best first, and their products in double precision, ties to
    the smaller id. Rows with the id in ``own`` are left out.
    """
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix).max(initial=0)) * np.sqrt(np.einsum("ij,ij->i", asking, asking))
    found = []
    step = max(1, SCORED_TOGETHER // max(1, len(matrix)))
    for at in range(0, len(asking), step):
        part = slice(at, at + step)
        scores = asking[part] @ matrix.T
        # The best of k + 1 groups bound what the best k can be, a row's own vector left out.
        width = len(matrix) // GROUPED
        lowest = floor[part]
        if width > k:
            tops = scores[:, : GROUPED * width].reshape(len(scores), GROUPED, width).max(axis=1)
            lowest = np.maximum(lowest, np.partition(tops, width - k - 1, axis=1)[:, width - k - 1])
        who, place = np.divmod(np.flatnonzero(scores >= (lowest - ROUNDING * lengths[part])[:, None].astype(scores.dtype)), len(matrix))
        who += at
        other = ids[place] != own[who]
        who, place = who[other], place[other]
        exact = np.einsum("ij,ij->i", asking[who].astype(np.float64), matrix[place].astype(np.float64))
        order = np.lexsort((ids[place], -exact, who))
        who, place, exact = who[order], place[order], exact[order]
        first = np.arange(len(who)) - np.searchsorted(who, who) < k
        found.append((who[first], place[first], exact[first]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _linked(rows: pd.DataFrame, k: int, normal: np.ndarray) -> pd.DataFrame:
    """Blocks of every row and of its nearest rows; for queries also the ``k`` nearest and the last one's score."""
    rows = rows.iloc[np.argsort(np.stack(rows["vector"]) @ normal, kind="stable")]
    linked = []
    for part in np.array_split(np.arange(len(rows)), -(-len(rows) // BLOCK_VECTORS)):
        group = rows.iloc[part]
        matrix, ids, blocks = np.stack(group["vector"]), group["vec_id"].to_numpy(), group["block"].to_numpy()
        lowest = np.full(len(group), -np.inf, matrix.dtype)
        who, place, _ = _best(matrix, ids, matrix, ids, lowest, NEIGHBOURS)
        near = np.split(blocks[place], np.searchsorted(who, np.arange(1, len(group))))
        asks = np.flatnonzero(group["asks"])
        guides, floors = [None] * len(group), np.full(len(group), -np.inf)
        if len(asks):
            who, place, score = _best(matrix, ids, matrix[asks], ids[asks], lowest[asks], k)
            ends = np.searchsorted(who, np.arange(len(asks) + 1))
            for i, start, end in zip(asks, ends, ends[1:]):
                guides[i] = [ids[i], *ids[place[start:end]]]
                floors[i] = score[end - 1] if end - start == k else -np.inf
        linked.append(pd.DataFrame({
            "vec_id": ids, "blocks": [np.unique([own, *others]) for own, others in zip(blocks, near, strict=True)],
            "guides": guides, "floor": floors,
        }))
    return pd.concat(linked)


def _compared(vectors: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of a block for every query that visits it, as far as they reach its floor."""

    def compare(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        matrix, ids, queries = np.stack(block["vector"]), block["vec_id"].to_numpy(), asking["query_id"].to_numpy()
        who, place, score = _best(matrix, ids, np.stack(asking["vector"]), queries, asking["floor"].to_numpy(), k)
        return pd.DataFrame({"query_id": queries[who], "vec_id": ids[place], "score": score})

    # A stated number keeps Spark from merging all blocks into a few tasks.
    dealt = (rows.repartition(slice_count(rows.sparkSession), "block").groupBy("block") for rows in (vectors, visits))
    return next(dealt).cogroup(next(dealt)).applyInPandas(compare, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: str, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every row that meets ``queries``, itself left out.

    Returns query_id, rank, vec_id and score (the inner product in double precision),
    ties to the smaller id. Rows whose vector is NULL, zero, of unusual length or holds a
    NULL or non-finite component take no part. ``vectors`` is read several times.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(sound & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks")
    )
    length = usable.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    usable = usable.where(F.size("vector") == length).withColumn("same", F.xxhash64("vector"))
    # Of equal vectors a result can hold no more than the first k, besides the query.
    numbered = usable.select("same", "vec_id").withColumn("n", F.expr("row_number() over (partition by same order by vec_id)"))
    crowded = stored(numbered.where(F.col("n") == k + 1).select("same", F.col("vec_id").alias("last")))
    searched = usable.join(crowded, "same", "left").withColumn("found", F.expr("last is null or vec_id <= last")).where("found or asks")

    total = searched.count()
    sampled = searched.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total))) < SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(sampled) if len(sampled) else np.zeros((0, length), np.float32)
    first = Tree(sample, total / BLOCK_VECTORS, 1)
    second = Tree(sample, max(min(total / BLOCK_VECTORS, BLOCKS), total / LARGE_BLOCK), 2)
    normal = np.random.default_rng(3).normal(size=length)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 5000):
            matrix = np.stack(batch["vector"])
            yield batch.assign(group=first.leaf(matrix), block=second.leaf(matrix))

    kind = usable.schema["vector"].dataType.simpleString()
    dealt = searched.select("vec_id", "vector", "asks", "found").mapInPandas(
        deal, f"vec_id long, vector {kind}, asks boolean, found boolean, group long, block int"
    )
    graph = stored(
        dealt.select("vec_id", "vector", "asks", "group", "block").repartition(slice_count(vectors.sparkSession), "group")
        .groupBy("group").applyInPandas(
            lambda rows: _linked(rows, k, normal), "vec_id long, blocks array<int>, guides array<long>, floor double"
        )
    )
    asking = usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    state = graph.where("guides is not null").select(
        F.col("vec_id").alias("query_id"), "guides", "floor", F.array().cast("array<int>").alias("visited")
    ).dropDuplicates(["query_id"])
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    best = graph.where("false").select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("floor").alias("score"))
    rounds: list[DataFrame] = []
    while True:
        led = state.select("query_id", F.explode("guides").alias("vec_id")).join(graph.select("vec_id", "blocks"), "vec_id")
        led = led.groupBy("query_id").agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("led"))
        state = stored(state.join(led, "query_id").select(
            "query_id", "floor", "visited", F.array_except("led", "visited").alias("next")
        ))
        new, visited = state.agg(F.sum(F.size("next")), F.sum(F.size("visited"))).first()
        if (new or 0) <= STILL_NEW * (visited or 0):
            return best
        visits = state.join(asking, "query_id").select("query_id", "floor", "vector", F.explode("next").alias("block"))
        rounds.append(stored(_compared(dealt.where("found").select("vec_id", "vector", "block"), visits, k)))
        best = reduce(DataFrame.union, rounds).withColumn("rank", rank).where(F.col("rank") <= k)
        best = best.select("query_id", "rank", "vec_id", "score")
        known = best.groupBy("query_id").agg(
            F.collect_list("vec_id").alias("guides"), F.when(F.count("score") == k, F.min("score")).alias("last")
        )
        state = state.join(known, "query_id", "left").select(
            "query_id", F.coalesce("guides", F.array().cast("array<bigint>")).alias("guides"),
            F.greatest("floor", "last").alias("floor"), F.array_union("visited", "next").alias("visited"),
        )
