"""A Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs.

Rows are the leaves of one tree per part, in the order of their key, and the parts' roots
are the leaves of the tree above. A node is the hash of its two children, or of the one
that is left over. Trees are cut into superblocks of consecutive nodes. Going up, each
superblock is reduced on its own, and the few nodes that remain are the next tier. Going
down, each superblock meets in a cogroup the nodes that its proofs need from outside; there
the reduction within it, the proofs and their folding are finished together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.operators.lookup import attach
from tallyframe.operators.ordering import asc
from tallyframe.operators.windows import number_within

#: Levels of a superblock, which holds up to 2 ** SUPERBLOCK_LEVELS nodes.
SUPERBLOCK_LEVELS = 12
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, place long, size long, node string"
#: A path lists the siblings on the way up: LEFT or RIGHT and the hash, or ALONE.
LEFT, RIGHT, ALONE = "<", ">", ""


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value with its length in front, or a dash for NULL."""
    text = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def combined(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_within(size: int, most: int) -> int:
    """Levels that a superblock spans in a tree of ``size`` nodes."""
    return min(most, max(0, size - 1).bit_length())


def reduction(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the ``levels`` levels above them."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([combined(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return found


def path_within(levels: list[list[str]], place: int) -> list[str]:
    """Siblings from the node at ``place`` in the lowest of ``levels`` up to the highest."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append(ALONE if other >= len(level) else (LEFT if other < place else RIGHT) + level[other])
        place >>= 1
    return path


def folded(node: str, path: Sequence[str]) -> str:
    """The root that ``node`` leads to along ``path``."""
    for step in path:
        node = combined(step[1:], node) if step[:1] == LEFT else combined(node, step[1:])
    return node


def _superblock(levels: int) -> Column:
    return F.shiftright("place", levels).alias("block")


def _next_tier(nodes: DataFrame, levels: int) -> DataFrame:
    """The node above every superblock of ``nodes``."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size, place = int(block["size"].iloc[0]), int(block["place"].iloc[0])
        own = levels_within(size, levels)
        [top] = reduction(block["node"].tolist(), own)[-1]
        return pd.DataFrame({"tree": block["tree"][:1], "place": [place >> levels], "size": [-(-size >> own) if own else size], "node": [top]})

    return nodes.groupBy("tree", _superblock(levels)).applyInPandas(reduce, NODE)


def tiers_of(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (tree, place, size, node) and every tier above, up to one node per tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tiers.append(stored(_next_tier(tiers[-1].select("tree", "place", "size", "node"), levels)))
    return tiers


def _with_paths(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """``path`` to the root for all ``nodes``; ``outer`` (tree, place, path) has it for the tier above."""

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        within = reduction(block["node"].tolist(), levels_within(int(block["size"].iloc[0]), levels))
        outside = list(above["path"].iloc[0])
        return pd.DataFrame({
            "tree": block["tree"], "place": block["place"], "path": [path_within(within, i) + outside for i in range(len(block))]
        })

    return stored(
        nodes.select("tree", "place", "size", "node").groupBy("tree", _superblock(levels))
        .cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, "tree long, place long, path array<string>")
    )


def manifest(
    rows: DataFrame,
    columns: Sequence[str] = COLUMNS,
    key: str = "doc_id",
    part: str = "lang",
    found: Mapping[str, Column] | None = None,
    levels: int = SUPERBLOCK_LEVELS,
) -> DataFrame:
    """Leaf, root and proof of every row, and whether the row as found now still belongs.

    Returns ``key``, leaf, subroot (its part's root), root, proof_sha256 (the hash of its
    siblings up to the root), folded_root and verified. ``found`` gives the values that
    some of the ``columns`` have now; by default nothing has changed. A NULL key or part
    comes first, and equal rows are leaves of their own. An empty table gives an empty
    result.
    """
    own = [F.col(f"`{c}`") for c in columns]
    now = [(found or {}).get(c, F.col(f"`{c}`")) for c in columns]
    leaf, leaf_now = leaf_hash(own), leaf_hash(now) if found else F.lit(None).cast("string")
    leaves = stored(rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{part}`").alias("part"), leaf.alias("node"), leaf_now.alias("now")))
    sizes = stored(leaves.groupBy("part").agg(F.count(F.lit(1)).alias("size")))
    trees = stored(
        number_within(sizes, [], [asc("part", nulls_first=True)], "tree").select("part", "size", (F.col("tree") - 1).alias("tree"))
    )
    placed = stored(
        attach(number_within(leaves, ["part"], [asc("key", nulls_first=True), asc("node")], "place"), trees, ["part"])
        .select("tree", (F.col("place") - 1).alias("place"), "size", "node", "now", F.col("key").cast("string").alias("key"))
    )
    tiers = tiers_of(placed, levels)
    parts = tiers[-1].select("tree", F.col("node").alias("subroot"))
    # The parts' roots are one more tree, whose places are the numbers of the parts.
    above = tiers_of(
        stored(tiers[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("bigint").alias("size"), "node")),
        levels,
    )
    paths = above[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    for nodes in reversed(above[:-1]):
        paths = _with_paths(nodes, paths, levels)
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path")
    for nodes in reversed(tiers[1:-1]):
        paths = _with_paths(nodes, paths, levels)
    top = above[-1].first()
    root = top["node"] if top else None
    outer = attach(paths, parts, ["tree"], how="inner")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        within = reduction(block["node"].tolist(), levels_within(int(block["size"].iloc[0]), levels))
        outside = list(above["path"].iloc[0])
        proofs, ends, ends_of = [], [], {}
        for i, (node, now) in enumerate(zip(block["node"], block["now"], strict=True)):
            inside = path_within(within, i)
            proofs.append(combined(*(step[1:] for step in (*inside, *outside))))
            # Sound rows all reach the superblock's own top, whose way up is folded once.
            reached = folded(now or node, inside)
            if reached not in ends_of:
                ends_of[reached] = folded(reached, outside)
            ends.append(ends_of[reached])
        return pd.DataFrame({
            "key": block["key"], "leaf": block["node"], "subroot": above["subroot"].iloc[0], "proof_sha256": proofs, "folded_root": ends
        })

    finished = placed.groupBy("tree", _superblock(levels)).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        finish, "key string, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return finished.select(
        F.col("key").cast(rows.schema[key].dataType).alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256",
        "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
