"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Equal sets are one class from the start.
Several independent trees then branch the classes by minwise tokens: at every node one
or two places of the minwise signature are chosen, and classes that agree there go down
together.

Small nodes are compared exhaustively, each within one task: signatures tell which classes
may be linked at all, and those are compared on their full sets. In large nodes every
class is compared with one member, which joins groups of copies at a cost linear in their
size, and the node branches on while it still holds unconnected classes. The first tree
connects most copies; the others look only at what is still apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import slices
from tallyframe.llm.components import connected_components
from tallyframe.llm.storage import stored

PLACES = 128
#: Chance that a tree parts a pair at the threshold before it meets in a small node.
PARTED = 0.35
RECALL = 0.9999
#: Nodes with up to so many classes are compared exhaustively.
SMALL_NODE = 4096
#: Branchings between two looks at the nodes.
STEPS_DOWN = 3
#: Shingles of a group that are laid out in one table.
TOKENS_TOGETHER = 4096
#: Signatures of a pair at the threshold agree in fewer places once in thousands of pairs.
AGREEING_MARGIN = 3.5 / (2 * math.sqrt(PLACES))

_RNG = np.random.default_rng(20240229)
_BYTES = _RNG.integers(0, 2**64, 256, np.uint64)
_MULTIPLIERS = _RNG.integers(0, 2**63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Shingler:
    """Hashes of a text's distinct shingles: ``width`` words each, A to Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, text: bytes | None) -> np.ndarray:
        letters = np.frombuffer(text or b"", np.uint8)
        if len(letters) >= len(self.up):
            self.up, self.down = (_powers(base, 2 * len(letters) + 2) for base in (_BASE, _BASE_INVERSE))
        space = (letters == 32) | ((letters >= 9) & (letters <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        # Rolling sums: a word's hash does not depend on where the word stands.
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_BYTES[_LOWER[letters]] * self.up[: len(letters)], out=sums[1:])
        words = _mixed((sums[ends] - sums[starts]) * self.down[starts])
        width = min(self.width, len(words))
        shingles = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            shingles = _mixed(shingles * _BASE + words[i : i + len(shingles)])
        return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest of the shingles' hashes under PLACES hash functions."""
    lowest = np.full(PLACES, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = (shingles[start : start + 4096, None] * _MULTIPLIERS) >> np.uint64(32)
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return lowest.astype(np.uint32).view(np.int32)


def described_sets(documents: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, and its signature, whole and as low bytes."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in slices(batches):
            sets = [shingler(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(),
                "n_shingles": [len(s) for s in sets],
                "set_a": [int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "set_b": [int(_mixed(s * _BASE).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "signature": (places := [signature(s) for s in sets]),
                "low_bytes": [p.astype(np.uint8).tobytes() for p in places],
            })

    return documents.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInPandas(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>, low_bytes binary"
    )


def full_sets(documents: DataFrame, ids: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``id`` and ``shingles`` of the documents listed in ``ids``."""

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in slices(batches):
            yield pd.DataFrame({
                "id": batch["id"].to_numpy(), "shingles": [shingler(text).view(np.int64) for text in batch["text"]]
            })

    texts = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    return texts.join(ids, "id", "left_semi").mapInPandas(shingled, "id long, shingles array<long>")


def _children(node: Column, signature: Column, percent: int) -> Column:
    """The nodes below ``node``: by one chosen place of the signature, and at times by a second.

    Often enough that of a pair at the threshold, one common path is expected to go on.
    """
    place = lambda salt: F.pmod(F.xxhash64(node, F.lit(salt)), F.lit(PLACES)).cast("int")
    child = lambda salt: F.xxhash64(node, place(salt), F.get(signature, place(salt)))
    both = F.array_distinct(F.array(child("first"), child("second")))
    return F.when(F.pmod(F.xxhash64(node), F.lit(percent)) < 100 - percent, both).otherwise(F.array(child("first")))


def _confirmed(pairs: DataFrame, classes: DataFrame, sets, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    least = PLACES * (percent / 100 - AGREEING_MARGIN)
    side = lambda name: classes.select(
        F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("n_shingles").alias(f"n_{name}")
    )
    agreeing = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    alike = stored(
        pairs.distinct().join(side("a"), "a").join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(agreeing >= least)
        .select("a", "b", "n_a", "n_b")
    )
    if alike.isEmpty():
        return alike.select("a", "b")
    found = stored(sets(alike.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        alike.join(found.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .join(found.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))
        .select("a", "b")
    )


def _groups(pairs: np.ndarray) -> list[np.ndarray]:
    """Places of the rows that ``pairs``, a symmetric table of truth values, connects; single rows are left out."""
    found, waiting = [], pairs.any(axis=1)
    while waiting.any():
        group = np.zeros(len(pairs), bool)
        edge = np.zeros(len(pairs), bool)
        edge[waiting.argmax()] = True
        while edge.any():
            group |= edge
            edge = pairs[edge].any(axis=0) & ~group
        found.append(np.flatnonzero(group))
        waiting &= ~group
    return found


def _likely_groups(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``ids`` of classes in one small node that their signatures may link, if not all are connected yet."""
    least = PLACES * (percent / 100 - AGREEING_MARGIN)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, component, packed in zip(batch["ids"], batch["components"], batch["signatures"], strict=True):
                places = np.frombuffer(b"".join(packed), np.uint8).reshape(len(ids), PLACES)
                alike = np.stack([(places == own).sum(axis=1, dtype=np.int16) for own in places]) >= least
                alike &= component[:, None] != component
                found += [np.sort(ids[group]) for group in _groups(alike)]
            yield pd.DataFrame({"ids": pd.Series(found, dtype=object)})

    low_bytes = classes.select("id", "low_bytes")
    gathered = (
        members.join(low_bytes, "id").groupBy("node").agg(F.collect_list(F.struct("id", "component", "low_bytes")).alias("all"))
        .select(F.col("all.id").alias("ids"), F.col("all.component").alias("components"), F.col("all.low_bytes").alias("signatures"))
    )
    # Trees often meet the same group; it is compared once.
    return gathered.mapInPandas(compare, "ids array<long>").distinct()


def _links_within(groups: DataFrame, sets, percent: int) -> DataFrame:
    """Links (a, b) that connect what full sets connect in each of ``groups`` (ids)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for ids, shingles in zip(batch["ids"], batch["sets"], strict=True):
                sizes = np.array([len(s) for s in shingles])
                tokens, at, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
                owner = np.repeat(np.arange(len(ids)), sizes)
                shared = np.zeros((len(ids), len(ids)), np.float32)
                # Shingles of one class alone are in no intersection; the others are counted in slices.
                column = np.cumsum(count > 1) - 1
                column, owner = column[at][count[at] > 1], owner[count[at] > 1]
                for start in range(0, int((count > 1).sum()), TOKENS_TOGETHER):
                    chosen = (column >= start) & (column < start + TOKENS_TOGETHER)
                    holds = np.zeros((len(ids), TOKENS_TOGETHER), np.float32)
                    holds[owner[chosen], column[chosen] - start] = 1
                    shared += holds @ holds.T
                linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
                np.fill_diagonal(linked, False)
                for group in _groups(linked):
                    links += [(ids[group[0]], ids[other]) for other in group[1:]]
            yield pd.DataFrame(links, columns=["a", "b"])

    listed = stored(groups.withColumn("group", F.xxhash64("ids")))
    members = listed.select("group", F.explode("ids").alias("id"))
    gathered = members.join(sets(members.select("id").distinct()), "id").groupBy("group").agg(
        F.collect_list(F.struct("id", "shingles")).alias("all")
    )
    return gathered.select(F.col("all.id").alias("ids"), F.col("all.shingles").alias("sets")).mapInPandas(
        compare, "a long, b long"
    )


def _with_pivot(large: DataFrame) -> DataFrame:
    """Pairs of every class in a large node with the node's pivot, if they are not connected yet."""
    pivots = large.where("id = pivot").select("node", F.col("component").alias("pivot_component")).distinct()
    return large.join(pivots, "node").where("component != pivot_component").select(
        F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")
    )


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after further links (a, b)."""
    if links.isEmpty():
        return components
    known = components.union(
        links.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(components, "id", "left_anti").select("id", "id")
    )
    at = lambda side: known.select(F.col("id").alias(f"id_{side}"), F.col("component").alias(side))
    between = links.toDF("id_a", "id_b").join(at("a"), "id_a").join(at("b"), "id_b").select("a", "b")
    merged = connected_components(between).select(F.col("id").alias("component"), F.col("component").alias("new"))
    return stored(known.join(merged, "component", "left").select("id", F.coalesce("new", "component").alias("component")))


def _level_down(
    level: DataFrame, classes: DataFrame, components: DataFrame, sets, percent: int
) -> tuple[DataFrame | None, DataFrame]:
    """Compare the nodes of ``level`` (id, node); the nodes below those still open, if any, and the new components."""
    component = F.coalesce("component", "id")
    at = stored(level).join(components, "id", "left").select("node", "id", component.alias("component"))
    # A node whose classes are all connected has no more to tell.
    nodes = (
        at.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by("id", F.xxhash64("node", "id")).alias("pivot"),
        )
        .where("low != high")
    )
    members = stored(at.join(nodes.select("node", "n", "pivot"), "node"))
    large = members.where(F.col("n") > SMALL_NODE)
    links = _links_within(_likely_groups(members.where(F.col("n") <= SMALL_NODE), classes, percent), sets, percent)
    some_large = not large.isEmpty()
    if some_large:
        links = links.union(_confirmed(_with_pivot(large), classes, sets, percent))
    components = _joined(components, stored(links))
    if not some_large:
        return None, components
    now = large.select("node", "id").join(components, "id", "left").select("node", "id", component.alias("component"))
    still_open = now.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    below = now.join(still_open, "node", "left_semi").join(classes.select("id", "signature"), "id").select("id", "signature", "node")
    for _ in range(STEPS_DOWN):
        below = below.withColumn("node", F.explode(_children(F.col("node"), F.col("signature"), percent)))
    return below.select("id", "node"), components


def duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets' Jaccard similarity is ``percent`` or more;
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks that
    document. NULL texts and texts without words are linked with nothing. Equal rows of
    one doc_id count as one document.
    """
    described = stored(described_sets(documents, width, key, text))
    filled = described.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min(F.struct("doc_id", "signature", "low_bytes")).alias("first"))
        .select("set_a", "set_b", "n_shingles", F.col("first.doc_id").alias("id"), "first.signature", "first.low_bytes")
    )
    sets = lambda ids: full_sets(documents, ids, width, key, text)
    trees = math.ceil(math.log(1 - RECALL) / math.log(PARTED))
    components = classes.select("id", F.col("id").alias("component")).limit(0)
    for some in ([0], range(1, trees)):
        roots = F.flatten(F.array(*[_children(F.lit(-1 - tree).cast("bigint"), F.col("signature"), percent) for tree in some]))
        level = classes.select("id", F.explode(roots).alias("node"))
        while level is not None:
            level, components = _level_down(level, classes, components, sets, percent)
    named = classes.join(components, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    grouped = described.drop("signature", "low_bytes").join(named, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
