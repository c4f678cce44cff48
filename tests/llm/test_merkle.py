"""Merkle manifest against a tree built in one piece, for odd rows and several tiers."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and, for each of them, its siblings on the way there."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes) - 1, 2):
            for a, b in ((at, at + 1), (at + 1, at)):
                for i in groups[a]:
                    siblings[i].append((b < a, nodes[b]))
        for i in groups[-1] if len(nodes) % 2 else []:
            siblings[i].append(None)
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def brute_force(rows, altered):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(*r[:5]))):
        parts.setdefault(row[2], []).append(row)
    langs = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(*r[:5]) for r in parts[lang]]) for lang in langs}
    root, outer = tree([trees[lang][0] for lang in langs])
    for lang, above in zip(langs, outer, strict=True):
        for row, inner in zip(parts[lang], trees[lang][1], strict=True):
            path = inner + above
            node = leaf(*row[:3], row[3] + 1, row[4]) if row[0] in altered and row[3] is not None else leaf(*row[:5])
            for step in path:
                node = digest(node) if step is None else digest(step[1], node) if step[0] else digest(node, step[1])
            proof = digest(*(step[1] for step in path if step))
            yield row[0], leaf(*row[:5]), trees[lang][0], root, proof, node, node == root


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_matches_a_tree_in_one_piece(spark, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice("st"), rng.choice(["de", "en", "en", "en", None, "é"]), rng.choice([None, 5]), f"text {i}", "n", 1) for i in range(90)]
    rows += [(None, None, None, None, None, None, None), (2**60 + 1, "", "one leaf", 1, "long " * 20_000, None, None), (3, "s", "en", 1, "", None, None)]
    rows += [rows[5]] * 2
    altered = {i for i in range(90) if i % 7 == 0}
    found = {"n_chars": F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}

    result = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), found=found, levels=levels)
    assert sorted(map(repr, map(tuple, result.collect()))) == sorted(map(repr, brute_force(rows, altered)))


def test_small_trees_and_empty_tables(spark):
    one = [(1, "s", "x", 3, "abc", None, None)]
    [row] = merkle.manifest(spark.createDataFrame(one, SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == leaf(*one[0][:5]) and row.verified and row.proof_sha256 == digest()
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
