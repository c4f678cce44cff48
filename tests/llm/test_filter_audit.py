"""The filter report against filters run one after the other, and the sketch against exact counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tallyframe.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, part string, hash long"
LABELS = "doc_id long, quality int, toxic int"


def brute_force(rows, labels):
    """Counts by part, order and step, from running every order on every document."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = []
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        fails.append((lang or "", {k for k, v in failed.items() if v}, *labels.get(doc_id, (0, 0))))
    found = {}
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                failing = sum(letter in f[1] for f in fails if f[0] == part)
                alone = sum(f[1] == {letter} for f in fails if f[0] == part)
                found[part, order, step] = [
                    len(left), len(gone), failing - len(gone), alone, sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone)
                ]
    shapley = Counter()
    for (part, order, step), counts in found.items():
        shapley[part, order[step - 1]] += counts[1]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_report_matches_running_every_order(spark):
    rng = random.Random(3)
    text = lambda n, letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    texts = [text(rng.choice([3, 99, 100, 150]), rng.choice(["abcdefgh", "ab", "abcdeFGH", "abcdefg#"])) for _ in range(60)]
    texts += [None, "", " \n ", "word " * 30_000, "é" * 50]
    rows = [(i, rng.choice(texts), rng.choice(["x", "y", None, ""]), "clash", 1) for i in range(300)]
    rows += [(None, texts[0], "x", None, None), (7, rows[7][1], "x", None, None), (8, "another text of a repeated id", "y", None, None)]
    labels = {i: (rng.choice([0, 1]), rng.choice([0, 1])) for i in range(0, 300, 3)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None), (None, 1, 1)], LABELS)
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    found = filter_audit.audited_filters(documents, table).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:10] for r in found} == brute_force(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_sketch_clears_no_repeated_text(spark):
    hashes = [(i * 0x9E3779B97F4A7C15 % 2**64 - 2**63,) for i in range(5000)]
    repeated = hashes[:500]
    table = spark.createDataFrame(hashes + repeated + hashes[:1] * 1000, "hash long").repartition(7)
    sketch = filter_audit.repeated_counters(table, 5000 * 16 // 64)
    bits = filter_audit._counter_bits()
    possible = (
        table.distinct().withColumn("word", F.pmod("hash", F.lit(5000 * 16 // 64))).join(sketch, "word")
        .where(F.col("above").bitwiseAND(bits) == bits)
    )
    found = {r.hash for r in possible.collect()}
    assert {h for h, in repeated} <= found and len(found) < 500 + 0.1 * 4500


def test_empty_tables(spark):
    assert filter_audit.audited_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0
