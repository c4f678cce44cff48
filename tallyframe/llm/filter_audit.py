"""How filters interact: what each one removes in every order in which they can run.

A document's fate depends only on the set of filters that it fails, so documents are
counted once per such set and every order follows from those counts.

One filter, the one for repeated texts, looks at the whole table. A counting Bloom sketch
keeps most texts out of its way: tasks count hashed texts in small counters, the counters
are added up, and a text with a counter at one is certainly unique. Only the others are
shuffled in full, to find the smallest id of each text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.words import words
from tallyframe.operators.lookup import fits_broadcast

#: Counters in the sketch for each text of the table, and how many of them a text uses.
COUNTERS_PER_TEXT = 16
TEXT_COUNTERS = 3
#: Counters are kept in words of 64; so many words are added up together.
GROUP_WORDS = 1 << 16
#: Up to so many words with a counter above one the sketch goes to every task.
MAX_BROADCAST_WORDS = 1_000_000
#: The filter for texts that a smaller doc_id has too.
REPEATED = "E"


def text_filters() -> dict[str, Column]:
    """Failure conditions by letter, over ``text``, its ``words`` and their number ``n_words``."""
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.col("n_words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.col("n_words"),
        "C": 100 * capitals > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def _counter_bits() -> Column:
    """The counters of a text within its word, as bits, from its ``hash``."""
    bit = lambda i: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {58 - 6 * i}) & 63 as int))")
    bits = bit(0)
    for i in range(1, TEXT_COUNTERS):
        bits = bits.bitwiseOR(bit(i))
    return bits


def repeated_counters(hashes: DataFrame, n_words: int) -> DataFrame:
    """Words of the merged sketch over ``hashes`` (hash): ``word`` and the bits of its counters above one.

    Words without such a counter are left out. Every batch of hashes is counted on its own;
    then the counts are added.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = batch["hash"].to_numpy()
            word, high = np.mod(value, n_words), value.view(np.uint64)
            bits = np.stack([(high >> np.uint64(58 - 6 * i)) & np.uint64(63) for i in range(TEXT_COUNTERS)], 1)
            bits = np.sort(bits.astype(np.int64), axis=1)
            # A text whose counters coincide counts in them once.
            own = np.diff(bits, axis=1, prepend=-1) > 0
            counters, counts = np.unique((word[:, None] * 64 + bits)[own], return_counts=True)
            groups, starts = np.unique(counters // (64 * GROUP_WORDS), return_index=True)
            ends = [*starts[1:], len(counters)]
            yield pd.DataFrame({
                "part": groups,
                "counters": [counters[a:b].tobytes() for a, b in zip(starts, ends, strict=False)],
                "counts": [np.minimum(counts[a:b], 2).astype(np.uint8).tobytes() for a, b in zip(starts, ends, strict=False)],
            })

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        counters = np.frombuffer(b"".join(parts["counters"]), np.int64)
        distinct, at = np.unique(counters, return_inverse=True)
        above = distinct[np.bincount(at, np.frombuffer(b"".join(parts["counts"]), np.uint8)) > 1]
        found, starts = np.unique(above // 64, return_index=True)
        bits = np.uint64(1) << (above % 64).astype(np.uint64)
        merged = np.bitwise_or.reduceat(bits, starts) if len(found) else bits
        return pd.DataFrame({"word": found, "above": merged.view(np.int64)})

    counted = hashes.select("hash").mapInPandas(count, "part long, counters binary, counts binary")
    return counted.groupBy("part").applyInPandas(add, "word long, above long")


def filter_sets(
    documents: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, part: str = "lang"
) -> DataFrame:
    """Documents by ``part`` and the set of filters they fail: ``fails``, n, good and toxic.

    ``fails`` lists the letters in order. A NULL part counts as the empty string and a NULL
    text as empty. A document without a doc_id neither repeats another nor is repeated.
    """
    filters = text_filters() if filters is None else filters
    texts = documents.select(
        F.col("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    text_hash = F.xxhash64("text").alias("hash")
    split = texts.select("doc_id", "part", "text", text_hash, words(F.col("text")).alias("words"))
    fails = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in filters.items()])
    measured = stored(
        split.withColumn("n_words", F.size("words")).select("doc_id", "part", "hash", fails.alias("fails"))
    )
    n_words = max(1, measured.count() * COUNTERS_PER_TEXT // 64)
    sketch = stored(repeated_counters(measured, n_words))
    if fits_broadcast(sketch, MAX_BROADCAST_WORDS):
        sketch = F.broadcast(sketch)
    bits = _counter_bits()
    # Without all of its counters above one, a text is certainly unique.
    possible = lambda rows: (
        rows.where("doc_id is not null").withColumn("word", F.pmod("hash", F.lit(n_words))).join(sketch, "word")
        .where(F.col("above").bitwiseAND(bits) == bits)
    )
    first = (
        possible(texts.select("doc_id", "text", text_hash)).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", text_hash).distinct()
    )
    repeated = stored(possible(measured).select("doc_id", "hash").distinct().join(first, ["doc_id", "hash"], "left_anti"))
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    letter = F.when(F.col("repeats"), REPEATED).otherwise("")
    return (
        measured.join(repeated.withColumn("repeats", F.lit(True)), ["doc_id", "hash"], "left")
        .join(marked, "doc_id", "left")
        .groupBy("part", F.concat("fails", letter).alias("fails"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def order_report(sets: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order of ``letters``, per part.

    ``sets`` is what ``filter_sets`` returns. ``shapley`` is the sum of what a filter removes
    over all orders; divided by their number it is the filter's Shapley value.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = (
        sets.withColumn("filter_order", F.explode(orders))
        .select("*", F.posexplode(F.split("filter_order", "")).alias("before", "filter"))
    )
    failed = F.col("fails").contains(F.col("filter"))
    earlier = F.expr("translate(fails, left(filter_order, before), '') != fails")
    total = lambda value, where: F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0)).cast("bigint")
    counted = steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step"), "filter").agg(
        total("n", ~failed & ~earlier).alias("kept"),
        total("n", failed & ~earlier).alias("removed"),
        total("n", failed & earlier).alias("redundant"),
        total("n", F.col("fails") == F.col("filter")).alias("unique_fails"),
        total("good", failed & ~earlier).alias("good_lost"),
        total("toxic", failed & ~earlier).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return counted.withColumn("shapley", shapley).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
        "filter",
    )


def audited_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The report over all orders of the text filters and the one for repeated texts.

    An empty table gives an empty result.
    """
    filters = text_filters()
    return order_report(stored(filter_sets(documents, labels, filters)), "".join(filters) + REPEATED)
