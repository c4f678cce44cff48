"""Quality rules: word-level checks of each document, and lines that a host repeats.

A line that many different documents of one host carry is boilerplate. Lines are
normalised and hashed, the documents that hold each are counted per host, and lines
above the limit are taken out. A document that loses most of its text this way is
rejected.

Copies do not make a line boilerplate: exact copies count as one document, and one whose
own lines only vary lines that its host repeats (a near copy) does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.words import words
from tallyframe.operators.lookup import fits_broadcast

LINE_PADDING = " \t\x0b\x0c\r"
#: Up to so many different repeated windows are looked up one by one.
FEW_REPEATED = 8
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: More different documents than this make a host's line boilerplate.
MAX_LINE_DOCUMENTS = 20
#: A document that keeps a smaller share of its text is depleted.
MIN_KEPT_PERCENT = 40
#: Documents with a larger share of repeated lines may be near copies.
MAX_REPEATED_SHARE = 0.25
#: Up to so many repeated lines go to every task; more are joined by a shuffle.
MAX_BROADCAST_LINES = 1_000_000


def _with_repeated_places(texts: DataFrame) -> DataFrame:
    """Add ``places``: where (from 0, ascending) the repeated three-word windows of ``words`` start.

    Windows are compared by 64-bit hash, and sorting brings equal ones together. When
    few different windows repeat, their places are looked up directly; otherwise hashes
    are sorted with their places, which keeps the cost near linear for any text.
    """
    found = texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = F.zip_with(
        F.zip_with("hashes", F.slice("hashes", 2, F.size("words")), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1))),
        F.slice("hashes", 3, F.size("words")),
        lambda ab, c: ab.bitwiseXOR(F.shiftleft(c, 2)),
    )
    # The last two words start no window; NULLs mark them.
    found = found.withColumn("hashes", F.filter(windows, lambda h: h.isNotNull())).withColumn("sorted", F.sort_array("hashes"))
    found = found.withColumn("repeated", F.filter("sorted", lambda h, k: F.get("sorted", k + 1) == h)).drop("sorted")
    looked_up = F.filter(
        F.transform("hashes", lambda h, i: F.when(F.array_contains("repeated", h), i)), lambda i: i.isNotNull()
    )
    pairs = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("pairs", F.when(F.size("repeated") > FEW_REPEATED, pairs))
    same = lambda x, k: F.coalesce(F.get("pairs", k)["h"] == x["h"], F.lit(False))
    by_sorting = F.sort_array(
        F.transform(F.filter("pairs", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
    )
    places = (
        F.when(F.size("repeated") == 0, F.array().cast("array<int>"))
        .when(F.size("repeated") <= FEW_REPEATED, looked_up)
        .otherwise(by_sorting)
    )
    return found.withColumn("places", places).drop("hashes", "repeated", "pairs")


def document_measures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    NULL and empty texts measure zero throughout. Any length of text is measured whole.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        F.col(key).alias("doc_id"),
        words(content).alias("words"),
        F.filter(F.split(content, "\n"), lambda line: F.length(F.btrim(line, F.lit(LINE_PADDING))) > 0).alias("lines"),
        F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
    )
    measured = split.select(
        "doc_id",
        "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    # A window covers three words, or those up to the next repeated window's start.
    covered = F.transform(
        "places", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - i, F.lit(3)))
    )
    total = F.aggregate(covered, F.lit(0), lambda so_far, n: so_far + n)
    return (
        _with_repeated_places(measured)
        .withColumn("n_repeat_words", total.cast("bigint"))
        .drop("places", "words")
    )


def _repeated(lines: DataFrame, max_documents: int) -> DataFrame:
    """The lines that more than ``max_documents`` different texts hold."""
    held = lines.select("line", "content").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("different"))
    found = stored(held.where(F.col("different") > max_documents).select("line"))
    return F.broadcast(found) if fits_broadcast(found, MAX_BROADCAST_LINES) else found


def _without_own_text(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """doc_id of those ``documents`` (doc_id, host, text) that say little of their own.

    They have no line besides ``repeated`` ones, or at least half of the word pairs in
    their other lines also stand in repeated lines of the host.
    """
    line = documents.select("doc_id", "host", F.explode(F.split(F.lower("text"), "\n")).alias("text")).select(
        "doc_id", "host", F.btrim("text", F.lit(LINE_PADDING)).alias("text")
    )
    split = line.where("text != ''").select(
        "doc_id", "host", F.xxhash64("host", F.xxhash64("text")).alias("line"), words(F.col("text")).alias("words")
    )
    following = F.slice("words", 2, F.size("words"))
    pairs = F.zip_with("words", following, lambda a, b: F.when(b.isNotNull(), F.xxhash64("host", F.xxhash64(a, b))))
    lines = stored(split.select("doc_id", "line", F.filter(pairs, lambda pair: pair.isNotNull()).alias("pairs")))
    # A repeated line has the same pairs wherever it stands.
    known = lines.groupBy("line").agg(F.first("pairs").alias("pairs")).join(repeated, "line", "left_semi")
    known = known.select(F.explode("pairs").alias("pair")).distinct().withColumn("known", F.lit(1))
    own = (
        lines.join(repeated, "line", "left_anti").select("doc_id", F.explode("pairs").alias("pair")).join(known, "pair", "left")
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.count("known").alias("known"))
        .where(2 * F.col("known") < F.col("n"))
    )
    return documents.select("doc_id").join(own, "doc_id", "left_anti")


def boilerplate_share(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_LINE_DOCUMENTS,
) -> DataFrame:
    """``removed_chars`` per document that has boilerplate lines of its host; others are absent.

    A NULL host counts as a host of its own. Lines are compared in lower case without
    outer white space. Of several rows of one document the longest removal counts.
    """
    texts = documents.select(
        F.col(key).alias("doc_id"), F.xxhash64(F.col(host), F.col(host).isNull()).alias("host"), F.col(text).alias("text")
    )
    trimmed = F.transform(F.split(F.lower("text"), "\n"), lambda line: F.btrim(line, F.lit(LINE_PADDING)))
    lines = texts.select(
        "doc_id",
        "host",
        F.transform(
            F.filter(trimmed, lambda line: line != ""),
            lambda line: F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("chars")),
        ).alias("lines"),
    )
    each = stored(
        lines.withColumn("row", F.monotonically_increasing_id()).select(
            "doc_id",
            "row",
            "host",
            F.xxhash64("lines.hash").alias("content"),
            F.aggregate("lines.chars", F.lit(0), lambda so_far, n: so_far + n).alias("all_chars"),
            F.explode("lines").alias("line"),
        ).select("doc_id", "row", "content", "all_chars", F.xxhash64("host", "line.hash").alias("line"), "line.chars")
    )
    repeated = _repeated(each, max_documents)
    held = stored(each.join(repeated, "line"))
    share = F.sum("chars") / F.first("all_chars")
    alike = stored(held.groupBy("doc_id", "row").agg(share.alias("share")).where(F.col("share") > MAX_REPEATED_SHARE).select("doc_id").distinct())
    copies = _without_own_text(texts.join(alike, "doc_id", "left_semi"), repeated)
    boilerplate = _repeated(held.join(copies, "doc_id", "left_anti"), max_documents)
    removed = held.join(boilerplate, "line").groupBy("doc_id", "row").agg(F.sum("chars").alias("removed_chars"))
    return removed.groupBy("doc_id").agg(F.max("removed_chars").alias("removed_chars"))


def judged_documents(documents: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed`` and the final verdict ``kept``.

    A document fails the base rules with fewer than 50 words or when over half of its
    words lie in repeated three-word windows. It is also rejected when boilerplate lines
    leave less than 40 % of its text.
    """
    # Written out, so that no later filter computes the measures a second time.
    measured = stored(document_measures(documents))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    removed = F.coalesce("removed_chars", F.lit(0))
    # Words and the single characters between them: the length of the text without padding.
    depleted = 100 * removed > (100 - MIN_KEPT_PERCENT) * (F.col("word_chars") + F.col("n_words"))
    return (
        measured.join(boilerplate_share(documents), "doc_id", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .withColumn("removed_chars", removed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "removed_chars",
        )
    )
