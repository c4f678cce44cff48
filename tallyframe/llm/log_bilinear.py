"""Scoring texts with a log-bilinear language model.

The model predicts a token from the two before it: their vectors are added and
multiplied with the vectors of all words. Frequent words have vectors of their own, more
of them the larger the corpus; the rest share vectors by their last letters and divide
their probability by frequency. Words fall into classes of similar frequency, and a
prediction is that of a class times that of a word in it, so normalising takes two short
matrix products instead of one over all words.

The vectors are learned from every training text by noise-contrastive estimation in
numpy. Tasks learn from their own texts side by side, starting from the same vectors,
which are then averaged; this repeats with ever larger parts of the texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import ROWS, slices
from tallyframe.llm.language_id import fold
from tallyframe.llm.storage import stored

#: Vectors that words without one of their own share, by their last two bytes.
ENDINGS = 64
#: Most frequent words that every task looks up besides those with vectors; the others are joined.
LOOKED_UP = 200_000
#: Numbers in a vector; the last one is the bias of a predicted word or class.
DIMENSIONS = 25
#: Noise words for every real one.
NOISE = 2
#: Tokens in a learning step, in a matrix product, and scored together.
STEP_TOKENS = 2048
PRODUCT_TOKENS = 2048
SCORED_TOGETHER = 65_536
RATE = 0.3
#: Rows of long matrices that are multiplied at once.
PIECE = 256
#: Scores whose exponentials still add up in single precision.
LARGE = 60
#: Percent of the texts after which the tasks' vectors are averaged. The first parts are
#: small because vectors learned apart from scratch do not fit together.
AVERAGED_AT = (4, 20, 100)
#: Vectors that are averaged in one piece.
BLOCK = 1024
#: Tokens that a counting task holds before it passes on their counts.
COUNTED_TOGETHER = 2_000_000


def own_vectors(train_tokens: int) -> int:
    """How many words get a vector: about 10,000 for 80 million tokens, 1.5 million for 100 TB."""
    return int(8 * train_tokens**0.4)


def tokens_of(texts: Iterable[str | None]) -> pa.Array:
    """Words between ASCII white space, A to Z in lower case, then an empty word for the end, of each text."""
    # The space at the end leaves one empty word behind the last one.
    spaced = pa.array([(text or "") + " " for text in texts], pa.large_string())
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(spaced)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all texts, each text's end included as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Array] = []

        def passed_on() -> pa.RecordBatch:
            words, n = pc.value_counts(pa.chunked_array(found)).flatten()
            found.clear()
            return pa.record_batch({"word": words.cast(pa.string()), "n": n})

        for batch in batches:
            for start in range(0, len(batch), ROWS):
                found.append(tokens_of(batch["text"][start : start + ROWS].to_pylist()).flatten())
                if sum(map(len, found)) > COUNTED_TOGETHER:
                    yield passed_on()
        if found:
            yield passed_on()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("c"))


def ending(word: str) -> int:
    return zlib.crc32(word.encode()[-2:]) % ENDINGS


@dataclass
class Tokens:
    """The tokens of some texts, one text after the other; the last of each is its end."""

    #: Distinct words with their positions (-1: not looked up) and items, and each token's place among them.
    words: np.ndarray
    positions: np.ndarray
    items: np.ndarray
    places: np.ndarray
    #: Where each text starts.
    starts: np.ndarray


@dataclass
class Vocabulary:
    """The words that tasks look up, and the items that the model predicts.

    An item is the end of a text, a word with its own vector, or all words of an ending
    without one. Items are numbered from the most frequent on.
    """

    position: dict[str, int]
    counts: np.ndarray
    items: np.ndarray
    endings: np.ndarray
    end: int
    #: Occurrences of each item's words, one more for every word and for words never seen.
    sizes: np.ndarray

    def encode(self, texts: Iterable[str | None]) -> Tokens:
        tokens = tokens_of(texts)
        coded = tokens.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        positions = np.fromiter(map(self.position.get, words, repeat(-1)), np.int64, len(words))
        items = self.items[positions]
        for i in np.flatnonzero(positions < 0).tolist():
            items[i] = self.endings[ending(words[i])] if words[i] else self.end
        return Tokens(words, positions, items, coded.indices.to_numpy(), tokens.offsets.to_numpy()[:-1])

    def contexts(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items two before and one before each token, and its own; a number of its own before the first."""
        start, items = len(self.sizes), tokens.items[tokens.places]
        second = np.append(start, items[:-1])
        second[tokens.starts] = start
        first = np.append(start, second[:-1])
        first[tokens.starts] = start
        return first, second, items


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of ``counts`` (word, c) with the highest counts, ties by word.

    Rarer words are dropped before the rest is put in order: every task would pass on
    ``n`` rows of its own otherwise.
    """
    found = counts.groupBy("c").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("c")).toPandas()
    enough = found["c"][found["words"].cumsum() >= n]
    least = int(enough.iloc[0]) if len(enough) else 0
    return stored(counts.where(F.col("c") >= least).orderBy(F.desc("c"), "word").limit(n))


def vocabulary(counts: DataFrame, own: int) -> Vocabulary:
    """The vocabulary of the words counted in ``counts``, ``own`` of them with a vector."""
    looked_up = most_frequent(counts, LOOKED_UP + own)
    rows = looked_up.toPandas().sort_values(["c", "word"], ascending=[False, True], ignore_index=True)
    words = rows["word"].tolist()
    # Before they are put in order: the end, the endings, then single words.
    items = np.array([1 + ending(word) if word else 0 for word in words], np.int64)
    single = [i for i, word in enumerate(words[: own + 1]) if word][:own]
    items[single] = 1 + ENDINGS + np.arange(len(single))
    found = rows["c"].to_numpy(np.int64)
    sizes = np.bincount(items, found + 1, 1 + ENDINGS + len(single))
    sizes[0] = max(sizes[0], 1)
    sizes[1 : 1 + ENDINGS] += 1
    by_ending = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % ENDINGS
    for row in counts.join(looked_up, "word", "left_anti").groupBy(by_ending.alias("ending")).agg(
        F.sum(F.col("c") + 1).alias("size")
    ).collect():
        sizes[1 + row["ending"]] += row["size"]
    order = np.argsort(-sizes, kind="stable")
    rank = np.argsort(order)
    return Vocabulary(
        {word: i for i, word in enumerate(words)},
        found,
        np.append(rank[items], 0),
        rank[1 : 1 + ENDINGS],
        int(rank[0]),
        sizes[order],
    )


def added_up(keys: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key, how often it occurs, and the sum of ``vectors[places]`` over its places.

    Keys that occur up to the same power of two times are added side by side, filled up
    with the last of ``vectors``, which is zero.
    """
    # Sorting numbers that end in their place is faster than argsort.
    placed = np.sort((keys << 32) | places)
    keys, places = placed >> 32, np.append(placed & 0xFFFFFFFF, len(vectors) - 1)
    at = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    times = np.diff(at, append=len(keys))
    power = np.frexp(times - 0.5)[1].astype(np.uint8)
    order = np.argsort(power, kind="stable")
    at, times = at[order], times[order]
    sums = np.empty((len(at), vectors.shape[1]), vectors.dtype)
    low = 0
    for width, runs in enumerate(np.bincount(power).tolist()):
        part = slice(low, low + runs)
        chosen, low = at[part], low + runs
        if width:
            step = np.arange(1 << width)[:, None]
            chosen = np.where(step < times[part], chosen + step, len(keys))
            np.add.reduce(vectors.take(places[chosen], axis=0), out=sums[part])
        else:
            vectors.take(places[chosen], axis=0, out=sums[part], mode="clip")
    return keys[at], times, sums


def summed_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``, for long and narrow matrices faster in pieces."""
    whole = len(left) - len(left) % PIECE
    narrow, wide = (side[:whole].reshape(-1, PIECE, side.shape[1]) for side in (right, left))
    found = np.matmul(narrow.transpose(0, 2, 1), wide).sum(axis=0)
    return np.ascontiguousarray((found + right[whole:].T @ left[whole:]).T)


def normalised(context: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probabilities of ``chosen`` among all ``outputs``."""
    found = np.empty(len(chosen), np.float32)
    for at in range(0, len(chosen), PRODUCT_TOKENS):
        part = slice(at, at + PRODUCT_TOKENS)
        scores = context[part] @ outputs.T
        found[part] = scores[np.arange(len(scores)), chosen[part]]
        if max(scores.max(), -scores.min()) > LARGE:
            most = scores.max(axis=1, keepdims=True)
            scores -= most
            found[part] -= most[:, 0]
        np.exp(scores, out=scores)
        found[part] -= np.log(scores @ np.ones(len(outputs), np.float32))
    return found


class LogBilinear:
    """Vectors of items in both places before a token, of predicted items and of their classes."""

    def __init__(self, sizes: np.ndarray, seed: int = 0):
        self.items = len(sizes)
        # Classes hold equal shares of the items' square-rooted counts: few frequent or many rare ones.
        mass = np.cumsum(np.sqrt(sizes))
        wanted = math.isqrt(self.items)
        part = np.minimum((mass - np.sqrt(sizes) / 2) * wanted / mass[-1], wanted - 1).astype(np.int64)
        self.starts = np.flatnonzero(np.diff(part, prepend=-1))
        self.lengths = np.diff(self.starts, append=self.items)
        self.classes = np.repeat(np.arange(len(self.starts)), self.lengths)
        class_sizes = np.add.reduceat(sizes, self.starts)
        self.class_shares = (class_sizes / class_sizes.sum()).astype(np.float32)
        self.before = self.items + 1
        self.predicted = 2 * self.before
        self.of_classes = self.predicted + self.items
        rows = self.of_classes + len(self.starts)
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, (rows, DIMENSIONS)).astype(np.float32)
        # Contexts carry a 1 for the biases, which start at the plain shares.
        self.vectors[: self.before, -1] = 1
        self.vectors[self.before : self.predicted, -1] = 0
        self.vectors[self.predicted : self.of_classes, -1] = np.log(sizes / class_sizes[self.classes])
        self.vectors[self.of_classes :, -1] = np.log(self.class_shares)

    def context(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        # take() copies whole rows, several times faster than indexing with an array.
        return self.vectors.take(first, axis=0) + self.vectors.take(self.before + second, axis=0)

    def learn(self, first, second, target, squares: np.ndarray, met: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation; ``met`` counts the uses of each vector.

        Classes are told from noise in its expected form, every class by its share; items
        from others drawn evenly from their class.
        """
        context, tokens = self.context(first, second), len(target)
        classes, each = self.classes[target], np.arange(tokens)
        outputs = self.vectors[self.of_classes :]
        noise = NOISE * self.class_shares[:, None]
        # Contexts end in a 1, so the noise goes into the biases. Slopes are in units of the noise.
        against = -outputs
        against[:, -1:] += np.log(noise)
        slope = context @ against.T
        np.exp(slope, out=slope)
        slope += 1
        np.divide(-1, slope, out=slope)
        own = each * len(noise) + classes
        real = slope.take(own)
        slope.ravel()[own] = real + (1 + real) / noise.take(classes)

        length = self.lengths[classes]
        drawn = self.starts[classes] + (rng.random((tokens, NOISE)).T * length).astype(np.int64)
        rows = self.predicted + np.vstack([target, drawn])
        near = self.vectors.take(rows, axis=0)
        inner = -1 / (1 + (NOISE / length).astype(np.float32) * np.exp(-np.einsum("bd,kbd->kb", context, near)))
        inner[0] += 1
        inner *= length > 1

        # Both vectors of a context have the same gradient. The last row is zero.
        gradients = np.empty(((2 + NOISE) * tokens + 1, DIMENSIONS), np.float32)
        gradients[-1] = 0
        back = gradients[:tokens]
        np.matmul(slope, noise * outputs, out=back)
        back += np.einsum("kb,kbd->bd", inner, near)
        back[:, -1] = 0
        np.multiply(inner[:, :, None], context, out=gradients[tokens:-1].reshape(near.shape))
        used, times, sums = added_up(
            np.concatenate([first, self.before + second, rows.ravel()]),
            np.concatenate([each, np.arange(len(gradients) - 1)]),
            gradients,
        )
        self._move(used, sums, squares)
        self._move(np.arange(self.of_classes, len(self.vectors)), noise * summed_product(slope, context), squares)
        met[used] += times
        met[self.of_classes :] += tokens

    def _move(self, rows: np.ndarray, gradients: np.ndarray, squares: np.ndarray) -> None:
        squares[rows] += np.einsum("rd,rd->r", gradients, gradients)
        gradients *= (RATE / np.sqrt(squares[rows]))[:, None]
        gradients += self.vectors.take(rows, axis=0)
        # Whole rows as single values are copied faster.
        row = np.dtype((np.void, self.vectors.strides[0]))
        self.vectors.view(row)[rows] = gradients.view(row)

    def log_probabilities(self, first: np.ndarray, second: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithms of each target's probability; over all items they add up to 1."""
        # In order of their classes, so that each class has its tokens in one piece.
        classes = self.classes[target]
        order = np.argsort(classes, kind="stable")
        classes, chosen = classes[order], target[order]
        context = self.context(first[order], second[order])
        found = normalised(context, self.vectors[self.of_classes :], classes)
        ends = np.searchsorted(classes, np.arange(len(self.starts)), side="right")
        for start, length, low, high in zip(self.starts, self.lengths, np.append(0, ends[:-1]), ends):
            if length > 1 and low < high:
                outputs = self.vectors[self.predicted + start : self.predicted + start + length]
                found[low:high] += normalised(context[low:high], outputs, chosen[low:high] - start)
        result = np.empty_like(found)
        result[order] = found
        return result


def fit(texts: DataFrame, words: Vocabulary) -> LogBilinear:
    """Learn from every text once, averaging the tasks' vectors at AVERAGED_AT."""
    spark = texts.sparkSession
    model = LogBilinear(words.sizes)
    schema = "block int, met binary, vectors binary"

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        met = sum(np.frombuffer(part, np.float32) for part in parts["met"])
        vectors = sum(np.frombuffer(part, np.float32) for part in parts["vectors"])
        return pd.DataFrame({"block": parts["block"][:1], "met": [met.tobytes()], "vectors": [vectors.tobytes()]})

    part = F.pmod(F.xxhash64("text"), F.lit(100))
    for low, high in zip((0, *AVERAGED_AT), AVERAGED_AT):
        shared = spark.sparkContext.broadcast((words, model))

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words, start = shared.value
            model = LogBilinear(words.sizes)
            model.vectors = start.vectors.copy()
            squares = np.ones(len(model.vectors), np.float32)
            met = np.zeros(len(model.vectors), np.float32)
            rng = np.random.default_rng(0)
            for batch in slices(batches):
                first, second, target = words.contexts(words.encode(batch["text"]))
                order = rng.permutation(len(target))
                for at in range(0, len(order), STEP_TOKENS):
                    chosen = order[at : at + STEP_TOKENS]
                    model.learn(first[chosen], second[chosen], target[chosen], squares, met, rng)
            for block in range(0, len(met) if met.any() else 0, BLOCK):
                uses = met[block : block + BLOCK]
                moved = (model.vectors - start.vectors)[block : block + BLOCK] * uses[:, None]
                yield pd.DataFrame({"block": [block], "met": [uses.tobytes()], "vectors": [moved.tobytes()]})

        learned = texts.where((part >= low) & (part < high)).select("text").mapInPandas(learn, schema)
        # Sums of sums: no task reads one block from every task of a large job.
        partial = learned.withColumn("part", F.spark_partition_id() % 64).groupBy("block", "part").applyInPandas(
            lambda parts: add(parts[["block", "met", "vectors"]]), schema
        )
        for row in partial.groupBy("block").applyInPandas(add, schema).toLocalIterator():
            # A vector's average weighs each task by how often it used the vector.
            uses = np.maximum(np.frombuffer(row["met"], np.float32), 1)[:, None]
            moved = np.frombuffer(row["vectors"], np.float32).reshape(-1, DIMENSIONS)
            model.vectors[row["block"] : row["block"] + BLOCK] += moved / uses
    return model


def scored(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``documents`` (doc_id, text) with a model learned from ``training`` (text).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one unigram) and
    score, both log10 probabilities of the whole text. NULL counts as an empty text and
    repeated rows are scored one by one. With nothing to learn from, known words are none
    and probabilities those of an empty count.
    """
    counts = stored(count_words(training))
    train_tokens, distinct = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
    train_tokens = train_tokens or 0
    words = vocabulary(counts, own_vectors(train_tokens))
    shared = documents.sparkSession.sparkContext.broadcast((words, fit(training, words)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, model = shared.value
        log_count = np.append(np.log10(words.counts + 1), 0.0)
        log_size = np.log10(words.sizes)
        for batch in slices(batches):
            tokens = words.encode(batch["text"])
            context = words.contexts(tokens)
            predicted = np.concatenate([
                model.log_probabilities(*(side[at : at + SCORED_TOGETHER] for side in context))
                for at in range(0, len(tokens.places), SCORED_TOGETHER)
            ])
            predicted = predicted.astype(np.float64) / math.log(10) - log_size[context[2]]
            known = tokens.positions >= 0
            lengths = np.diff(tokens.starts, append=len(tokens.places))
            yield pd.DataFrame({
                "row": batch["row"].to_numpy(),
                "doc_id": batch["doc_id"].to_numpy(),
                # A key that no word has keeps these rows spread over the join.
                "word": [f" {row}" for row in batch["row"]],
                "n": lengths,
                "known": np.add.reduceat(known[tokens.places].astype(np.int64), tokens.starts),
                "log_counts": np.add.reduceat(log_count[tokens.positions][tokens.places], tokens.starts),
                "predicted": np.add.reduceat(predicted, tokens.starts),
            })
            others = np.flatnonzero(~known[tokens.places])
            if len(others):
                text = np.repeat(np.arange(len(batch)), lengths)[others]
                pairs, n = np.unique(text * len(known) + tokens.places[others], return_counts=True)
                text, word = np.divmod(pairs, len(known))
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy()[text],
                    "doc_id": batch["doc_id"].to_numpy()[text],
                    "word": tokens.words[word],
                    "n": n,
                    "known": 0,
                    "log_counts": 0.0,
                    "predicted": np.nan,
                })

    parts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        score, "row long, doc_id long, word string, n long, known long, log_counts double, predicted double"
    )
    whole = F.col("predicted").isNotNull()
    log_counts = F.sum(F.col("log_counts") + F.when(F.col("c").isNotNull(), F.col("n") * F.log10(F.col("c") + 1)).otherwise(0))
    sums = parts.join(counts, "word", "left").groupBy("row", "doc_id").agg(
        F.sum(F.when(whole, F.col("n"))).alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        log_counts.alias("log_counts"),
        F.sum("predicted").alias("predicted"),
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (F.col("log_counts") + F.col("predicted")).alias("score"),
    )


def scored_documents(documents: DataFrame) -> DataFrame:
    """Score every document, learning from six folds of seven; ``held_out`` marks the seventh."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return scored(documents, documents.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
