"""Toxicity scores that see through disguised spelling.

Disguised words are restored before scoring. Each becomes a lattice: a digit or symbol
may stand for the letters it resembles, a repeated letter or a separator may stand for
nothing. Viterbi decoding picks the most likely letters under a character language
model. The restored and the plain words are then looked up in a word list learned from
labelled documents.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import slices
from tallyframe.llm.language_id import fold
from tallyframe.llm.storage import stored

#: Labelled documents that the word list is learned from, at most; drawn by hash.
TRAINING_DOCUMENTS = 20_000
#: Frequent words that the character model is trained on, besides the toxic ones.
MODEL_WORDS = 20_000
#: Letters that a character may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
ORDER = 4
BEAM = 40
#: Log probability of a letter drawn at random.
RANDOM_LETTER = -math.log(26)
#: Each reorders hashes, so that the lowest is another one.
COPY_MASKS = (0, 0x5A17C3E94B2D6F81, 0x2E8B65D01F9A4C73, 0x71D4A90C38E5B62F)
#: Weaker signs of toxicity are left out: many of them would condemn long clean texts.
MIN_LOG_ODDS = 4.0
#: Letters that make a word's stem.
STEM = 5
REMEMBERED_TOKENS = 500_000
_WORD = re.compile(r"[^\W\d_]+")
_SYMBOLS = "".join(re.escape(c) for c in LOOKS_LIKE if not c.isalnum())
_SPACED = re.compile(rf"(?<![^\W_])(?:[^\W_]|[{_SYMBOLS}])(?:[ .\-_*]{{1,2}}(?:[^\W_]|[{_SYMBOLS}])){{2,}}(?![^\W_])")
#: Symbols repeated at either end and closing punctuation are decoration, not letters.
_DECORATION = re.compile(r"^([^\w\s])\1+|([^\w\s])\2+$|^[\"'(]+|[.,;:!?\"')]+$")
_REPEATED = re.compile(r"([^\W\d_])\1\1|([^\W\d_])\2.*([^\W\d_])\3")


class CharacterModel:
    """Letter probabilities given up to ORDER letters before, from words and their weights."""

    def __init__(self, words: dict[str, float]) -> None:
        self.seen: dict[str, float] = defaultdict(float)
        self.total: dict[str, float] = defaultdict(float)
        self.cost: dict[tuple[str, str], float] = {}
        for word, weight in words.items():
            text = f"^{word}$"
            for i in range(1, len(text)):
                for start in range(max(0, i - ORDER), i + 1):
                    self.seen[text[start : i + 1]] += weight
                    self.total[text[start:i]] += weight

    def log_probability(self, before: str, letter: str) -> float:
        known = self.cost.get((before, letter))
        if known is None:
            p = 1e-4
            for start in range(len(before), -1, -1):
                context = before[start:]
                p = (self.seen.get(context + letter, 0.0) + 2 * p) / (self.total.get(context, 0.0) + 2)
            known = self.cost[before, letter] = math.log(p)
        return known

    def restore(self, written: str) -> str:
        """The likeliest letters behind ``written``; linear in its length.

        Empty when letters drawn at random would be as likely, as for a number or a code.
        """
        paths = {"^": (0.0, "")}
        previous = ""
        for character in written:
            following: dict[str, tuple[float, str]] = {}

            def offer(state: str, score: float, letters: str, following=following) -> None:
                if state not in following or following[state][0] < score:
                    following[state] = (score, letters)

            own = character if character.isalpha() else ""
            for state, (score, letters) in paths.items():
                for letter in own or LOOKS_LIKE.get(character, ""):
                    offer((state + letter)[-ORDER:], score + self.log_probability(state, letter), letters + letter)
                if character == previous or not (own or character in LOOKS_LIKE):
                    offer(state, score - 1.0, letters)
            paths = dict(sorted(following.items(), key=lambda path: -path[1][0])[:BEAM])
            previous = character
        ends = ((score + self.log_probability(state, "$"), letters) for state, (score, letters) in paths.items())
        score, letters = max(ends, default=(0.0, ""))
        return letters if score > RANDOM_LETTER * len(written) else ""


def features(word: str) -> tuple[str, ...]:
    """What a word is looked up as: itself and, for longer words, its stem."""
    return (word, f"{word[:STEM]}-") if len(word) > STEM else (word,)


class ToxicWords:
    """Log-odds of toxic words and stems, the prior, and the words behind the character model.

    Tokens are looked up once per Python worker and remembered.
    """

    def __init__(self, evidence: dict[str, float], prior: float, words: dict[str, float]) -> None:
        self.evidence, self.prior, self.words = evidence, prior, words
        self.seen: set[str] = set()
        self.found: dict[str, set[str]] = {}

    @functools.cached_property
    def model(self) -> CharacterModel:
        return CharacterModel(self.words)

    def spellings(self, token: str) -> set[str]:
        """The words in a lower-case token, and its restored spelling if it looks disguised."""
        plain = token.strip(".,;:!?\"'()")
        words = {plain} if plain.isalpha() else set(_WORD.findall(token))
        if not plain.isalpha() or _REPEATED.search(plain):
            core = _DECORATION.sub("", _DECORATION.sub("", token))
            letters = sum(map(str.isalpha, core))
            readable = letters >= 1 and all(c.isalpha() or c in LOOKS_LIKE for c in core)
            if (readable or letters >= 2 and 2 * letters >= len(core)) and (not core.isalpha() or _REPEATED.search(core)):
                words.add(self.model.restore(core))
        return words

    def hits(self, text: str) -> set[str]:
        """Toxic words and stems in ``text``, plain or disguised."""
        lower = text.lower()
        tokens = set(lower.split())
        tokens.update(re.sub(r"[ .\-_*]", "", spaced) for spaced in _SPACED.findall(lower))
        if len(self.seen) > REMEMBERED_TOKENS:
            self.seen.clear()
        for token in tokens - self.seen:
            known = {f for word in self.spellings(token) for f in features(word) if f in self.evidence}
            if known:
                self.found[token] = known
        self.seen |= tokens
        return set().union(*(self.found[token] for token in tokens & self.found.keys()))

    def score(self, text: str | None) -> float:
        """Chance that ``text`` is toxic; the prior for a text without known words."""
        odds = self.prior + sum(sorted(self.evidence[word] for word in self.hits(text or "")))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _without_copies(texts: DataFrame) -> DataFrame:
    """Drop near copies: of documents that share the lowest hash of their word pairs, one stays.

    Four rounds with different hashes leave little of a group of copies, so its ordinary
    words do not look like a habit of toxic texts. Only hashes are shuffled.
    """
    following = F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(1)))
    hashed = texts.select("doc_id", F.zip_with("tokens", following, lambda a, b: F.xxhash64(a, b)).alias("pairs"))
    lowest = [
        F.array_min(F.transform("pairs", lambda h, mask=mask: h.bitwiseXOR(F.lit(mask)))).alias(f"lowest_{i}")
        for i, mask in enumerate(COPY_MASKS)
    ]
    kept = stored(hashed.select("doc_id", *lowest))
    for i in range(len(COPY_MASKS)):
        kept = kept.groupBy(f"lowest_{i}").agg(F.min_by(F.struct(*kept.columns), "doc_id").alias("row")).select("row.*")
    return texts.join(F.broadcast(kept.select("doc_id")), "doc_id", "left_semi")


def learn(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicWords:
    """Learn from the texts of labelled documents; NULL labels and texts are passed over.

    A word can be toxic when toxic documents hold it more often than chance allows, with
    the number of words tried taken into account. Without labels the list is empty and
    every score is the prior, 0.01.
    """
    # At most TRAINING_DOCUMENTS rows, so they can go to every task.
    sample = labels.where(F.col(label).isNotNull()).select(key, label).orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS)
    known = documents.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(sample), key)
    tokens = F.split(F.lower(F.col(text)), r"[^\p{L}]+")
    stems = F.transform(
        F.filter("tokens", lambda word: F.length(word) > STEM), lambda word: F.concat(F.substring(word, 1, STEM), F.lit("-"))
    )
    texts = known.select(
        F.col(key).alias("doc_id"), (F.col(label) == 1).alias("toxic"), tokens.alias("tokens")
    )
    chosen = stored(_without_copies(texts).select("doc_id", "toxic", F.array_union("tokens", stems).alias("words")))
    n, toxic = chosen.agg(F.count(F.lit(1)), F.sum(F.col("toxic").cast("int"))).first()
    if not toxic or toxic == n:
        return ToxicWords({}, math.log(0.01 / 0.99), {})
    rate = toxic / n
    each = chosen.select("doc_id", "toxic", F.explode("words").alias("word")).where("word != ''")
    counts = stored(
        each.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("toxic").cast("int")).alias("a"))
        .where("n >= 3")
    )
    least = math.log(10 * counts.count() + 1)
    share = F.least(F.col("a") / F.col("n"), F.lit(1 - 1e-9))
    surprise = F.col("n") * (share * F.log(share / rate) + (1 - share) * F.log((1 - share) / (1 - rate)))
    # Bounded by TRAINING_DOCUMENTS: every listed word needs toxic documents of its own.
    listed = counts.where((share > rate) & (surprise > least)).collect()
    frequent = counts.where("word not like '%-'").orderBy(F.desc("n"), "word").limit(MODEL_WORDS).collect()
    odds = {
        row["word"]: math.log((row["a"] + 0.5) / (toxic + 1)) - math.log((row["n"] - row["a"] + 0.5) / (n - toxic + 1))
        for row in listed
    }
    evidence = {word: value for word, value in odds.items() if value >= MIN_LOG_ODDS}
    model = {row["word"]: math.sqrt(row["n"]) for row in [*frequent, *listed] if row["word"].isalpha()}
    return ToxicWords(evidence, math.log(rate / (1 - rate)) - 1, model)


def scored(documents: DataFrame, toxic_words: ToxicWords, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score of every document; NULL and empty texts get the prior."""
    parts = documents.sparkSession.sparkContext.broadcast(toxic_words)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = parts.value
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [known.score(t) for t in batch["text"]]})

    return documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        score, "doc_id long, score double"
    )


def judged_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from the labels of three folds of four."""
    held_out = fold(F.col("doc_id"), 4) == 2
    return scored(documents, learn(documents, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
