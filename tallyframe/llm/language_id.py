"""Language identification by cross-parsing.

For every language a suffix automaton is built from labelled text. A new text is cut
greedily into the longest phrases that occur in the language's text; the language that
needs the fewest phrases for the text's length is the closest. Texts are parsed whole,
many stretches side by side, with one table look-up per character and language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.batches import slices
from tallyframe.llm.storage import stored

#: Labelled text that one language's automaton is built from, at most.
TRAINING_CHARS = 16_000
#: Labelled documents drawn per language, at most.
TRAINING_DOCUMENTS = 40
#: Characters that the parser tells apart; all others are one.
ALPHABET = 96
#: Texts are parsed in stretches of this many characters.
STRETCH = 256
#: Text that needs so many times the phrases of nearly all labelled text is in another language.
FOREIGN = 1.5
UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_letters(text: str) -> str:
    """Lower-case letters with one space between words; empty for a text without a letter, such as "½ ²"."""
    plain = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return plain if any(map(str.isalpha, plain)) else ""


class SuffixAutomaton:
    """All substrings of a text as a table: ``next[state, letter]``, or -1. State 0 is the start."""

    def __init__(self, codes: np.ndarray) -> None:
        following: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for code in codes.tolist():
            current = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and code not in following[state]:
                following[state][code] = current
                state = link[state]
            if state >= 0:
                target = following[state][code]
                if length[target] == length[state] + 1:
                    link[current] = target
                else:
                    copy = len(following)
                    following.append(dict(following[target]))
                    length.append(length[state] + 1)
                    link.append(link[target])
                    while state >= 0 and following[state].get(code) == target:
                        following[state][code] = copy
                        state = link[state]
                    link[target] = link[current] = copy
            last = current
        self.next = np.full((len(following), ALPHABET), -1, np.int32)
        for state, letters in enumerate(following):
            self.next[state, list(letters)] = list(letters.values())


class CrossParser:
    """Counts, for many texts at once, the phrases that each language needs."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        letters, counts = np.unique(
            np.frombuffer("".join(samples.values()).encode("utf-32-le"), np.uint32), return_counts=True
        )
        frequent = letters[np.argsort(-counts, kind="stable")][: ALPHABET - 1]
        self.codes = np.zeros(0x110000, np.uint8)
        self.codes[frequent] = np.arange(1, len(frequent) + 1)
        tables, base = [], 0
        # A letter without a way on starts a new phrase: the state it leads to from the
        # start is stored negated, so one look-up gives both the state and the break.
        for language in self.languages:
            table = SuffixAutomaton(self._coded(samples[language])).next
            table[:, 0] = -1
            start = np.where(table[0] < 0, 0, table[0])
            tables.append(np.where(table < 0, -(start + base) - 1, table + base).astype(np.int32))
            base += len(table)
        self.starts = np.cumsum([0] + [len(t) for t in tables[:-1]]).astype(np.int32)
        self.table = np.concatenate(tables).ravel()

    def _coded(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (rows) and language (columns)."""
        coded = [self._coded(text) for text in texts]
        stretches = np.array([-(-len(c) // STRETCH) for c in coded])
        owner = np.repeat(np.arange(len(texts)), stretches)
        grid = np.full((stretches.sum(), STRETCH), 255, np.uint8)
        flat, at = grid.ravel(), 0
        for codes, n in zip(coded, stretches, strict=True):
            flat[at : at + len(codes)] = codes
            at += n * STRETCH
        # The longest first: stretches that have ended are left out of later steps.
        filled = (grid != 255).sum(axis=1)
        order = np.argsort(-filled, kind="stable")
        grid, owner = np.ascontiguousarray(grid[order].T), owner[order]
        going = np.searchsorted(-filled[order], -np.arange(STRETCH))
        found = np.zeros((len(texts), len(self.languages)))
        for column, start in enumerate(self.starts):
            state = np.full(len(owner), start, np.int32)
            count = np.ones(len(owner), np.int32)
            for step in range(STRETCH):
                n = going[step]
                if not n:
                    break
                state = self.table[state[:n] * ALPHABET + grid[step, :n]]
                broken = state < 0
                count[:n] += broken
                state = np.where(broken, ~state, state)
            np.add.at(found[:, column], owner, count)
        return found


def training_samples(
    documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> dict[str, str]:
    """Letters of labelled text per language, within TRAINING_CHARS each.

    Documents are drawn by hash, at most TRAINING_DOCUMENTS per language, and each gives
    an equal share, taken from its middle.
    """
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    drawn = F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(key), key))
    ids = labelled.select(key, lang).withColumn("drawn", drawn).where(F.col("drawn") <= TRAINING_DOCUMENTS)
    chars = 4 * TRAINING_CHARS // TRAINING_DOCUMENTS
    middle = F.substring(F.col(text), F.greatest(F.lit(1), F.floor((F.length(text) - chars) / 2)).cast("int"), F.lit(chars))
    rows = labelled.join(F.broadcast(ids.select(key)), key, "left_semi").select(lang, key, middle.alias("t")).collect()
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda row: (row[0], row[1])):
        letters = plain_letters(row["t"])[: TRAINING_CHARS // TRAINING_DOCUMENTS * 2]
        if len(samples.get(row[0], "")) + len(letters) < TRAINING_CHARS:
            samples[row[0]] = f"{samples.get(row[0], '')} {letters}"
    return samples


def identify(documents: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and phrase_rate per document.

    ``score`` is how many fewer phrases the chosen language needs than the next, from 0
    to 1. A text that is NULL or has no letter is ``und`` with score 0, as is every text
    when there is no sample. Equal phrase counts go to the language first in code-point
    order. ``phrase_rate`` is how many phrases per character the chosen language needs at
    least: chance, which weighs more in short texts, is taken off.
    """
    # Shipped once per executor; its size is bounded by TRAINING_CHARS per language.
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = CrossParser(shared.value) if shared.value else None
        for batch in slices(batches):
            letters = [plain_letters(text or "") for text in batch["text"]]
            languages, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            rates = np.zeros(len(batch))
            some = np.flatnonzero([bool(text) for text in letters])
            if parser and len(some):
                phrases = parser.phrases([letters[i] for i in some])
                languages[some] = np.array(parser.languages, object)[phrases.argmin(axis=1)]
                ranked = np.sort(phrases, axis=1)
                scores[some] = 1 - ranked[:, 0] / ranked[:, 1] if ranked.shape[1] > 1 else 1.0
                chars = np.array([len(letters[i]) for i in some])
                # Every stretch starts a phrase, whatever the language.
                rates[some] = np.maximum(0, ranked[:, 0] - np.ceil(chars / STRETCH) - np.sqrt(chars)) / chars
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores, "phrase_rate": rates})

    return documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double, phrase_rate double"
    )


def fold(key: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def identified_documents(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from two of three folds; ``held_out`` marks the third."""
    held_out = fold(F.col("doc_id"), 3) == 1
    samples = training_samples(documents.where(~held_out))
    return identify(documents, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_in_known_languages(documents: DataFrame) -> DataFrame:
    """doc_id of the documents whose text is in a language that ``documents`` are labelled with.

    The closest language is not enough: a text that needs far more phrases than labelled
    text of that language, which was not learned from, is in another one or in none.
    """
    held_out = fold(F.col("doc_id"), 3) == 1
    found = stored(identify(documents, training_samples(documents.where(~held_out))))
    labelled = documents.where(held_out).select("doc_id", F.col("lang").alias("lang_pred"))
    limits = (
        found.join(labelled, ["doc_id", "lang_pred"]).groupBy("lang_pred")
        .agg((FOREIGN * F.percentile_approx("phrase_rate", 0.9)).alias("limit"))
    )
    return (
        found.where(F.col("lang_pred") != UNDETERMINED).join(F.broadcast(limits), "lang_pred", "left")
        .where(F.col("limit").isNull() | (F.col("phrase_rate") <= F.col("limit")))
        .select("doc_id")
    )
