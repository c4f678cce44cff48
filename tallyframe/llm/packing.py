"""Packing documents into fixed-length token sequences with little padding.

Every document becomes token ids and a closing id, cut into pieces of at most one
sequence. Most remainders stay whole; those of some documents are cut finer so that
small pieces can even out the sums. Pieces are dealt into groups of bounded size, and
each group is divided by Karmarkar-Karp differencing: partial divisions merge with
their imbalances opposed, which leaves sequences of nearly equal length. When one
exceeds the capacity, the group gets one sequence more.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import sys
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import slices
from tallyframe.llm.storage import stored
from tallyframe.llm.words import unused_name

CAPACITY = 2048
END_ID = 1
#: One document in so many has its remainder cut into pieces of at most FILLER_TOKENS.
FILLER_EVERY = 5
FILLER_TOKENS = 96
#: Sequences that one group of pieces fills.
GROUP_SEQUENCES = 128
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: The split pattern of tokenizers whose tokens never reach across white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _packed_ids(ids: list[int]) -> bytes:
    packed_ids = array("I", ids)
    if sys.byteorder == "big":
        packed_ids.byteswap()
    return packed_ids.tobytes()


def _cuts_at_white_space(settings: dict) -> bool:
    """Whether a tokenizer with these settings is of the kind that WordEncoder can take word by word."""
    normalizers = (settings["normalizer"] or {}).get("normalizers", [])
    steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [step["type"] for step in normalizers] == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": WORD_PATTERN}, "Removed", True)
        and not steps[1]["add_prefix_space"]
    )


class Remembered(dict):
    """The values of a function, each computed when its key is first asked for."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        self.compute = compute

    def __missing__(self, key: bytes) -> bytes:
        value = self[key] = self.compute(key)
        return value


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    Some tokenizers lower-case, keep letters apart from other characters and never join
    across white space, as ``word_bpe_49k.json`` does. With them a word is tokenized once
    and remembered, and Latin words, with or without final stops and commas, go straight
    to the vocabulary's merges. With any other tokenizer texts are encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_word = _cuts_at_white_space(json.loads(self.tokenizer.to_str()))
        self.merge = self.tokenizer.model.tokenize
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xAA, 0x250)}
        self.words = Remembered(self._word)
        self.stems: dict[str, bytes] = {}

    def _latin(self, word: str) -> bytes | None:
        stem = word.rstrip(".,")
        tail = word[len(stem) :]
        stem = stem.lower()
        if not stem.isalpha() or not (stem.isascii() or max(stem) < "\u0250"):
            return None
        if stem not in self.stems:
            symbols = stem if stem.isascii() else stem.translate(self.letters)
            self.stems[stem] = _packed_ids([token.id for token in self.merge(symbols)])
        if tail and tail not in self.stems:
            self.stems[tail] = _packed_ids(self.tokenizer.encode(tail, add_special_tokens=False).ids)
        return self.stems[stem] + self.stems[tail] if tail else self.stems[stem]

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        ids = self._latin(text)
        return _packed_ids(self.tokenizer.encode(text, add_special_tokens=False).ids) if ids is None else ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        if not self.by_word:
            whole = self.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
            return (_packed_ids(encoded.ids) for encoded in whole)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.stems.clear()
        return (b"".join(map(self.words.__getitem__, (text or "").encode().split())) for text in texts)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, shared by the tasks that run in it."""
    return WordEncoder(tokenizer_file)


def cut_lengths(doc_id: int, tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document of ``tokens`` ids is cut into, in order."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    if rest and zlib.crc32(str(doc_id).encode()) % FILLER_EVERY == 0:
        small = min(FILLER_TOKENS, max(1, capacity // 8))
        lengths += [small] * (rest // small)
        rest %= small
    return lengths + [rest] * (rest > 0)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Pieces of every document: doc_id, start, length, ids (little-endian 32-bit), doc_tokens.

    A NULL or empty text has its closing id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                ids, start = ids + end, 0
                for length in cut_lengths(doc_id, len(ids) // 4, capacity):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


def difference(lengths: list[int], parts: int) -> list[list[int]]:
    """Divide ``lengths`` into ``parts`` lists of positions with nearly equal sums.

    Karmarkar-Karp: the two divisions with the widest spread are merged, largest part
    with smallest, until one is left.
    """
    # A division lists its parts in use by falling sum; the others are empty.
    heap = [(-length, i, [(length, [i])]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    for tie in range(len(lengths), 2 * len(lengths) - 1):
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # The largest parts of b take empty places; the others join the smallest of a.
        empty = min(parts - len(a), len(b))
        shared = len(b) - empty
        joined = [(x + y, p + q) for (x, p), (y, q) in zip(reversed(a), b[empty:], strict=False)]
        merged = sorted(a[: len(a) - shared] + joined + b[:empty], key=lambda part: -part[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == parts else 0)
        heapq.heappush(heap, (-spread, tie, merged))
    return [positions for _, positions in heap[0][2]] if heap else []


def fill_sequences(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Positions of ``lengths`` by sequence; starts from the fewest that could hold them."""
    parts = max(1, -(-sum(lengths) // capacity))
    while True:
        found = difference(lengths, parts)
        if all(sum(lengths[i] for i in positions) <= capacity for positions in found):
            return found
        parts += 1


def packed(pieces: DataFrame, capacity: int = CAPACITY, group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, start, length and any others).

    The other columns stay as they are. An empty input gives an empty result.
    """
    pieces = stored(pieces)
    part = unused_name("part", pieces.columns)
    total = pieces.where(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * group_sequences)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        full = np.flatnonzero(lengths == capacity)
        rest = np.flatnonzero(lengths < capacity)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        sequence[full] = np.arange(len(full))
        if len(rest):
            for number, positions in enumerate(fill_sequences(lengths[rest].tolist(), capacity), len(full)):
                chosen = rest[positions]
                sequence[chosen] = number
                offset[chosen] = np.cumsum(lengths[chosen]) - lengths[chosen]
        rows["sequence_id"] = sequence * groups + rows[part]
        rows["offset"] = offset
        return rows.drop(columns=part)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn(part, F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
        .groupBy(part)
        .applyInPandas(place, f"{fields}, sequence_id long, offset long")
    )


def packed_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(documents, tokenizer_file, capacity=capacity)
    listed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(listed, capacity)
