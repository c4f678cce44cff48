"""Token ids as Arrow files of equal-length sequences, for random access without copying.

A file holds whole documents one after the other, cut into sequences of one length. Every
record batch has two fixed-size lists per sequence, the ids and a mask that is false on
the padding at the file's end, and the documents that begin in it. So a trainer maps a file
into memory and takes any sequence as a view. Ids have 16 bits when the vocabulary allows.

Spark's own text writer puts the files on any storage that Spark writes: a file is one
row, and the magic bytes that end every Arrow file stand as its line separator.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.packing import word_encoder
from tallyframe.llm.storage import shared_folder, stored
from tallyframe.operators.lookup import attach
from tallyframe.operators.ordering import asc
from tallyframe.operators.windows import running_count

SEQUENCE_TOKENS = 2048
END_ID = 2
#: A file is closed after the document that brings it to so many tokens.
FILE_TOKENS = 4 << 20
BATCH_SEQUENCES = 256
ROWS_TOGETHER = 500
MAGIC = b"ARROW1"
#: Keys of a file's place in the order of all files: the task that wrote it, and its number there.
TASK, NUMBER = b"task", b"number"


def id_type(vocabulary: int) -> np.dtype:
    """The smallest unsigned type that holds ids below ``vocabulary``."""
    return np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")


def file_bytes(ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, length: int, place: tuple[int, int]) -> bytes:
    """An Arrow file of ``ids`` in sequences of ``length``; document k is ``doc_ids[k]`` and begins at ``starts[k]``."""
    sequences = -(-len(ids) // length)
    padded = np.zeros(sequences * length, ids.dtype)
    padded[: len(ids)] = ids
    # Documents begin in ascending order, so those of one sequence are neighbours.
    first = np.searchsorted(starts, np.arange(sequences + 1) * length).astype(np.int32)
    listed = pa.StructArray.from_arrays([doc_ids, pa.array(starts % length, pa.int32())], ["doc_id", "start"])
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length),
        "documents": pa.ListArray.from_arrays(pa.array(first), listed),
    }
    table = pa.table(columns).replace_schema_metadata({TASK: str(place[0]), NUMBER: str(place[1])})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue().to_pybytes()


class TokenFile:
    """The sequences of one file, by number; nothing is read before it is asked for.

    ``source`` is the path of a file, which is mapped into memory, or its content.
    """

    def __init__(self, source: str | bytes) -> None:
        self.reader = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else pa.py_buffer(source))
        self.length = self.reader.schema.field("ids").type.list_size
        batches = self.reader.num_record_batches
        self.sequences = (batches - 1) * BATCH_SEQUENCES + self.reader.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return self.sequences

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of a sequence, both views of the file."""
        if not 0 <= number < self.sequences:
            raise IndexError(number)
        batch, row = divmod(number, BATCH_SEQUENCES)
        found = self.reader.get_batch(batch)
        ids, mask = (found.column(name).flatten().slice(row * self.length, self.length) for name in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    @property
    def place(self) -> tuple[int, int]:
        """Where the file stands in the order of all files."""
        metadata = self.reader.schema.metadata
        return int(metadata[TASK]), int(metadata[NUMBER])

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """doc_id and start in the file of every document, and all ids without the padding."""
        table = self.reader.read_all().combine_chunks()
        ids, mask, listed = (table.column(name).combine_chunks() for name in ("ids", "mask", "documents"))
        begun = listed.flatten()
        sequence = np.repeat(np.arange(len(table)), np.diff(listed.offsets.to_numpy()))
        starts = sequence * self.length + begun.field("start").to_numpy()
        return begun.field("doc_id"), starts, ids.flatten().to_numpy()[: mask.flatten().true_count]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    length: int = SEQUENCE_TOKENS,
    file_tokens: int = FILE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of all ``documents`` in ascending order of ``key`` as files below ``path``.

    Every document ends in ``end_id``; a NULL text is empty. NULL keys come first and rows
    with one key stay documents of their own. The texts are shuffled once, by range, and each
    task encodes its range in order and passes a file on as soon as it is full.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        kind = id_type(encoder.tokenizer.get_vocab_size())
        end = np.array([end_id], kind).tobytes()
        task, number = TaskContext.get().partitionId(), 0
        parts, lengths, keys = [], [], []

        def full_file() -> pa.RecordBatch:
            starts = np.cumsum([0, *lengths[:-1]])
            content = file_bytes(np.frombuffer(b"".join(parts), kind), starts, pa.array(keys, pa.int64()), length, (task, number))
            return pa.record_batch({"content": pa.array([content.removesuffix(MAGIC)], pa.binary())})

        tokens = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS_TOGETHER):
                rows = batch.slice(at, ROWS_TOGETHER)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist()), strict=True):
                    keys.append(doc_id)
                    parts.append(np.frombuffer(ids, "<u4").astype(kind).tobytes() + end)
                    lengths.append(len(ids) // 4 + 1)
                    tokens += lengths[-1]
                    if tokens >= file_tokens:
                        yield full_file()
                        parts, lengths, keys, tokens, number = [], [], [], 0, number + 1
        if keys:
            yield full_file()

    order = ["doc_id", F.xxhash64("text")]
    ranged = (
        documents.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    files = ranged.mapInArrow(encode, "content binary").select(F.col("content").cast("string").alias("value"))
    files.write.option("lineSep", MAGIC.decode()).option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files below ``path``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens before it in all files, and the checksum is that of its ids
    as little-endian 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer().to_pybytes())
                doc_ids, starts, ids = file.documents()
                ends = np.append(starts[1:], len(ids))
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                task, number = file.place
                yield pa.record_batch({
                    "task": pa.array(np.full(len(starts), task)), "number": pa.array(np.full(len(starts), number)),
                    "doc_id": doc_ids, "start": pa.array(starts, pa.int64()), "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    schema = "task long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = stored(spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema))
    files = found.groupBy("task", "number").agg(F.sum("n_tokens").alias("tokens"))
    upto = running_count(files, [], [asc("task"), asc("number")], "upto", weight="tokens")
    before = upto.select("task", "number", (F.col("upto") - F.col("tokens")).alias("before"))
    return attach(found, before, ["task", "number"], how="inner").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def encoded_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files on shared storage and list what is read back.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    An empty table gives an empty result.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(documents.sparkSession)
    write_token_files(documents, path, tokenizer_file)
    return read_token_files(documents.sparkSession, path)
