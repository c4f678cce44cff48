"""Token files: exact round trip, equal-length sequences as views of the file, odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tallyframe.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids
        start += len(ids)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choices("abcdeé#5.", k=rng.randint(1, 9))) for _ in range(n))
    made_up = [(3 * i, words(rng.randint(0, 60))) for i in range(150)]
    return made_up + [(2**60 + 1, "x " * 30_000), (None, "no id"), (4, None), (5, ""), (7, "İ ﬁ ǅ   <|endoftext|>")]


def test_round_trip_in_order(spark, rows, tmp_path):
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, content string").repartition(5)
    path = str(tmp_path / "files")
    token_files.write_token_files(documents, path, TOKENIZER, length=64, file_tokens=1000)
    wanted = list(expected(rows))
    found = sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert found == [w[:4] for w in wanted]

    files = [token_files.TokenFile(os.path.join(path, name)) for name in os.listdir(path) if name.startswith("part-")]
    files.sort(key=lambda file: file.place)
    assert len(files) > 5
    ids = []
    for file in files:
        for number in range(len(file)):
            sequence, mask = file[number]
            assert len(sequence) == len(mask) == 64 and sequence.dtype == np.uint16
            assert not sequence.flags.owndata and (mask.true_count == 64 or number == len(file) - 1)
            ids += sequence[: mask.true_count].tolist()
    assert ids == [i for w in wanted for i in w[4]]
    with pytest.raises(IndexError):
        files[0][len(files[0])]


def test_repeated_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    found = token_files.encoded_documents(documents, TOKENIZER).collect()
    assert sorted((r.start, r.n_tokens) for r in found) in ([(0, 3), (3, 3), (6, 2)], [(0, 2), (2, 3), (5, 3)])
    assert token_files.encoded_documents(documents.limit(0), TOKENIZER).count() == 0
