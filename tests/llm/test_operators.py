"""Corpus operators against brute force, round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import (
    language_id,
    line_frequency,
    log_bilinear,
    mixing,
    near_duplicates,
    nn_descent,
    packing,
    sharding,
    toxicity,
    warc,
)
from tallyframe.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts in two invented languages, with copies, near copies and odd rows."""
    rng = random.Random(3)
    rows = []
    for i in range(60):
        lang, letters = ("xa", "aeioulmnr") if i % 2 else ("xb", "uyktpszfo")
        rows.append((i, made_up_text(rng, letters, 120), lang, None if i % 7 == 0 else f"s{i % 3}", 1))
    near = rows[5][1].split()
    near[60] = "changed"
    rows += [(60 + i, rows[4][1], "xb", "s0", 1) for i in range(20)]
    rows += [(80, " ".join(near), "xa", "s1", 1), (81, None, None, None, None), (82, "", "xa", "s1", 0)]
    rows += [(83, " \n\t ", "xa", "s1", 4), (84, "two words", "xa", "s2", 9), (85, "b" * 50_000, "xb", "s2", 50_000)]
    rows += [(86, "again and over " * 4000, "xa", "s0", 60_000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def texts_of(documents):
    return {r.doc_id: r.text for r in documents.collect()}


def test_near_duplicates_match_an_exact_join(documents):
    sets = {}
    for doc_id, text in texts_of(documents).items():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    lowest = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_duplicates.duplicate_groups(documents, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), lowest[i], lowest[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_are_found_among_many_texts_with_one_passage(spark):
    rng = random.Random(12)
    passage = made_up_text(rng, "abcdefghij", 300)
    rows = []
    for i in range(300):
        own = made_up_text(rng, "klmnopqrst", 62)
        rows += [(2 * i + k, f"{passage} {own} {made_up_text(rng, 'uvwxyz', 36)}", "x", "s", 1) for k in range(2)]
    found = near_duplicates.duplicate_groups(spark.createDataFrame(rows, SCHEMA), width=4).collect()
    assert all(r.component_id in (r.doc_id, r.doc_id - r.doc_id % 2) for r in found)
    assert sum(not r.kept for r in found) >= 0.97 * 300


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(5, 200)] + [(900, 901), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 5 for i in range(5, 201)}, 900: 900, 901: 900}


def test_quality_measures_match_brute_force(documents):
    for row in line_frequency.document_measures(documents).join(documents, "doc_id").collect():
        text = row.text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_boilerplate_depletes_documents_but_copies_do_not(spark):
    rng = random.Random(5)
    # Made-up pages: one host repeats a long banner, another posts one text many times.
    banner = made_up_text(rng, "abcdefgh", 200)
    rows = [(i, f"{banner}\n{made_up_text(rng, 'ijklmnop', 60)}", "x", "banners", 1) for i in range(40)]
    post = "\n".join(made_up_text(rng, "qrstuvwx", 60) for _ in range(5))
    rows += [(100 + i, post, "x", "posts", 1) for i in range(40)]
    kept = {r.doc_id for r in line_frequency.judged_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(100, 140))


def test_pages_with_several_shared_lines_are_depleted(spark):
    rng = random.Random(6)
    # Made-up pages: a header, a menu and a footer around one line of each page's own.
    header, menu, footer = (made_up_text(rng, "abcdefgh", 60) for _ in range(3))
    rows = [(i, f"{header}\n{menu}\n{made_up_text(rng, 'ijklmnop', 40)}\n{footer}", "x", "pages", 1) for i in range(40)]
    rows += [(100 + i, rows[0][1], "x", "pages", 1) for i in range(60)]
    # Near copies of one post, each with one word changed.
    post = made_up_text(rng, "qrstuvwx", 300).split()
    for i in range(80):
        near = [*post[: 3 * i], f"changed{i}", *post[3 * i + 1 :]]
        rows.append((200 + i, "\n".join(" ".join(near[k : k + 30]) for k in range(0, 300, 30)), "x", "posts", 1))
    kept = {r.doc_id for r in line_frequency.judged_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(200, 280))


def test_repeated_rows_do_not_make_a_document_depleted(spark):
    rng = random.Random(10)
    # Made-up pages: a short footer below a text of each page's own.
    footer = made_up_text(rng, "abcdefgh", 30)
    rows = [(i, f"{made_up_text(rng, 'ijklmnop', 60)}\n{footer}", "x", "pages", 1) for i in range(40)]
    found = line_frequency.judged_documents(spark.createDataFrame(rows + rows[:1] * 3, SCHEMA)).collect()
    assert len(found) == 43 and all(r.kept and r.removed_chars == len(footer) for r in found)


def test_disguised_words_are_restored():
    # Invented insults stand for real ones.
    words = {"grumblot": 30.0, "thing": 50.0, "that": 90.0, "other": 60.0}
    known = toxicity.ToxicWords({"grumblot": 6.0}, -3.0, words)
    for text in ["a grumblot", "grumbl0t", "g r u m b l o t", "GRUUUMBLOOOT!", "grumb1ot"]:
        assert known.score(text) > 0.9, text
    assert known.score("that other thing 1234 a@b.c") < 0.1 and known.score(None) == known.score("")


def test_words_written_mostly_in_digits_and_symbols_are_restored():
    # Invented insults stand for real ones.
    words = {"glibot": 30.0, "zog": 20.0, "thing": 50.0, "that": 90.0, "other": 60.0}
    known = toxicity.ToxicWords({"glibot": 6.0, "zog": 6.0}, -3.0, words)
    for text in ["a 6l1807", "9|!b0+", "g l ! b o t", "g 1 ! 8 0 t", "z o g", "20g", "z 0 g"]:
        assert known.score(text) > 0.9, text
    for text in ["1234 5678", "a 1 b 2 c 3", "4x4 and 3d", "$100 + 20%", "it is 10 ! 20"]:
        assert known.score(text) < 0.1, text


def test_toxic_words_are_learned_despite_copies(spark):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, "abcdefg", 40) + (" vilething" if i % 5 == 0 else ""), None, None, 1) for i in range(400)]
    rows += [(1000 + i, rows[0][1], None, None, 1) for i in range(100)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = documents.select("doc_id", F.col("text").contains("vilething").cast("int").alias("toxic"))
    known = toxicity.learn(documents, labels)
    assert set(known.evidence) <= {"vilething", "vilet-"} and known.evidence
    assert toxicity.learn(documents, labels.limit(0)).evidence == {}


def test_packing_is_whole_and_tight(documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    pieces = packing.token_pieces(documents, file).collect()
    for doc_id, text in texts_of(documents).items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    placed = packing.packed_documents(documents, file).collect()
    ends = Counter()
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 2048 and sum(ends.values()) > 0.9 * 2048 * (len(ends) - 1)


def test_every_latin_letter_gets_the_tokenizers_ids():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(file)
    letters = [chr(i) for i in range(0x250) if chr(i).isalpha()]
    texts = ["nº 5", "µm", "1ª", "Señorª.", *letters, *(f"a{letter}b" for letter in letters)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_other_tokenizers_encode_texts_whole():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["two  words\n", None, " é 12"]
    expected = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_columns_with_clashing_names_stay(documents):
    clashing = documents.select("*", *[F.lit(name).alias(name) for name in ("part", "parts", "times", "split", "copy")])
    assert mixing.mixed_texts(clashing, block_words=8).where("parts = 'parts' and copy = 'copy'").count() > 0
    pieces = documents.select("doc_id", F.lit(0).alias("start"), F.lit(5).alias("length"), F.lit("own").alias("part"))
    assert packing.packed(pieces).where("part = 'own'").count() == documents.count()


@pytest.mark.parametrize("mix", [mixing.mixed_documents, mixing.mixed_texts])
def test_drawn_blocks_are_not_broadcast(documents, mix):
    plan = mix(documents, block_words=8)._jdf.queryExecution().executedPlan().toString()
    [join] = [line for line in plan.splitlines() if "Join [source_key" in line and "block" in line]
    assert "SortMergeJoin" in join


@pytest.mark.parametrize("mix", [mixing.mixed_documents, mixing.mixed_texts])
def test_word_sums_of_many_sources_are_not_broadcast(documents, mix):
    plan = mix(documents, block_words=8)._jdf.queryExecution().executedPlan().toString()
    [join] = [line for line in plan.splitlines() if "Join [" in line and "part#" in line]
    assert "SortMergeJoin" in join


def test_mix_meets_targets(documents):
    rows = mixing.mixed_documents(documents, block_words=8).collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 12 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows) == sorted(mixing.mixed_documents(documents, block_words=8).collect())
    texts = mixing.mixed_texts(documents, block_words=8)
    assert texts.columns == documents.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())


def test_permutation_visits_every_place():
    for size in (1, 2, 7, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 99))) == index.tolist()


def test_language_model_is_normalised():
    sizes = np.sort(np.random.default_rng(1).poisson(40, 300) + 1)[::-1]
    model, rng = log_bilinear.LogBilinear(sizes), np.random.default_rng(2)
    squares, met = np.ones(len(model.vectors), np.float32), np.zeros(len(model.vectors), np.float32)
    for _ in range(20):
        model.learn(*rng.integers(0, 300, (3, 500)), squares, met, rng)
    for first, second in ((300, 300), (300, 7), (3, 299)):
        logs = model.log_probabilities(np.full(300, first), np.full(300, second), np.arange(300))
        assert np.exp(logs.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_large_scores_are_normalised():
    context, outputs = np.array([[300, 1], [-300, 1], [1, 1]], np.float32), np.array([[1, 0], [-1, 2]], np.float32)
    found = log_bilinear.normalised(context, outputs, np.array([0, 0, 1]))
    assert found.tolist() == pytest.approx([0, -602, -math.log(2)])


def test_gradients_of_a_vector_are_added_up():
    rng = np.random.default_rng(5)
    keys = np.concatenate([rng.integers(0, 40, 300), np.full(200, 41), [50]])
    vectors = np.append(rng.normal(size=(100, 3)), np.zeros((1, 3)), axis=0)
    places = rng.integers(0, 100, len(keys))
    wanted = np.zeros((51, 3))
    np.add.at(wanted, keys, vectors[places])
    used, times, sums = log_bilinear.added_up(keys, places, vectors)
    assert sorted(used) == sorted(set(keys.tolist())) and (times == np.bincount(keys)[used]).all()
    assert np.allclose(sums, wanted[used])


def test_repeated_words_are_looked_up_once():
    class Asked(dict):
        def get(self, word, default=None):
            asked.append(word)
            return super().get(word, default)

    asked, endings = [], np.arange(3, 3 + log_bilinear.ENDINGS)
    sizes = np.ones(3 + log_bilinear.ENDINGS)
    words = log_bilinear.Vocabulary(Asked({"": 0, "a": 1, "b": 2}), np.ones(3), np.array([0, 1, 2, 0]), endings, 0, sizes)
    tokens = words.encode(["a B\x0ba", None, " xyz  b\n"])
    assert sorted(asked) == ["", "a", "b", "xyz"]
    first, second, items = words.contexts(tokens)
    other, before = endings[log_bilinear.ending("xyz")], len(sizes)
    assert items.tolist() == [1, 2, 1, 0, 0, other, 2, 0]
    assert second.tolist() == [before, 1, 2, 1, before, before, other, 2]
    assert first.tolist() == [before, before, 1, 2, before, before, before, other]


def test_most_frequent_words_are_found_without_ordering_the_rare_ones(spark):
    rows = [(f"w{i}", 1 + 60 // (i + 1)) for i in range(200)]
    counts = spark.createDataFrame(rows, "word string, c long").repartition(4)
    for n in (0, 1, 7, 30, 100, 500):
        found = log_bilinear.most_frequent(counts, n)
        assert sorted(map(tuple, found.collect())) == sorted(sorted(rows, key=lambda row: (-row[1], row[0]))[:n])
    assert log_bilinear.most_frequent(counts.where("false"), 5).count() == 0


def test_word_frequencies_behind_the_language_model_equal_brute_force(documents):
    repeated = documents.union(documents.where("doc_id in (3, 81)"))
    rows = log_bilinear.scored_documents(repeated).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in repeated.collect()]
    counts = Counter(w for i, tokens in texts if zlib.crc32(str(i).encode()) % 7 != 2 for w in tokens)
    total, logs = sum(counts.values()), {}
    for doc_id, tokens in texts:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        logs.setdefault(doc_id, []).append((len(tokens), sum(w in counts for w in tokens), base))
    assert len(rows) == len(texts)
    for r in rows:
        n_tokens, n_known, base = logs[r.doc_id][0]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    # Made-up texts in which a word allows only four others after it.
    rng, rows = random.Random(4), []
    for doc_id in range(700):
        word, words = 0, []
        for _ in range(150):
            word = (word * 7 + rng.randint(1, 4)) % 200
            words.append(f"w{word}")
        rows.append((doc_id, " ".join(words)))
    scored = log_bilinear.scored_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    held_out = scored.where("held_out").agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    assert held_out[2] - held_out[1] > 0.2 * held_out[0]


def test_languages_are_told_apart(documents):
    rows = language_id.identified_documents(documents).join(documents, "doc_id").collect()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {81, 82, 83}
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows if r.doc_id < 60)


def test_texts_in_no_labelled_language_are_dropped(spark):
    rng = random.Random(9)
    # Made-up texts: two labelled languages, an unlabelled one and letters at random.
    rows = [(i, made_up_text(rng, ("aeioulmnr", "uyktpszfo")[i % 2], 150), ("xa", "xb")[i % 2], "s", 1) for i in range(120)]
    rows += [(200 + i, made_up_text(rng, "bcdghjqvwx", 150), None, "s", 1) for i in range(10)]
    rows += [(300 + i, made_up_text(rng, "abcdefghijklmnopqrstuvwxyz", 150), None, "s", 1) for i in range(10)]
    found = language_id.documents_in_known_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found} == set(range(120))


def test_signs_that_are_no_letters_are_no_language():
    assert [language_id.plain_letters(text) for text in ("½ ² ³", "12 _", "Zwei² é")] == ["", "", "zwei² é"]


def test_cross_parsing_counts_greedy_phrases():
    parser = language_id.CrossParser({"x": "abcabd", "y": "zzz"})
    assert parser.phrases(["abdabc", "ccc"])[:, 0].tolist() == [2, 3]


def test_shards_are_gapless_and_grow_into_the_new_one(documents):
    rows = sharding.shuffled_shards(documents, shards=5).collect()
    assert len(rows) == documents.count()
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 5) for r in rows)


def test_shards_of_several_parts_and_buckets_hold_every_record_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_PARTS", 6)
    rows = [(i % 700, f"text {i % 900} " + "long " * (i % 50)) for i in range(3000)] + [(None, None), (7, ""), (7, "")]
    records = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    written = sharding.write_shards(records, str(tmp_path / "shards"), 2, bucket_bytes=2000, part_bytes=5000)
    found = written.select("record.*", "shard", "part", "slot").collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    assert sorted([(r.doc_id, r.text) for r in found], key=order) == sorted(rows, key=order)
    assert {r.part for r in found} == set(range(6))
    for shard in range(2):
        mine = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert [r.part for r in mine] == sorted(r.part for r in mine)


def test_shard_sizes_and_checksums_match_brute_force(documents):
    found = {r.doc_id: (r["size"], r.text_crc32) for r in sharding.shuffled_shards(documents, shards=3).collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in documents.select("doc_id", "text").collect()}
    assert found == {key: (len(text) + 16, zlib.crc32(text)) for key, text in texts.items()}


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(1500, 8)).astype(np.float32)
    matrix[300:360] = matrix[7]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(1500, None), (1520, [0.0] * 8), (1540, [None] * 8), (1560, [float("nan")] * 8), (1580, [1.0])]
    monkeypatch.setattr(nn_descent, "BLOCK_VECTORS", 100)
    found = nn_descent.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=10).collect()
    exact = matrix.astype(float) @ matrix.astype(float).T
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 11)) and own[0][2] == pytest.approx(exact[query, own[0][1]])
        order = [i for i in np.lexsort((np.arange(1500), -exact[query].round(9))) if i != query][:10]
        hits += len({i for _, i, _ in own} & set(order))
    assert hits >= 0.9 * 750
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nn_descent.nearest(empty, "vec_id % 20 = 0").count() == 0


def test_nearest_vectors_are_found_without_storing_the_table_many_times(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = 3 * rng.normal(size=(40, 32))
    matrix = (centres[rng.integers(40, size=4000)] + rng.normal(size=(4000, 32))).astype(np.float32)
    monkeypatch.setattr(nn_descent, "BLOCK_VECTORS", 200)
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    stored = lambda: sum(path.stat().st_size for path in folder.rglob("*.parquet"))
    before = stored()
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<float>")
    found = nn_descent.nearest(vectors, "vec_id % 20 = 0").collect()
    assert stored() - before < 2 * matrix.nbytes
    exact = matrix[::20].astype(float) @ matrix.astype(float).T
    exact[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    nearest = {(20 * i, j) for i, row in enumerate(exact) for j in np.argsort(-row)[:20]}
    assert len(found) == len(nearest)
    assert len(nearest & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(nearest)


def test_archives_round_trip_and_salvage(spark, tmp_path):
    html = ["<p>é</p>", None, "", "WARC/1.0\r\n\r\n", "<p>é</p>", "x" * 100_000]
    pages = spark.createDataFrame([(i, None if i else "http://a.example/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert [rows[i].refers_to for i in range(6)] == [None, None, 1, None, 0, None]
    assert [rows[i].payload_bytes for i in range(6)] == [len((h or "").encode()) for h in html]

    warc.write_archives(pages.where("page_id in (0, 3, 5)").coalesce(1), str(tmp_path / "w"), archive_bytes=1 << 30)
    [file] = [p for p in (tmp_path / "w").iterdir() if p.suffix == ".txt"]
    data = file.read_bytes()
    sound = list(warc.salvage(data))
    assert len(sound) == 3 and not any(r.problem for r in sound)
    # Deliberately damage the second record, plain and gzipped.
    at = sound[1].offset
    broken = data[:at] + b"garbage" + data[at + 7 :]
    records = list(warc.salvage(broken))
    assert [r.offset for r in records if r.headers][0] == 0 and records[-1].offset == sound[2].offset
    assert sum(r.gap for r in records) == sound[2].offset - at
    members = [gzip.compress(data[a:b]) for a, b in zip([r.offset for r in sound], [*[r.offset for r in sound[1:]], len(data)])]
    members[1] = members[1][:-12]
    records = list(warc.salvage(b"".join(members)))
    assert sum(bool(r.headers) for r in records) == 2 and sum(r.gap for r in records) == len(members[1])


def test_archived_pages_match_brute_force(spark):
    # Made-up pages with equal payloads, repeated rows, one id with two payloads and no id at all.
    pages = [(i, "u", f"<p>{i % 4}</p>" * 9) for i in range(12)] + [(3, "u", "<p>3</p>" * 9), (3, "u", "other"), (None, None, None)]
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = page_id is not None and first[html] < page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, "revisit" if revisit else "response", first[html] if revisit else None))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert sorted(map(repr, map(tuple, warc.archived_pages(table).collect()))) == sorted(map(repr, expected))
    assert warc.archived_pages(table.limit(0)).count() == 0


def test_gzipped_archives_are_read_in_linear_time(spark):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4000\r\n\r\n" + os.urandom(4000) + b"\r\n\r\n"
    member = gzip.compress(record)

    def seconds(members):
        data, begin = member * members, time.process_time()
        assert sum(bool(r.headers) for r in warc.salvage(data)) == members
        return time.process_time() - begin

    assert seconds(8000) < 8 * seconds(2000) + 0.5


@pytest.mark.parametrize(
    "job",
    [
        near_duplicates.duplicate_groups, line_frequency.judged_documents, packing.packed_documents, mixing.mixed_documents,
        mixing.mixed_texts, log_bilinear.scored_documents, language_id.identified_documents, sharding.shuffled_shards,
    ],
)
def test_empty_tables_give_empty_results(documents, job):
    assert job(documents.limit(0)).count() == 0
