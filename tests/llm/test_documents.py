"""Corpus operators on small tables with odd rows, against brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from costpulse.llm import divergence, edit_counts, kneser_ney, lattice, mixing, packing, simhash, suffix_dedup, token_files
from costpulse.llm.tokens import default_tokenizer

WORDS = "the of and river stone walks under bright grey evening market letters quiet Élan naïve".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, row string, id bigint, size string"


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n)) + "."


SHARED = sentence(99, 14)
LONG = " ".join(sentence(i, 30) for i in range(400))
ROWS = [
    (3, sentence(1, 40) + " " + SHARED, "en", "a"),
    (1, sentence(2, 40) + "\n" + SHARED + " tail", "en", "b"),
    (2, sentence(1, 40) + " " + SHARED, "en", "a"),
    (2, sentence(1, 40) + " " + SHARED, "en", "a"),
    (2, "another text under a repeated id", "en", None),
    (None, SHARED, None, "c"),
    (4, None, "en", "c"),
    (5, "", "fr", "c"),
    (6, " \t\n ", "fr", "b"),
    (7, LONG, "en", "a"),
    (8, "éééééééééééééééééééééééééé " * 3, "fr", "b"),
    (9, "call +49 170 1234567 or mail a.b@example.org now", None, None),
    (10, "one two three four five " * 6, "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 0, "y") for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(default_tokenizer())
    return lambda text: encoder.encode(text or "", add_special_tokens=False).ids


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    none = docs.where("false")
    token_files.write_token_files(none, f"{tmp_path}/files", default_tokenizer(), 2)
    for found in (
        token_files.read_token_files(spark, f"{tmp_path}/files"),
        packing.pack(none, default_tokenizer(), 1),
        simhash.near_duplicates(none),
        suffix_dedup.cut_repeats(none),
        divergence.judge(none, ["doc_id"]),
        lattice.score_documents(none, default_tokenizer()),
        kneser_ney.classify(none, none.select("doc_id")),
        mixing.mix(none.withColumn("n", F.lit(1)), "n", "source", ["doc_id"]),
        edit_counts.with_token_trees(none, default_tokenizer()),
    ):
        assert found.collect() == []


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/files", default_tokenizer(), end_id=2, page_tokens=50)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    texts = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        texts[doc_id].append([*tokenizer(text), 2])
    at = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids in texts[row.doc_id] and row.start == at and row.n_tokens == len(ids)
        at += len(ids)


def test_packing_places_every_token_once(docs, tokenizer):
    pieces = packing.pack(docs, default_tokenizer(), end_id=1, limit=64, run_tokens=500).collect()
    texts = Counter((doc_id, *tokenizer(text), 1) for doc_id, text, *_ in ROWS)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        if p.start == 0:
            by_doc[p.doc_id].append([])
        assert len(by_doc[p.doc_id][-1]) == p.start
        by_doc[p.doc_id][-1] += ids
        assert sum(by_sequence[p.sequence_id]) == p.offset
        by_sequence[p.sequence_id].append(p.length)
    assert Counter((i, *ids) for i, found in by_doc.items() for ids in found) == texts
    assert max(map(sum, by_sequence.values())) <= 64


def test_cuts_cost_least():
    rng = np.random.default_rng(3)
    for _ in range(50):
        positions = np.cumsum(rng.integers(1, 6, 12))
        penalties = rng.integers(0, 9, 12).astype(float)
        best = {0: 0.0}
        for at, penalty in zip(positions.tolist(), penalties):
            best[at] = min(c + 10 - (at - b) + penalty for b, c in best.items() if at - b <= 10)
        cuts = positions[packing.choose_cuts(positions, penalties, 10)].tolist()
        cost = sum(10 - (b - a) + penalties[positions.tolist().index(b)] for a, b in zip([0, *cuts], cuts))
        assert cost == best[int(positions[-1])]


def test_simhash_groups(docs):
    rows = simhash.near_duplicates(docs).collect()
    groups = defaultdict(set)
    for row in rows:
        groups[row.component_id].add(row.doc_id)
    assert len(rows) == len(ROWS)
    assert {2, 3} <= groups[2] and {4, 5, 6} <= groups[4]  # equal texts; texts without words
    assert groups[1] == {1} and groups[7] == {7}


def test_passages_are_cut_as_by_brute_force(docs):
    texts = [(2**63 - 1 if i is None else i, (text or "").encode()) for i, text, *_ in ROWS]
    lowest: dict[bytes, int] = {}
    for i, text in texts:
        for k in range(len(text) - 49):
            lowest[text[k : k + 50]] = min(i, lowest.get(text[k : k + 50], i))
    expected = []
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if lowest[text[k : k + 50]] < i:
                gone[k : k + 50] = True
        expected.append((i, len(text), int(gone.sum()), bytes(b for b, g in zip(text, gone) if not g)))
    found = suffix_dedup.cut_repeats(docs, chunk_bytes=2000).collect()
    assert sorted((2**63 - 1 if r.row.doc_id is None else r.row.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    assert all(sum(s.length for s in r.spans) == r.n_removed for r in found)


def test_cutting_can_keep_characters_whole(docs):
    for row in suffix_dedup.cut_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_quality_measures(docs):
    rows = {(r.row.doc_id, r.n_words): r for r in divergence.judge(docs, ["doc_id"]).collect()}
    repeats = rows[10, 30]
    assert (repeats.n_repeat_words, repeats.word_chars, repeats.base_failed, repeats.kept) == (30, 114, True, False)
    assert rows[4, 0].base_failed and rows[5, 0].base_failed and rows[6, 0].base_failed
    assert rows[7, 12000].kept


def prose(seed: int, common: str, letters: str, n: int = 150) -> str:
    """Made-up text: two fifths common words, the rest random strings of the given letters."""
    rng = np.random.default_rng(seed)
    rare = ["".join(rng.choice(list(letters), 7)) for _ in range(n)]
    return " ".join(str(rng.choice(common.split())) if rng.random() < 0.4 else word for word in rare)


def test_texts_in_another_language_are_rejected(spark):
    english, german = "the of and to in that is was for with", "der die und das ist nicht ein zu mit von"
    rows = [(i, prose(i, english, "abcdefghiklmnorstu"), "en") for i in range(200)]
    rows += [(i, prose(i, german, "abcdefghiklmnorstu"), "de") for i in range(200, 400)]
    rows += [(i, prose(i, german, "abcdefghiklmnorstu"), "en") for i in range(400, 405)]
    rows += [(i, prose(i, english, "abcdefghiklmnorstu"), "de") for i in range(405, 410)]
    found = divergence.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ["doc_id"]).collect()
    kept = {r.row.doc_id for r in found if r.kept}
    assert not kept & set(range(400, 410)) and len(kept) >= 396


def test_rare_languages_have_references_of_their_own(spark):
    rows = [(i, prose(i, "the of and to in that is was", "abcdefghiklmnorstu", 6000), "en") for i in range(100)]
    rows += [(i, prose(i, "и в не на я что он с", "абвгдежзиклмнопрст", 45), "ru") for i in range(100, 108)]
    found = divergence.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ["doc_id"]).collect()
    assert {r.row.doc_id for r in found if r.kept} == set(range(108))


def test_distance_is_bounded_and_zero_for_equal_histograms():
    reference = np.array([1.0, 2.0, 1.0])
    found = divergence.distance(np.array([[2, 4, 2], [0, 0, 0], [0, 0, 9]]), reference)
    assert found[0] == 0 and found[1] == 1 and 0 < found[2] < 1
    assert divergence.distance(np.array([[3, 0]]), np.array([0.0, 1.0]))[0] == 1


def test_mix_meets_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 900), ("a", 100), ("b", 10), ("b", 0), ("c", 200), (None, 40), ("c", None)] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    found = mixing.mix(docs, "n", "source", ["doc_id"]).collect()
    taken, targets = Counter(), {}
    for r in found:
        assert r.mix.copies * (r.n or 0) + r.mix.part <= 3 * (r.n or 0)
        taken[r.source] += r.mix.copies * (r.n or 0) + r.mix.part
        targets[r.source] = r.mix.target
    # b, c and the null source stop at three times their sizes of 20, 400 and 80; a gets the rest of 2500.
    assert targets == pytest.approx({"a": 1000.0, "b": 60.0, "c": 1200.0, None: 240.0})
    assert taken == {"a": 1000, "b": 60, "c": 1200, None: 240}
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(5), "n", "source", ["doc_id"]).collect()))


def test_repetitions_keep_texts_whole_but_for_one(docs):
    sized = docs.withColumn("n", mixing.word_count(docs["text"]))
    mixed = mixing.mix(sized, "n", "source", ["doc_id", "text"]).persist()
    total = mixed.select(F.sum(F.col("mix.copies") * F.col("n") + F.col("mix.part"))).first()[0]
    repeated = mixing.repeated(mixed, "text", "n")
    assert repeated.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == total


def test_recount_equals_counting_the_edited_text(docs, tokenizer):
    pattern = r"stone|[a-z.]+@[a-z.]+| under |\n"
    trees = edit_counts.with_token_trees(docs, default_tokenizer(), leaf_words=4)
    edited = trees.withColumn("edits", edit_counts.pattern_edits(trees["text"], pattern, "Xy"))
    expected = Counter((i, len(tokenizer(t)), len(tokenizer(re.sub(pattern, "Xy", t or "")))) for i, t, *_ in ROWS)
    clashing = docs.withColumns({"n_tokens": F.lit("old"), "n_leaves_read": F.lit("old")})
    for counted in (
        edit_counts.recount(edited, default_tokenizer()),
        edit_counts.recount_replaced(clashing, default_tokenizer(), pattern, "Xy", leaf_words=4),
    ):
        assert Counter((r.doc_id, r.n_tokens_before, r.n_tokens) for r in counted.collect()) == expected


def test_subword_scores(docs):
    rows = lattice.score_documents(docs, default_tokenizer()).collect()
    assert len(rows) == len(ROWS)
    held = {i for i, *_ in ROWS if i is not None and zlib.crc32(str(i).encode()) % 10 == 0}
    assert {r.doc_id for r in rows if r.held_out} == held
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in rows)


def test_lattice_sums_over_all_cuts(tmp_path):
    vocabulary = {"a": 0, "b": 1, "ab": 2, "a</w>": 3, "b</w>": 4, "ab</w>": 5}
    path = os.path.join(tmp_path, "vocabulary.json")
    with open(path, "w") as file:
        json.dump({"model": {"vocab": vocabulary}}, file)
    spelled, final = lattice.read_pieces(path)
    table = np.frombuffer(b"abab", np.uint8).reshape(1, 4)
    found = lattice.Lattice(table, lattice.Pieces.build(spelled, final), np.log(np.full(6, 1 / 6)))
    assert np.exp(found.total[0]) == pytest.approx(6**-4 + 2 * 6**-3 + 6**-2)


def test_character_model_is_a_distribution_and_rejects_noise(spark):
    good = [(i, sentence(i, 60), "en") for i in range(60)]
    noise = "".join(np.random.default_rng(5).choice(list("#|%qxz7"), 400))
    docs = spark.createDataFrame([*good, (100, noise, "en"), (101, None, "en"), (102, sentence(500, 60), None)], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 50").select("doc_id")
    kept = {r.doc_id: r.kept for r in kneser_ney.classify(docs, trusted).collect()}
    assert not kept[100] and not kept[101] and kept[102] and sum(kept[i] for i in range(60)) >= 57
    sums = kneser_ney.probabilities(kneser_ney.count_grams(docs)).groupBy(F.shiftright("gram", 5)).agg(F.sum("p").alias("p"))
    low, high = sums.agg(F.min("p"), F.max("p")).first()
    assert low == pytest.approx(1) and high == pytest.approx(1)


def test_ordinary_words_repeated_are_rejected(spark):
    common = "the of and to in that is was for with"
    rows = [(i, prose(i, common, "aeinst"), "en") for i in range(100)]
    rows += [(100 + i, " ".join([word] * 100), "en") for i, word in enumerate(common.split())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = kneser_ney.classify(docs, docs.where("doc_id < 80").select("doc_id")).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert max(kept) < 100 and len(kept) >= 95
