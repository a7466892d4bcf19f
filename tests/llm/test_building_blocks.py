"""Codes, formats, suffix order, components and vector groups against brute force."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from costpulse.llm import divergence, embeddings, golay, patched_frames, simhash, suffix_dedup
from costpulse.llm.components import connected_components
from costpulse.llm.induced_sort import sorted_suffixes
from costpulse.llm.storage import SHUFFLE_CLEANUP, stored


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 1000])
def test_pages_round_trip(n):
    rng = np.random.default_rng(n)
    for most in (1, 2, 49_000, 2**32):
        values = rng.integers(0, most, n, dtype=np.uint64).astype(np.uint32)
        values[::50] = 2**32 - 1
        page = patched_frames.encode(values)
        assert np.array_equal(patched_frames.decode(page), values)
        assert np.array_equal(patched_frames.decode(page, 2, 4), values[256:512])


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    flips = (1 << rng.integers(0, 23, 3000)) | (1 << rng.integers(0, 23, 3000))
    a, b = golay.nearby_codewords(words), golay.nearby_codewords(words ^ flips)
    assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2)).all()


def test_fingerprints_within_two_bits_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 500, dtype=np.uint64)
    near = prints ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64))
    keys, rows = simhash.segment_keys(np.concatenate([prints, near]))
    own = [set() for _ in range(1000)]
    for key, row in zip(keys.tolist(), rows.tolist()):
        own[row].add(key)
    assert all(own[i] & own[i + 500] for i in range(500))


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 90)), 0).astype(np.uint8)
        depth = int(rng.integers(3, 20))
        at, lcp = (np.concatenate(x) for x in zip(*sorted_suffixes(text, depth, memory_records=7)))
        own = [text.tobytes()[i : i + depth] for i in at]
        assert sorted(at.tolist()) == list(range(len(text))) and own == sorted(own, reverse=True)
        for before, here, n in zip(own, own[1:], lcp[1:].tolist()):
            assert before[:n] == here[:n] and (n == depth or before[n : n + 1] != here[n : n + 1])


def test_components_of_a_chain_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 51), (51, 50), (60, 60), (70, None)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(21)}, 50: 50, 51: 50}


def test_vector_groups(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.15, size=12)).tolist(), i % 2) for i in range(90)]
    rows += [(100, rows[0][1], 0), (100, rows[0][1], 0), (101, [2 * x for x in rows[0][1]], 0), (102, rows[0][1], None)]
    rows += [(103, None, 0), (104, [0.0] * 12, 0), (105, [float("nan")] * 12, 0), (106, [None] * 12, 0), (107, [1.0, 2.0], 0), (108, [], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(table, threshold=0.93, tile_rows=16).collect()

    ids = [2**63 - 1 if r[0] is None else r[0] for r in rows]
    usable = [r[1] is not None and len(r[1]) == 12 and None not in r[1] and bool(np.isfinite(r[1]).all()) and any(r[1]) and r[2] is not None for r in rows]
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) if ok else np.zeros(12) for r, ok in zip(rows, usable)])
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    low = list(ids)
    for _ in rows:
        low = [min([low[i], *(low[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(rows))]
    assert linked.sum() > 100
    expected = sorted(zip(ids, linked.sum(axis=1).tolist(), low))
    top = lambda x: 2**63 - 1 if x is None else x
    assert sorted((top(r.vec_id), r.n_links, top(r.component_id)) for r in found) == expected
    assert embeddings.near_duplicate_vectors(table.where("false")).collect() == []


def test_shards_follow_the_text_and_not_only_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 100)
    shared = "a passage that two documents have in common, word for word, and no other"  # made-up text
    docs = spark.createDataFrame([(i, f"{i} " * 20 + (shared if i in (3, 7) else "")) for i in range(40)], "doc_id long, text string")
    chunks = suffix_dedup.store_chunks(docs, "doc_id", "text", 1 << 20)
    size = docs.selectExpr("sum(octet_length(text))").first()[0]
    assert suffix_dedup.shard_count(chunks) == -(-size // 100) > 4
    removed = {r.row.doc_id: r.n_removed for r in suffix_dedup.cut_repeats(docs).where("n_removed > 0").collect()}
    assert removed[7] == len(shared) + 1


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        return {f for _, _, names in os.walk(spark.conf.get("spark.local.dir")) for f in names if f.startswith("shuffle_")}

    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffle_files()
    totals = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    found = stored(totals.join(totals.withColumnRenamed("count", "n"), "k"), "totals")
    assert not shuffle_files() - before
    assert found.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_character_classes_are_counted_in_little_memory():
    texts = ["", "Ab 1é#", None, "x" * (3 << 20), "", "9" * (1 << 20), "é" * (1 << 20), "Z"]  # made up for the test
    column = pa.array(texts)
    tracemalloc.start()
    found = divergence.class_counts(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
    for text, counts in zip(texts, found):
        assert np.array_equal(counts, np.bincount(divergence.CLASSES[list((text or "").encode())], minlength=9))
