"""Near-duplicate documents by SimHash, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.llm.batches import text_slices
from costpulse.llm.components import connected_components, spanning_links
from costpulse.llm.golay import nearby_codewords
from costpulse.llm.storage import stored

SEED = 42
#: First bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle - 1 :] or ends[-1:])
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        block = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """(id, key, fingerprint) for every row; the fingerprint's 64 bits are a signed long.

    ``key`` is ``row_key``, which stands for the row where ids repeat.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            columns = [batch.column("id"), batch.column("key"), pa.array(prints)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "fingerprint"])

    chosen = docs.select(
        docs[id_column].cast("bigint").alias("id"),
        row_key(docs, id_column, text_column).alias("key"),
        docs[text_column].cast("string").alias("text"),
    )
    return chosen.mapInArrow(rows, "id bigint, key bigint, fingerprint bigint")


def row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """A hash of id and text: only exact repeats of a row share it."""
    return F.xxhash64(docs[id_column], F.lit("|"), docs[text_column])


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, of which any two within 2 bits share one, and each key's row.

    With 2 errors among three segments, one segment has none. A key holds such a
    segment exactly, and the next one by one of its nearby codewords.
    """
    keys, rows = [], []
    parts = [prints >> np.uint64(at) & np.uint64((1 << n) - 1) for at, n in SEGMENTS]
    for i, exact in enumerate(parts):
        codes = nearby_codewords(parts[(i + 1) % 3])
        row, column = np.nonzero(codes >= 0)
        keys.append(i << 40 | exact[row].astype(np.int64) << 12 | codes[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def link_buckets(keys: np.ndarray, prints: np.ndarray, block: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each bucket (rows of one key, which lie together).

    Two fingerprints are within 2 bits if and only if some word is within 1 bit of
    both. All fingerprints around such a word are linked to the smallest of them:
    this joins the same fingerprints as all pairs would, at a cost that grows with
    the bucket and not with its square. Of all links found, only enough to join the
    same fingerprints are returned. ``block`` bounds the words held at a time.
    """
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    shared = np.flatnonzero(same[1:] | same[:-1])
    keys, prints = keys[shared], prints[shared]
    found_a, found_b = [], []
    bucket = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else keys
    passes = 1 + 65 * len(keys) // block
    for i, (at, n) in enumerate(SEGMENTS):
        own = np.flatnonzero(keys >> 40 == i)
        flips = [0, *(1 << b for b in range(64) if not at <= b < at + n)]
        for turn in range(passes if len(own) else 0):
            words, rows = [], []
            for flip in flips:
                word = prints[own] ^ np.uint64(flip)
                chosen = np.flatnonzero((word * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(passes) == turn)
                words.append(word[chosen])
                rows.append(own[chosen])
            word, row = np.concatenate(words), np.concatenate(rows)
            order = np.lexsort((prints[row], word, bucket[row]))
            word, row = word[order], row[order]
            new = np.concatenate([[True], (word[1:] != word[:-1]) | (bucket[row[1:]] != bucket[row[:-1]])])[: len(row)]
            smallest = prints[row[np.flatnonzero(new)]][np.cumsum(new) - 1]
            near = np.bitwise_count(prints[row] ^ smallest) <= 2
            a, b = spanning_links(prints[row][near], smallest[near])
            found_a.append(a)
            found_b.append(b)
    if not found_a:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return spanning_links(np.concatenate(found_a), np.concatenate(found_b))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints that steps of at most 2 bits lead between."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            keys, rows = segment_keys(prints)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows].view(np.int64))], names=["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_keys, open_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def out(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = link_buckets(keys, prints)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([open_keys, batch.column(0).to_numpy()])
            prints = np.concatenate([open_prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            yield out(keys[:last], prints[:last])
            open_keys, open_prints = keys[last:], prints[last:]
        yield out(open_keys, open_prints)

    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        distinct.mapInArrow(keyed, "key bigint, fingerprint bigint")
        .repartition(partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(linked, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id, row_key, kept) for every row of ``docs``.

    Texts are lower-cased (A-Z), cut at ASCII white space, and hashed by shingles
    of ``shingle`` words, repeats included; a shorter text is one shingle, and a
    text that is null or has no words has fingerprint 0, which links like any
    other. Documents link when their fingerprints differ in at most two bits, the
    distance that the keys are made for. The component is the smallest non-null id
    that links lead to, the document's own included; it is null where all are null.
    Rows with the same id each keep their row. ``kept`` marks the row that stands for
    its group, one with the component's id, and exact repeats of it. Other columns
    are ignored.
    """
    if max_distance != 2:
        raise ValueError("the keys find fingerprints within exactly 2 bits")
    prints = stored(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    distinct = prints.groupBy("fingerprint").agg(first)
    components = connected_components(fingerprint_links(distinct.select("fingerprint")))
    rooted = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    classes = stored(rooted.join(smallest, "root").select("fingerprint", "smallest.id", "smallest.key"), "classes")
    classes = classes.toDF("fingerprint", "component_id", "kept_key")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias("doc_id"),
        "fingerprint",
        "component_id",
        F.col("key").alias("row_key"),
        (F.col("key") == F.col("kept_key")).alias("kept"),
    )
