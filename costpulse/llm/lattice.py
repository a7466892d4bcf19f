"""Text likelihood under a unigram subword model, summed over all ways to cut words into pieces."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.llm.chunks import read_chunk, rows_of, split_by_shard, store_chunks, with_answers
from costpulse.llm.storage import stored
from costpulse.llm.tokens import byte_letters

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20
END_OF_WORD = "</w>"


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a byte-level vocabulary with marked word ends, and whether each ends a word, in id order."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    back = {letter: byte for byte, letter in enumerate(byte_letters())}
    pieces, final = [], []
    for piece in sorted(vocabulary, key=vocabulary.get):
        stem = piece.removesuffix(END_OF_WORD)
        if stem and all(c in back for c in stem):
            pieces.append(bytes(back[c] for c in stem))
            final.append(piece != stem)
    return pieces, np.array(final)


def _powers(n: int) -> np.ndarray:
    factors = np.full(n + 1, FACTOR, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _prefix_hashes(table: np.ndarray) -> np.ndarray:
    """(rows, n + 1) hashes of every prefix of rows of bytes."""
    hashes = np.zeros((table.shape[0], table.shape[1] + 1), np.uint64)
    for i in range(table.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * FACTOR + table[:, i] + np.uint64(1)
    return hashes


@dataclass
class Pieces:
    """A vocabulary laid out for looking up many substrings at once."""

    slots: np.ndarray  # (layers, 2**SLOT_BITS) hashes
    ids: np.ndarray  # piece in each slot
    longest: int
    count: int

    @staticmethod
    def _place(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ hashes >> np.uint64(31)) * FACTOR >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    @classmethod
    def build(cls, pieces: list[bytes], final: np.ndarray) -> Pieces:
        hashes = np.array([_hash(p) for p in pieces], np.uint64) * np.uint64(2) + final.astype(np.uint64)
        waiting, layers = np.arange(len(pieces)), []
        while len(waiting):
            slot = np.full(1 << SLOT_BITS, -1)
            slot[cls._place(hashes[waiting])] = waiting
            layers.append(slot)
            waiting = np.setdiff1d(waiting, slot)
        ids = np.array(layers)
        return cls(np.where(ids < 0, np.uint64(0), hashes[ids]), ids, max(map(len, pieces)), len(pieces))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each hash, or -1."""
        place = self._place(hashes)
        found = np.full(hashes.shape, -1)
        for slot, ids in zip(self.slots, self.ids):
            found = np.where(slot[place] == hashes, ids[place], found)
        return found


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(FACTOR) + byte + 1) % 2**64
    return value


class Lattice:
    """Forward and backward recursions over words of one length."""

    def __init__(self, table: np.ndarray, pieces: Pieces, scores: np.ndarray):
        n, length = table.shape
        hashes, powers = _prefix_hashes(table), _powers(length)
        self.edges = []  # (start, end, pieces of each word's substring, rows that have one)
        self.forward = np.full((n, length + 1), -np.inf)
        self.forward[:, 0] = 0
        self.scores = scores
        for end in range(1, length + 1):
            for start in range(max(0, end - pieces.longest), end):
                key = (hashes[:, end] - hashes[:, start] * powers[end - start]) * np.uint64(2) + np.uint64(end == length)
                found = pieces.find(key)
                rows = np.flatnonzero(found >= 0)
                if len(rows):
                    piece = found[rows]
                    self.edges.append((start, end, piece, rows))
                    here = self.forward[rows, start] + scores[piece]
                    self.forward[rows, end] = np.logaddexp(self.forward[rows, end], here)
        self.total = self.forward[:, length]

    def expected(self, counts: np.ndarray, size: int) -> np.ndarray:
        """How often each piece is used, over all cuts weighted by likelihood, in words seen ``counts`` times."""
        n, last = self.forward.shape
        backward = np.full((n, last), -np.inf)
        backward[:, -1] = 0
        used = np.zeros(size)
        for start, end, piece, rows in reversed(self.edges):
            after = backward[rows, end] + self.scores[piece]
            share = np.exp(self.forward[rows, start] + after - self.total[rows])
            used += np.bincount(piece, share * counts[rows], minlength=size)
            backward[rows, start] = np.logaddexp(backward[rows, start], after)
        return used


def by_length(words: pa.Array, cells: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their bytes as a table of at most ``cells`` bytes or one word."""
    data = words.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    text = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    for length, places in split_by_shard(lengths):
        step = max(1, cells // max(1, length * min(length, 32)))
        for first in range(0, len(places) if length else 0, step):
            own = places[first : first + step]
            yield own, text[offsets[own][:, None] + np.arange(length)]


def words_of(row: dict) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of a chunk's lower-cased words, the number of words up to each text's end, and the distinct words."""
    data, ends = read_chunk(row)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    upto = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()[1:]]
    coded = words.filter(pa.array(real)).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), upto, coded.dictionary


def held_out(doc_id: int | None, folds: int) -> bool:
    """Whether a document is kept from training; one without an id never is."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == 0


def score_documents(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    folds: int = 10,
    rounds: int = 2,
    chunk_bytes: int = 12 << 20,
) -> DataFrame:
    """The log10 probability of each text under a subword model and under a word model.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Text is lower-cased (A-Z) and cut into words at ASCII white space; an end token
    follows each document. Documents whose id's CRC-32 is divisible by ``folds``
    (decimal text) are scored but not learnt from; all others are learnt from.

    ``base_score`` counts whole words with 0.1 added. In ``score``, a word is any
    sequence of pieces that closes with a word-ending one, each drawn by its own
    probability; the forward recursion sums over all sequences that spell the word.
    Pieces come from the file ``vocabulary``, whose order gives their first
    probabilities; ``rounds`` of expectation maximisation over all training words,
    each counted once, then fit them to words as yet unseen. Each word of the training text is also a piece of its own, by its
    count less a discount; what the discounts free is the weight of spelt words. So
    the probabilities of all texts sum to one.

    A null or empty text is one end token. Repeated rows are scored each, and count
    each in training. An empty table gives no rows.
    """
    session = docs.sparkSession
    shards = int(session.conf.get("spark.sql.shuffle.partitions"))
    chunks = store_chunks(docs, id_column, text_column, chunk_bytes)

    def shard_of(words: pa.Array) -> np.ndarray:
        return (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % shards).astype(np.int64)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            codes, upto, words = words_of(row)
            train = np.array([not held_out(i, folds) for i in row["ids"]])
            counts = np.bincount(codes, np.repeat(train, np.diff(upto, prepend=0)), len(words)).astype(np.int64)
            for shard, places in split_by_shard(shard_of(words)):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int32()),
                        pa.array([row["chunk"]], pa.int64()),
                        pa.array([words.take(pa.array(places)).to_pylist()], pa.list_(pa.string())),
                        pa.array([counts[places]], pa.list_(pa.int64())),
                    ],
                    names=["shard", "chunk", "words", "counts"],
                )

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        """All words of a shard once, with their counts, and for each chunk which ones it asked for."""
        coded = pa.concat_arrays([c.flatten() for c in table.column("words").chunks]).dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        counts = pa.concat_arrays([c.flatten() for c in table.column("counts").chunks]).to_numpy()
        total = np.bincount(codes, counts, len(coded.dictionary)).astype(np.int64)
        sizes = pc.list_value_length(table.column("words")).to_numpy()
        blocks = [b.astype("<i4").tobytes() for b in np.split(codes, np.cumsum(sizes)[:-1])]
        return pa.table(
            {
                "shard": pa.array([key[0].as_py()], pa.int32()),
                "words": pa.array([coded.dictionary.to_pylist()], pa.list_(pa.string())),
                "counts": pa.array([total], pa.list_(pa.int64())),
                "chunks": pa.array([table.column("chunk").to_pylist()], pa.list_(pa.int64())),
                "asked": pa.array([blocks], pa.list_(pa.binary())),
            }
        )

    questions = chunks.mapInArrow(asked, "shard int, chunk bigint, words array<string>, counts array<bigint>")
    words = stored(
        questions.groupBy("shard").applyInArrow(
            merged, "shard int, words array<string>, counts array<bigint>, chunks array<bigint>, asked array<binary>"
        ),
        "shard-words",
        8 << 20,
    )
    known = words.select(
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"),
        F.size(F.filter("counts", lambda x: x > 0)).alias("v"),
        F.size(F.filter("counts", lambda x: x == 1)).alias("once"),
        F.size(F.filter("counts", lambda x: x == 2)).alias("twice"),
    ).agg(F.sum("n"), F.sum("v"), F.sum("once"), F.sum("twice")).first()
    is_out = F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(folds)) == 0
    ends = chunks.select(F.explode("ids").alias("id")).where(~F.coalesce(is_out, F.lit(False))).count()
    n_words, distinct = known[0] or 0, (known[1] or 0) + (ends > 0)
    tokens = n_words + ends
    once, twice = known[2] or 0, known[3] or 0
    discount = once / (once + 2 * twice) if once and twice else 0.5
    spelt = discount * (known[1] or 0) / n_words if n_words else 1.0

    spelled, final = read_pieces(vocabulary)
    pieces = Pieces.build(spelled, final)
    weights = 1 / (np.arange(pieces.count) + 10.0)
    shared = session.sparkContext.broadcast(pieces)  # as large as the vocabulary file

    for _ in range(rounds):
        scores = np.log(weights / weights.sum())

        def expected(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(scores))
            for batch in batches:
                for i in range(batch.num_rows):
                    counts = batch.column("counts")[i].values.to_numpy()
                    seen = np.flatnonzero(counts)
                    for places, table in by_length(batch.column("words")[i].values.take(pa.array(seen))):
                        used += Lattice(table, shared.value, scores).expected(np.ones(len(places)), len(used))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(used))), pa.array(used)], names=["piece", "used"])

        sums = words.select("words", "counts").mapInArrow(expected, "piece bigint, used double")
        weights = np.full(pieces.count, 0.1)
        for row in sums.groupBy("piece").agg(F.sum("used").alias("used")).toLocalIterator():
            weights[row.piece] += row.used
    scores = np.log(weights / weights.sum())

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = batch.column("counts")[i].values.to_numpy()
                likelihood = np.zeros(len(counts))
                for places, table in by_length(batch.column("words")[i].values):
                    likelihood[places] = Lattice(table, shared.value, scores).total
                facts = np.zeros(len(counts), [("n", "<i8"), ("p", "<f4")])
                whole = np.maximum(counts - discount, 0) / max(n_words, 1)
                # A word seen in training is one more way to write it; below double range the sum is the log itself.
                both = np.logaddexp(np.log(np.maximum(whole, 1e-300)), likelihood + math.log(spelt))
                facts["n"] = counts
                facts["p"] = np.where(whole > 0, both, likelihood + math.log(spelt)) / math.log(10)
                shard = batch.column("shard")[i].as_py()
                for chunk, places in zip(batch.column("chunks")[i].as_py(), batch.column("asked")[i].as_py()):
                    block = pa.compress(facts[np.frombuffer(places, "<i4")].tobytes(), codec="zstd", asbytes=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk], pa.int64()), pa.array([shard], pa.int32()), pa.array([block], pa.binary())],
                        names=["chunk", "shard", "block"],
                    )

    floor = tokens + 0.1 * (distinct + 1)
    log_end, log_go = (math.log10(max(x, 0.5) / (tokens + 1)) for x in (ends, n_words))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            codes, upto, distinct_words = words_of(row)
            facts = np.zeros(len(distinct_words), [("n", "<i8"), ("p", "<f4")])
            blocks = {a["shard"]: a["block"] for a in row["answers"] or []}
            for shard, places in split_by_shard(shard_of(distinct_words)):
                raw = pa.decompress(blocks[shard], decompressed_size=12 * len(places), codec="zstd", asbytes=True)
                facts[places] = np.frombuffer(raw, facts.dtype)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[codes])])[upto], prepend=0)
            sizes = np.diff(upto, prepend=0)
            base = sums(np.log10((facts["n"] + 0.1) / floor)) + math.log10((ends + 0.1) / floor)
            columns = [
                pa.array(row["ids"], pa.int64()),
                pa.array([held_out(i, folds) for i in row["ids"]]),
                pa.array(sizes + 1),
                pa.array(sums((facts["n"] > 0).astype(np.int64)) + int(ends > 0)),
                pa.array(np.full(len(sizes), tokens, np.int64)),
                pa.array(base),
                pa.array(sums(facts["p"].astype(np.float64) + log_go) + log_end),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=SCORE_COLUMNS)

    answers = words.mapInArrow(answered, "chunk bigint, shard int, block binary")
    return with_answers(chunks, answers).mapInArrow(
        scored,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


SCORE_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
