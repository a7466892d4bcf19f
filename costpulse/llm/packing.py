"""Packing documents into fixed-length training sequences without reordering them."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from costpulse.llm.batches import text_slices
from costpulse.llm.ordering import in_id_order
from costpulse.llm.tokens import word_encoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """Indices of the cuts that split a stream at least cost into windows of at most ``limit``.

    ``positions`` ascend from above 0 to the stream's length, with no gap above
    ``limit``; the last one is always cut. A window costs its padding up to
    ``limit`` plus the penalty of the cut that ends it. As paddings telescope,
    cost plus position of a cut is ``limit`` plus its penalty plus the least such
    value among the cuts within reach, which a monotone queue keeps at its head.
    """
    before = np.empty(len(positions), np.int64)
    queue = deque([(0, 0.0, -1)])  # position, cost plus position, index; values ascend
    for i, (at, penalty) in enumerate(zip(positions.tolist(), penalties.tolist())):
        while at - queue[0][0] > limit:
            queue.popleft()
        before[i] = queue[0][2]
        value = queue[0][1] + limit + penalty
        while queue and queue[-1][1] >= value:
            queue.pop()
        queue.append((at, value, i))
    cuts, i = [], len(positions) - 1
    while i >= 0:
        cuts.append(i)
        i = int(before[i])
    return cuts[::-1]


def cut_points(
    ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, sentence: float, forced: float, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and at what penalty.

    Document ends are free and sentence ends cost ``sentence``. Stretches longer
    than ``step`` without either may also be cut every ``step`` ids, at ``forced``.
    """
    natural = np.union1d(np.flatnonzero(sentence_ends[ids]) + 1, doc_ends)
    starts, gaps = np.concatenate([[0], natural[:-1]]), np.diff(natural, prepend=0)
    extra = (gaps - 1) // step
    nth = np.arange(int(extra.sum())) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    more = np.repeat(starts, extra) + nth * step
    positions = np.concatenate([natural, more])
    penalties = np.concatenate([np.where(np.isin(natural, doc_ends), 0.0, sentence), np.full(len(more), forced)])
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limit: int = 2048,
    sentence_penalty: float = 16.0,
    forced_penalty: float = 128.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_tokens: int = 1 << 20,
) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``limit`` ids.

    Documents follow in id order (null first, rows of one id ordered by text), each
    encoded and followed by ``end_id``; a null text counts as empty. Cuts fall on
    document or sentence ends where that costs little padding, and inside a
    sentence only where none is near. The choice is optimal for runs of about
    ``run_tokens`` ids, and a run's last sequence is reopened by the next run; one
    short sequence ends each partition. Every id lies in exactly one piece. A long
    document has several pieces. Other columns of ``docs`` are ignored; an empty
    table gives no rows.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's;
    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        vocabulary = encoder.tokenizer.get_vocab()
        ends_sentence = np.zeros(max([end_id, *vocabulary.values()]) + 1, bool)
        ends_sentence[[i for w, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", w)]] = True
        sequence = TaskContext.get().partitionId() << 40
        # The open stream: its ids, and per document the id, ids placed earlier, all ids, and its end.
        stream, names, placed, sizes, ends = np.zeros(0, np.uint32), [], *(np.zeros(0, np.int64),) * 3

        def close(final: bool) -> tuple[pa.RecordBatch, int, int]:
            positions, penalties = cut_points(
                stream, ends, ends_sentence, sentence_penalty, forced_penalty, min(64, limit)
            )
            cuts = positions[choose_cuts(positions, penalties, limit)]
            if not final and len(cuts) > 1:
                cuts = cuts[:-1]
            stops = np.union1d(cuts, ends[ends < cuts[-1]])
            begins = np.concatenate([[0], stops[:-1]])
            doc, seq = np.searchsorted(ends, begins, "right"), np.searchsorted(cuts, begins, "right")
            doc_begins = np.concatenate([[0], ends[:-1]])[doc]
            kept = np.ascontiguousarray(stream[: cuts[-1]], "<u4")
            offsets = pa.py_buffer(np.concatenate([[0], 4 * stops]).astype(np.int32))
            columns = [
                pa.array(names, pa.int64()).take(pa.array(doc)),
                pa.array(placed[doc] + begins - doc_begins),
                pa.array(stops - begins),
                pa.array(sizes[doc]),
                pa.array(sequence + seq),
                pa.array(begins - np.concatenate([[0], cuts[:-1]])[seq]),
                pa.Array.from_buffers(pa.binary(), len(stops), [None, offsets, pa.py_buffer(kept)]),
            ]
            fields = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays(columns, names=fields), int(cuts[-1]), len(cuts)

        for batch in text_slices(batches, "text", 4 << 20):
            ids, new_ends = encoder.encode(batch.column("text"), end_id)
            ends = np.concatenate([ends, new_ends + len(stream)])
            stream = np.concatenate([stream, ids])
            names += batch.column("id").to_pylist()
            sizes = np.concatenate([sizes, np.diff(new_ends, prepend=0)])
            placed = np.concatenate([placed, np.zeros(len(new_ends), np.int64)])
            if len(stream) >= run_tokens:
                out, used, n = close(final=False)
                yield out
                done = int(np.searchsorted(ends, used, "right"))
                begun = used - (ends[done - 1] if done else 0)
                stream, ends, names = stream[used:], ends[done:] - used, names[done:]
                sizes, placed = sizes[done:], placed[done:].copy()
                placed[:1] += begun
                sequence += n
        if len(stream):
            yield close(final=True)[0]

    return in_id_order(docs, id_column, text_column).mapInArrow(pieces, PIECE_SCHEMA)
