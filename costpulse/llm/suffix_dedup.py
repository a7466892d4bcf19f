"""Exact substring deduplication: passages that an earlier document also has are cut from later ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from costpulse.llm import patched_frames
from costpulse.llm.batches import ragged
from costpulse.llm.chunks import read_chunk, rows_of, split_by_shard, store_chunks, with_answers
from costpulse.llm.induced_sort import sorted_suffixes
from costpulse.llm.storage import stored

FACTOR = np.uint64(0x9E3779B97F4A7C15)
ANCHOR = 16
NO_ID = np.int64(2**63 - 1)
#: Text for each shard. A shard is sorted by one task at a time, so its size must not follow that of the corpus.
SHARD_BYTES = 8 << 20


def _powers(n: int) -> list[np.uint64]:
    return [np.uint64(pow(int(FACTOR), i, 2**64)) for i in range(n)]


POWERS = _powers(ANCHOR)


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int, block: int = 1 << 18) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``length`` bytes of all texts into runs that share an anchor.

    The anchor of a window is its 16-byte string with the smallest hash, so equal
    windows have equal anchors wherever they stand. Returns each run's first
    window, number of windows and anchor hash.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    steps = np.zeros(len(data) + 1, np.int8)
    long = ends - starts >= length
    steps[starts[long]] += 1
    np.add.at(steps, ends[long] - length + 1, -1)
    valid = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
    width = length - ANCHOR + 1
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for low in range(0, len(data) - length + 1, block):
        high = min(low + block, len(data) - length + 1)
        inside = np.flatnonzero(valid[low:high])
        if not len(inside):
            continue
        hashes = data[low : high + length - 1].astype(np.uint64) + np.uint64(1)
        span = 1
        while span < ANCHOR:
            hashes = hashes[:-span] * POWERS[span] + hashes[span:]
            span *= 2
        hashes ^= hashes >> np.uint64(29)
        hashes *= FACTOR
        least = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        anchor = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(inside) > 1)]))
        found.append((low + inside[new], np.diff(np.append(new, len(inside))), hashes[anchor[new]]))
    return tuple(np.concatenate(part) for part in zip(*found))


class _Passages:
    """The runs of one chunk, and which of their anchors other documents have too."""

    def __init__(self, row: dict, length: int, shards: int):
        self.data, self.ends = read_chunk(row)
        ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.first, self.windows, anchors = anchored_runs(self.data, self.ends, length)
        self.owner = ids[np.searchsorted(self.ends, self.first, "right")]
        shard = (anchors * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(shards)
        self.codes, self.code = np.unique(shard << np.uint64(32) | anchors & np.uint64(0xFFFFFFFF), return_inverse=True)
        self.length = length

    def by_shard(self) -> Iterator[tuple[int, slice]]:
        """Each shard with its part of the distinct anchors, which ascend."""
        shard = (self.codes >> np.uint64(32)).astype(np.int64)
        numbers, first = np.unique(shard, return_index=True)
        for number, low, high in zip(numbers.tolist(), first, np.append(first[1:], len(shard))):
            yield number, slice(low, high)

    def keep_shared(self, answers: dict[int, bytes]) -> None:
        """Drop the runs whose anchor is in no other document."""
        shared = np.zeros(len(self.codes), bool)
        for shard, part in self.by_shard():
            bits = np.frombuffer(answers[shard], np.uint8)
            shared[part] = np.unpackbits(bits, count=part.stop - part.start)
        low, high = np.full(len(self.codes), NO_ID), np.full(len(self.codes), -NO_ID)
        np.minimum.at(low, self.code, self.owner)
        np.maximum.at(high, self.code, self.owner)
        kept = (shared | (low < high))[self.code]
        self.first, self.windows, self.owner = self.first[kept], self.windows[kept], self.owner[kept]
        shard = (self.codes >> np.uint64(32)).astype(np.int64)[self.code[kept]]
        sizes = self.windows + self.length - 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        text = self.data[ragged(self.first, sizes)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        ).dictionary_encode()
        #: Distinct passages, each run's passage, and each passage's smallest document and shard.
        self.passages, self.passage = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.lowest = np.full(len(self.passages), NO_ID)
        np.minimum.at(self.lowest, self.passage, self.owner)
        self.shard = np.zeros(len(self.passages), np.int64)
        self.shard[self.passage] = shard


def _row(names: str, kinds: list[pa.DataType], *values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names.split())


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(block: bytes, kind: str, count: int) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(block, decompressed_size=size, codec="zstd", asbytes=True) if size else b"", kind)


def earlier_windows(passages: pa.Array, lowest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of distinct passages, the smallest document that has it; and each passage's first window.

    ``lowest`` is the smallest document of each passage. The suffixes of all passages
    are sorted, so equal windows follow one another with a common prefix of at
    least ``length``.
    """
    offsets = np.frombuffer(passages.buffers()[1], np.int64)[passages.offset : passages.offset + len(passages) + 1]
    sizes = np.diff(offsets)
    text = np.zeros(int(sizes.sum()) + len(sizes), np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype(np.int64)
    data = np.frombuffer(passages.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    text[ragged(starts, sizes)] = data + np.uint8(1)  # UTF-8 has no byte 255, and 0 now separates
    windows = sizes - length + 1
    first = np.concatenate([[0], np.cumsum(windows)])
    number = np.full(len(text), -1, np.int64)
    number[ragged(starts, windows)] = np.arange(first[-1])
    earliest = np.repeat(lowest, windows)
    held: list[np.ndarray] = []

    def settle(order: np.ndarray, new: np.ndarray) -> None:
        low = np.minimum.reduceat(earliest[order], new)
        earliest[order] = np.repeat(low, np.diff(np.append(new, len(order))))

    for at, lcp in sorted_suffixes(text, length):
        # The open group's windows are carried as one, which stands for all of them once it is settled.
        own = number[at]
        real = own >= 0
        order, new = own[real], lcp[real] < length
        if not len(order):
            continue
        if held and not new[0]:
            order, new = np.concatenate([*held, order]), np.concatenate([np.zeros(sum(map(len, held)), bool), new])
        new[0] = True
        begins = np.flatnonzero(new)
        settle(order, begins)
        held = [order[begins[-1] :]]
    return earliest, first


def shard_count(chunks: DataFrame) -> int:
    """One shard for every ``SHARD_BYTES`` of text, and at least one for each shuffle partition."""
    size = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))


def cut_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: list[str] | None = None,
    length: int = 50,
    whole_characters: bool = False,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that a document with a smaller id also has.

    Texts count as UTF-8 (null: empty), strings never cross documents, and what is
    removed is judged on the texts as given. Returns the columns ``keep`` (by
    default the id) in a struct ``row``, and ``n_bytes``, ``n_removed``, ``spans`` (start and
    length of each maximal removed run) and ``kept``, the remaining bytes. With
    ``whole_characters``, a character of which a byte remains stays whole, so ``kept``
    is valid text. Rows of one id do not cut each other; a null id counts as the
    largest. Texts shorter than ``length`` stay as they are. An empty table gives no
    rows.

    Only windows whose anchor (a 16-byte string chosen by hash) also occurs in
    another document can repeat. Those are sent to the shard of their anchor, equal
    passages of a chunk once, where a suffix array finds the equal windows.
    ``length`` may be 17 to 79.
    """
    if not ANCHOR < length < 80:
        raise ValueError("length must be between 17 and 79 bytes")
    chunks = store_chunks(docs, id_column, text_column, chunk_bytes, keep)
    shards = shard_count(chunks)
    texts = chunks.drop("rows", "n_bytes")

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            passages = _Passages(row, length, shards)
            for shard, part in passages.by_shard():
                values = (passages.codes[part] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                block = patched_frames.encode(np.diff(values, prepend=0))
                yield _row("shard chunk block", [pa.int32(), pa.int64(), pa.binary()], shard, row["chunk"], block)

    def find_anchors(key: tuple, table: pa.Table) -> pa.Table:
        sent = [np.cumsum(patched_frames.decode(b.as_py()), dtype=np.int64) for b in table.column("block")]
        everything = np.sort(np.concatenate(sent))
        shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
        blocks = []
        for values in sent:
            place = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
            blocks.append(np.packbits(shared[place] == values if len(shared) else np.zeros(len(values), bool)).tobytes())
        return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "block": pa.array(blocks, pa.binary())})

    answer = "chunk bigint, shard int, block binary"
    asked = texts.mapInArrow(ask_anchors, "shard int, chunk bigint, block binary")
    anchors = stored(asked.groupBy("shard").applyInArrow(find_anchors, answer), "shared-anchors")

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 3]
        for row in rows_of(batches):
            passages = _Passages(row, length, shards)
            passages.keep_shared({a["shard"]: a["block"] for a in row["answers"] or []})
            for shard, places in split_by_shard(passages.shard):
                own = passages.passages.take(pa.array(places))
                offsets = np.frombuffer(own.buffers()[1], np.int64)[: len(own) + 1]
                data = np.frombuffer(own.buffers()[2], np.uint8)[: offsets[-1]]
                sizes = np.diff(offsets).astype(np.uint8)
                yield _row(
                    "shard chunk n sizes lowest body", kinds, shard, row["chunk"], len(own),
                    _pack(sizes), _pack(passages.lowest[places]), _pack(data),
                )

    def find_windows(key: tuple, table: pa.Table) -> pa.Table:
        counts = table.column("n").to_pylist()
        sizes = np.concatenate([_unpack(b.as_py(), "u1", n) for b, n in zip(table.column("sizes"), counts)]).astype(np.int64)
        lowest = np.concatenate([_unpack(b.as_py(), "<i8", n) for b, n in zip(table.column("lowest"), counts)])
        totals = np.add.reduceat(sizes, np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)).tolist()
        body = np.concatenate([_unpack(b.as_py(), "u1", n) for b, n in zip(table.column("body"), totals)])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(body)]
        ).dictionary_encode()
        code = coded.indices.to_numpy().astype(np.int64)
        low = np.full(len(coded.dictionary), NO_ID)
        np.minimum.at(low, code, lowest)
        earliest, first = earlier_windows(coded.dictionary, low, length)
        # One bit for each window of each passage sent: whether a smaller document has it.
        masks = np.zeros(len(sizes), np.uint64)
        for i in range(int(sizes.max()) - length + 1):
            some = np.flatnonzero(sizes - length >= i)
            masks[some] |= (earliest[first[code[some]] + i] < lowest[some]).astype(np.uint64) << np.uint64(i)
        blocks = [_pack(m) for m in np.split(masks, np.cumsum(counts)[:-1])]
        return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "block": pa.array(blocks, pa.binary())})

    sent = with_answers(texts, anchors).mapInArrow(
        send_passages, "shard int, chunk bigint, n bigint, sizes binary, lowest binary, body binary"
    )
    windows = stored(sent.groupBy("shard").applyInArrow(find_windows, answer), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            passages = _Passages(row, length, shards)
            answers = row["answers"] or []
            passages.keep_shared({a["shard"]: a["block"] for a in answers if a["shard"] >= 0})
            masks = np.zeros(len(passages.passages), np.uint64)
            blocks = {-1 - a["shard"]: a["block"] for a in answers if a["shard"] < 0}
            for shard, places in split_by_shard(passages.shard):
                masks[places] = _unpack(blocks[shard], "<u8", len(places))
            # A passage's smallest document is judged by the answer; the chunk's others have an earlier copy of all of it.
            later = passages.owner > passages.lowest[passages.passage]
            mask = np.where(later, np.uint64(2**64 - 1), masks[passages.passage])
            steps = np.zeros(len(passages.data) + 1, np.int32)
            for i in range(int(passages.windows.max()) if len(mask) else 0):
                at = passages.first[(passages.windows > i) & (mask >> np.uint64(i) & np.uint64(1) > 0)] + i
                steps[at] += 1
                steps[at + length] -= 1
            yield _cut_rows(row["rows"], passages.data, passages.ends, np.cumsum(steps[:-1]) > 0, whole_characters)

    both = anchors.union(windows.selectExpr("chunk", "-1 - shard", "block"))
    span = StructType([StructField("start", LongType()), StructField("length", LongType())])
    schema = StructType(
        [
            StructField("row", chunks.schema["rows"].dataType.elementType),
            StructField("n_bytes", LongType()),
            StructField("n_removed", LongType()),
            StructField("spans", ArrayType(span)),
            StructField("kept", BinaryType()),
        ]
    )
    return with_answers(chunks, both).mapInArrow(cut, schema)


def _cut_rows(rows: pa.Array, data: np.ndarray, ends: np.ndarray, covered: np.ndarray, whole: bool) -> pa.RecordBatch:
    """One output row per text, given which of all bytes are to go."""
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    before = np.concatenate([[False], covered[:-1]])
    first = np.flatnonzero(covered & (~before | edge[:-1]))
    last = np.flatnonzero(covered & (np.concatenate([~covered[1:], [True]]) | edge[1:])) + 1 if len(covered) else first
    if whole:
        inner = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            first = first + inner[first]
        for _ in range(3):
            last = last - inner[last]
        real = first < last
        first, last = first[real], last[real]
        steps = np.zeros(len(data) + 1, np.int8)
        np.add.at(steps, first, 1)
        np.add.at(steps, last, -1)
        covered = np.cumsum(steps[:-1], dtype=np.int8) > 0
    owner = np.searchsorted(ends, first, "right")
    removed = np.bincount(owner, last - first, len(ends)).astype(np.int64)
    spans = pa.StructArray.from_arrays([pa.array(first - begins[owner]), pa.array(last - first)], names=["start", "length"])
    span_ends = np.cumsum(np.bincount(owner, minlength=len(ends)))
    kept_ends = np.cumsum(ends - begins - removed)
    offset = lambda x: np.concatenate([[0], x]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offset(kept_ends)), pa.py_buffer(data[~covered])])
    columns = [rows, pa.array(ends - begins), pa.array(removed), pa.ListArray.from_arrays(pa.array(offset(span_ends)), spans), kept]
    return pa.RecordBatch.from_arrays(columns, names=["row", "n_bytes", "n_removed", "spans", "kept"])
