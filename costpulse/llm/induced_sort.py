"""Suffix order and common prefixes of a text by induced sorting, with queues that spill to disk.

A suffix is of type S if it is smaller than the next one, else of type L. Sorting
only the leftmost S suffixes of each run (about a third) settles all others: read
in order, each suffix places the one before it at the end of its first
character's bucket, first for type L in ascending, then for type S in descending
order. As suffixes enter a bucket in their final order, the priority queue of
(first character, rank) is a row of first-in first-out buckets.

Common prefixes follow along: two suffixes placed into one bucket share one
character more than the least that the suffixes read between them share.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

RECORD = np.dtype([("at", "<i8"), ("lcp", "<i2")])
#: More than any prefix length: nothing has been read since the last placement.
OPEN = np.int16(32000)
BLOCK = 1 << 19


class BucketQueue:
    """First-in first-out buckets of (suffix, common prefix), by first character.

    Beyond ``memory_records`` waiting records, what is held goes to an unnamed
    scratch file of this process, which the system removes when it closes.
    """

    def __init__(self, memory_records: int):
        self.limit, self.held = memory_records, 0
        self.parts: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(256)]
        self.file = None

    def push(self, bucket: int, at: np.ndarray, lcp: np.ndarray) -> None:
        records = np.empty(len(at), RECORD)
        records["at"], records["lcp"] = at, lcp
        self.parts[bucket].append(records)
        self.held += len(at)
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self.file.tell(), len(part))
                    self.file.write(part.tobytes())
        self.held = 0

    def _load(self, part: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(part, np.ndarray):
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(part[1] * RECORD.itemsize), RECORD)

    def _blocks(self, parts: list, backwards: bool = False) -> Iterator[np.ndarray]:
        """Parts joined to blocks of up to ``BLOCK`` records, or one longer part."""
        block: list[np.ndarray] = []
        for part in parts[:: -1 if backwards else 1]:
            loaded = self._load(part)
            if block and sum(map(len, block)) + len(loaded) > BLOCK:
                yield np.concatenate(block[:: -1 if backwards else 1])
                block = []
            block.append(loaded)
        if block:
            yield np.concatenate(block[:: -1 if backwards else 1])

    def pop(self, bucket: int) -> Iterator[np.ndarray]:
        """The bucket's records in order, removed; records that arrive meanwhile wait for the next call."""
        parts, self.parts[bucket] = self.parts[bucket], []
        self.held -= sum(len(p) for p in parts if isinstance(p, np.ndarray))
        return self._blocks(parts)

    def read_backwards(self, bucket: int) -> Iterator[np.ndarray]:
        """The bucket's records, kept, in blocks from its end; within a block they are in order."""
        return self._blocks(self.parts[bucket], backwards=True)


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The last suffix is S."""
    steps = np.flatnonzero(text[1:] != text[:-1])
    rises = text[steps + 1] > text[steps]
    types = np.ones(len(text), bool)
    types[: steps[-1] + 1 if len(steps) else 0] = np.repeat(rises, np.diff(steps, prepend=-1))
    return types


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight characters from each place on, as one number that orders like them."""
    value = np.zeros(len(at), np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | text[np.minimum(at + i, len(text) - 1)]
    return value


def sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` characters; common prefixes with the one before, up to ``depth``.

    Each level of the recursion reads eight characters more, and only of suffixes
    that are still equal to a neighbour.
    """
    common = np.zeros(len(at), np.int16)
    rows, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    at = at.copy()
    for level in range(0, depth, 8):
        word = _words(text, at[rows] + level)
        order = np.lexsort((word, group)) if level else np.argsort(word, kind="stable")
        at[rows], word = at[rows[order]], word[order]
        changed = word[1:] ^ word[:-1]
        inside = group[1:] == group[:-1]
        bits = np.frexp((changed >> np.uint64(11)).astype(np.float64))[1] + 11
        bits = np.where(changed >> np.uint64(11) > 0, bits, np.frexp((changed & np.uint64(2047)).astype(np.float64))[1])
        same = np.where(changed == 0, 8, (64 - bits) // 8)
        common[rows[1:][inside]] = np.minimum(depth, level + same[inside])
        tied = inside & (changed == 0)
        keep = np.concatenate([[False], tied]) | np.concatenate([tied, [False]])
        group = np.cumsum(np.concatenate([[True], ~tied]))[keep]
        rows = rows[keep]
        if not len(rows):
            break
    return at, common


def _shared(text: np.ndarray, a: int, b: int, depth: int) -> int:
    """Characters that two suffixes share at their start, up to ``depth``."""
    n = min(depth, len(text) - max(a, b))
    other = np.flatnonzero(text[a : a + n] != text[b : b + n])
    return int(other[0]) if len(other) else n


class _Placer:
    """Places the suffix before each one read, if it is of the type wanted."""

    def __init__(self, text: np.ndarray, types: np.ndarray, wanted: bool, depth: int, queue: BucketQueue):
        self.text, self.types, self.wanted, self.depth, self.queue = text, types, wanted, depth, queue
        self.least = np.full(256, -1, np.int64)  # shared by all read since the last placement; -1: none yet

    def read(self, at: np.ndarray, lcp: np.ndarray) -> None:
        before = at - 1
        chosen = np.flatnonzero((at > 0) & (self.types[before] == self.wanted))
        heads = self.text[before[chosen]]
        order = np.argsort(heads, kind="stable")
        buckets, first = np.unique(heads[order], return_index=True)
        least = np.minimum(self.least, lcp.min())
        for bucket, places in zip(buckets.tolist(), np.split(chosen[order], first[1:])):
            stops = places + 1
            spans = np.concatenate([[0], stops[stops < len(lcp)]])
            shared = np.minimum.reduceat(lcp, spans)
            after = shared[-1] if stops[-1] < len(lcp) else OPEN
            shared = shared[: len(places)].astype(np.int64)
            shared[0] = min(shared[0], self.least[bucket])
            self.queue.push(bucket, before[places], np.minimum(self.depth, shared + 1))
            least[bucket] = after
        self.least = least


def sorted_suffixes(text: np.ndarray, depth: int, memory_records: int = 1 << 23) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of ``text`` in descending order of their first ``depth`` characters, in blocks.

    ``text`` holds bytes and ends with its only character 0 or with one of several
    that never adjoin. With each suffix comes the length of the prefix, up to
    ``depth``, that it shares with the one before it in this order.
    """
    types = suffix_types(text)
    seeds = np.flatnonzero(types[1:] & ~types[:-1]) + 1
    heads = text[seeds]
    waiting = BucketQueue(memory_records)
    for bucket in np.unique(heads).tolist():
        own = seeds[heads == bucket]
        waiting.push(bucket, own, np.zeros(len(own), np.int16))

    larger = BucketQueue(memory_records)
    rising, placed = _Placer(text, types, False, depth, larger), BucketQueue(memory_records)
    for bucket in range(256):
        last = None
        while larger.parts[bucket]:
            for part in larger.pop(bucket):
                placed.push(bucket, part["at"], part["lcp"])
                rising.read(part["at"], part["lcp"])
                last = int(part["at"][-1])
        own = [part["at"] for part in waiting.pop(bucket)]
        if own:
            at, lcp = sort_directly(text, np.concatenate(own), depth)
            lcp[0] = 0 if last is None else _shared(text, last, int(at[0]), depth)
            rising.read(at, lcp)

    smaller = BucketQueue(memory_records)
    falling = _Placer(text, types, True, depth, smaller)
    for bucket in range(255, -1, -1):
        last = None
        while smaller.parts[bucket]:
            for part in smaller.pop(bucket):
                yield part["at"], part["lcp"]
                falling.read(part["at"], part["lcp"])
                last = int(part["at"][-1])
        if bucket == text[-1]:
            end = len(text) - 1
            lcp = np.array([0 if last is None else _shared(text, last, end, depth)], np.int16)
            yield np.array([end]), lcp
            last = end
        for part in placed.read_backwards(bucket):
            at = part["at"][::-1]
            shared = 0 if last is None else _shared(text, last, int(at[0]), depth)
            lcp = np.concatenate([[shared], part["lcp"][:0:-1]]).astype(np.int16)
            yield at, lcp
            falling.read(at, lcp)
            last = int(at[-1])
