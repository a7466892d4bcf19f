"""Integer arrays as patched frame-of-reference blocks.

A page is: ``PFR1``, the number of values (u64), the number of blocks (u32), one
byte offset per block plus the end (u64 each), then the blocks. A block holds 128
values (the last one is filled up with its minimum):

- minimum (u32), bit width w (u8), number of exceptions e (u8);
- the low w bits of each value less the minimum, packed into 2 * w u64 words;
- for each exception its position (u8), then for each its higher bits (u32).

The width is that of a chosen percentile of the block's values, so a few large ids
do not widen all others. All numbers are little-endian.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"PFR1"
BLOCK = 128
HEAD = 6


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits needed for each unsigned 32-bit value (exact in double precision)."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(128, k) values below 2**width as (k, 2 * width) words."""
    words = np.zeros((2 * width, values.shape[1]), np.uint64)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 64)
        words[word] |= values[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= values[i] >> np.uint64(64 - shift)
    return words.T


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    words = np.ascontiguousarray(words.T)
    values = np.empty((BLOCK, words.shape[1]), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 64)
        part = words[word] >> np.uint64(shift)
        if shift + width > 64:
            part = part | words[word + 1] << np.uint64(64 - shift)
        values[i] = part & mask
    return values


def encode(values: np.ndarray, percentile: float = 0.9) -> bytes:
    """A page with ``values`` (unsigned 32-bit integers, any number of them)."""
    values = np.asarray(values, np.uint32)
    n, blocks = len(values), -(-len(values) // BLOCK)
    table = np.zeros(blocks * BLOCK, np.uint32)
    table[:n] = values
    if n % BLOCK:
        table[n:] = values[n - n % BLOCK :].min()
    table = table.reshape(blocks, BLOCK)
    least = table.min(axis=1)
    table = table - least[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    widths = _bit_lengths(np.partition(table, rank, axis=1)[:, rank])
    higher = table >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    higher[widths > 31] = 0
    row, position = np.nonzero(higher)
    exceptions = np.bincount(row, minlength=blocks)
    sizes = HEAD + 16 * widths + 5 * exceptions
    index = 16 + 8 * (blocks + 1)
    starts = index + np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    page = np.zeros(int(starts[-1]), np.uint8)
    page[:4] = np.frombuffer(MAGIC, np.uint8)
    page[4:12] = np.frombuffer(np.uint64(n).tobytes(), np.uint8)
    page[12:16] = np.frombuffer(np.uint32(blocks).tobytes(), np.uint8)
    page[16:index] = starts.astype("<u8").view(np.uint8)
    at = starts[:-1]
    page[at[:, None] + np.arange(4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    page[at + 4] = widths
    page[at + 5] = exceptions
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        low = (table[chosen] & np.uint32((1 << width) - 1)).T.astype(np.uint64)
        packed = np.ascontiguousarray(_pack(low, width)).astype("<u8").view(np.uint8)
        page[at[chosen][:, None] + np.arange(HEAD, HEAD + 16 * width)] = packed
    if len(row):
        nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
        tail = at[row] + HEAD + 16 * widths[row]
        page[tail + nth] = position
        high = higher[row, position].astype("<u4").view(np.uint8).reshape(-1, 4)
        page[(tail + exceptions[row] + 4 * nth)[:, None] + np.arange(4)] = high
    return page.tobytes()


def decode(page: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The values of blocks ``first`` to ``last`` (exclusive) of a page; by default all of them."""
    if page[:4] != MAGIC:
        raise ValueError("not a page of patched frames")
    n, blocks = int.from_bytes(page[4:12], "little"), int.from_bytes(page[12:16], "little")
    last = blocks if last is None else min(last, blocks)
    data = np.frombuffer(page, np.uint8)
    at = np.frombuffer(page, "<u8", blocks + 1, 16).astype(np.int64)[first:last]
    widths, exceptions = data[at + 4].astype(np.int64), data[at + 5].astype(np.int64)
    table = np.zeros((len(at), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        packed = data[at[chosen][:, None] + np.arange(HEAD, HEAD + 16 * width)]
        table[chosen] = _unpack(packed.view("<u8"), width).T
    row = np.repeat(np.arange(len(at)), exceptions)
    if len(row):
        nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
        tail = at[row] + HEAD + 16 * widths[row]
        high = data[(tail + exceptions[row] + 4 * nth)[:, None] + np.arange(4)].view("<u4")[:, 0]
        table[row, data[tail + nth]] |= high << widths[row].astype(np.uint32)
    table += data[at[:, None] + np.arange(4)].view("<u4")
    return table.reshape(-1)[: max(0, min(n - first * BLOCK, len(at) * BLOCK))]
