"""Nearby codewords of the perfect binary Golay code, as fuzzy hash keys of 23-bit words.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords. Words
that differ in at most 2 bits have a word midway within 1 bit of both, whose
codeword is then within 4 bits of both. So the codewords within 4 bits of a word,
1 or 6 of them, are keys of which such words always share one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
BITS = 23


def _remainder(word: int) -> int:
    for shift in range(BITS - 12, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of 12-bit halves, and for each remainder the errors of up to 4 bits that leave it."""
    low = np.array([_remainder(i) for i in range(4096)], np.int64)
    high = np.array([_remainder(i << 12) for i in range(2048)], np.int64)
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(BITS), weight):
            error = sum(1 << p for p in places)
            errors[low[error & 4095] ^ high[error >> 12]].append(error)
    table = np.full((2048, 6), -1, np.int64)
    for remainder, found in enumerate(errors):
        table[remainder, : len(found)] = found
    return np.concatenate([low, high]), table


_REMAINDERS, _ERRORS = _tables()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """(n, 6) indices (0 to 4095) of the codewords within 4 bits of each 23-bit word, filled up with -1."""
    words = words.astype(np.int64)
    errors = _ERRORS[_REMAINDERS[words & 4095] ^ _REMAINDERS[4096 + (words >> 12)]]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
