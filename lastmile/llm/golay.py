"""Fuzzy keys from the binary Golay code of length 23.

The code is perfect: every 23-bit word lies within three bits of exactly one
codeword. Two words that differ in at most one bit therefore share a key when
one side takes the index of its nearest codeword and the other side the indices
of all codewords within four bits, which are one or six.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for shift in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - CHECK_BITS)
    return word


@lru_cache(maxsize=1)
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each single bit, and by remainder the error patterns of up to four bits."""
    units = np.array([_remainder(1 << bit) for bit in range(LENGTH)], dtype=np.int64)
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            remainder, pattern = 0, 0
            for bit in bits:
                remainder ^= int(units[bit])
                pattern |= 1 << bit
            found[remainder].append(pattern)
    patterns = np.full((1 << CHECK_BITS, 6), -1, dtype=np.int64)
    for remainder, near in enumerate(found):
        patterns[remainder, : len(near)] = near
    return units, patterns


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Per word the 12-bit indices of the codewords within four bits, the nearest first; -1 where there are fewer than six."""
    units, patterns = _error_patterns()
    remainders = np.zeros(len(words), dtype=np.int64)
    for bit in range(LENGTH):
        remainders ^= (words >> bit & 1) * units[bit]
    errors = patterns[remainders]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)
