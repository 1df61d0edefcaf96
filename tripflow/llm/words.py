"""Words of a text and hashes of word sequences, vectorised per document.

A word is a longest run without space, tab, line feed, vertical tab, form feed or carriage return,
which is exactly how ``bytes.split()`` cuts UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same definition for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def lower_ascii(text: bytes) -> bytes:
    """A-Z in lower case; every other character unchanged."""
    return text.translate(_UPPER_TO_LOWER)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, from the words' hashes; none if too few."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers_of(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * _powers_of(_BASE_INVERSE, n))
