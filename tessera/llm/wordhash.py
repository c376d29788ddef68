"""64-bit hashes of words and word shingles of one text, computed with NumPy over its UTF-8 bytes.

Words are maximal runs of bytes other than space and the ASCII controls tab to carriage return.
A word's hash is a polynomial over the 64-bit integers, read off running sums, so that the cost is
a few array operations per text whatever the number of words.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


#: Powers of the polynomial's base and of its inverse that each process keeps; longer texts compute their own.
_KEPT = 1 << 17
_UP, _DOWN = _powers(_BASE, _KEPT), _powers(_INVERSE, _KEPT)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``data[start:end]``; equal ranges have equal hashes."""
    n = len(data) + 1
    up, down = (_UP, _DOWN) if n <= _KEPT else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word of ``text`` in order; ``lower`` folds the letters A to Z. None has no words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return range_hashes(data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of ``text``.

    A text with fewer words has one shingle, the whole word sequence; a text without words has none.
    """
    h = word_hashes(text)
    size = min(words, len(h))
    if not size:
        return h
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + h[k : len(h) - size + 1 + k])
    return np.unique(out)
