"""Vectorised hashes of words and word shingles.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Words and shingles are compared by 64-bit hashes, equal in every process.
"""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_KEYS = np.random.default_rng(20240917).integers(0, 2**64, size=(64, 256), dtype=np.uint64)
_LOWER_KEYS = _KEYS.copy()
_LOWER_KEYS[:, 65:91] = _KEYS[:, 97:123]
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(31))) * _A
    h = (h ^ (h >> np.uint64(29))) * _B
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offsets of each text's words.

    ``lower`` treats A-Z as a-z.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    blank = _BLANK[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    sizes = ends - starts
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), offsets
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum(), dtype=np.int64) - np.repeat(first, sizes)
    keys = (_LOWER_KEYS if lower else _KEYS).ravel()
    value = keys[((at & 63) << 8) + data[~blank]]
    if sizes.max() > 64:  # later bytes of long words weigh differently
        value = value * ((at >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return mix(np.add.reduceat(value, first)), offsets


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of ``k`` words, in order; of fewer words, one hash of them all."""
    if not len(words):
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    h = words[:n] + np.uint64(k)
    for j in range(1, k):
        h = mix(h) + words[j : j + n]
    return mix(h)
