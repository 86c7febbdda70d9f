"""Words of many texts at once, as NumPy arrays over their joined UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A fixed random 64-bit number for every byte value, and an odd base with its inverse.
BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers = {base: np.ones(1, np.uint64) for base in (BASE, INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers, modulo 2^64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def in_pieces(texts: list[bytes], limit: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` with about ``limit`` bytes each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words, which depend on their bytes alone.

    Every byte adds its code times a power of the base. A word's sum is a difference of
    running sums, brought back to the word's own start by the inverse power.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * powers(BASE, len(data)), out=total[1:])
    own = (total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts]
    return mixed(own + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words, by the position of the first."""
    n = max(len(words) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(width if n else 0):
        out = out * np.uint64(BASE) + words[k : k + n]
    return mixed(out)
