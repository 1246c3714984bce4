"""64-bit hashes of words and of runs of words in one text, with numpy.

A run's hash is a polynomial over its elements, so differences of one running sum give the
hashes of all words, or of all windows, in a few array operations.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i below n."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for k, base in enumerate((BASE, INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def run_hashes(elements: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run ``elements[start:end]``; equal runs have equal hashes."""
    up, down = powers(len(elements) + 1)
    total = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(elements * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def windows(elements: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` elements, as ``run_hashes`` gives it."""
    n = len(elements) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(elements))
    total = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(elements * up, out=total[1:])
    return mix((total[size:] - total[:n]) * down[:n])


def byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` bytes."""
    return windows(_BYTES[data], size)


def words(text: bytes | None, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of a UTF-8 text, words being runs without ASCII white space."""
    data = np.frombuffer(text or b"", np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return run_hashes(_BYTES[_LOWER[data] if lower else data], starts, ends), starts, ends


def word_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    return windows(hashes, size)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` lower-cased words; a shorter text is one run."""
    found = words(text, lower=True)[0]
    return np.unique(word_windows(found, min(size, len(found)))) if len(found) else found
