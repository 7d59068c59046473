"""Vectorised 64-bit hashes of byte ranges, words and word shingles."""

from __future__ import annotations

import numpy as np

from tillbook.llm.batches import step_cache

BASE = 0x9E3779B97F4A7C15
#: A fixed random odd number for each byte value, the same in every process.
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """The last step of a hash: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


#: Those of usual sizes are kept; for a very long text they are made anew.
_kept_powers = step_cache(4)(_powers)


def powers(size: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the powers 0 to ``size`` - 1 and their inverses, modulo 2**64."""
    if size > 1 << 21:
        return _powers(size, base)
    up, down = _kept_powers(max(1 << 19, 1 << max(size - 1, 1).bit_length()), base)
    return up[:size], down[:size]


class RangeHashes:
    """Hashes of any ranges of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of some texts, and the index of each text's first word and of the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = WORD_BYTES[data]
    first = np.ones(len(data) + 1, bool)  # where a text begins, or all ends
    first[1:] = False
    first[offsets] = True
    follows = np.concatenate(([False], inside[:-1])) & ~first[:-1]
    goes_on = np.concatenate((inside[1:], [False])) & ~first[1:]
    starts = np.flatnonzero(inside & ~follows)
    ends = np.flatnonzero(inside & ~goes_on) + 1
    return RangeHashes(LOWER[data]).of(starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the bounds of each text's runs.

    A text of fewer words, but not none, is one run.
    """
    end = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(hashes))
    keep = at + size <= end
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    at, end = np.flatnonzero(keep), end[keep]
    up, _ = powers(size + 1, BASE ^ 0x5555555555555554)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < end
        total += np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)] * up[k + 1], np.uint64(0))
    return mixed(total), np.searchsorted(at, bounds)
