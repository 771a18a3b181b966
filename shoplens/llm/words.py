"""Splitting UTF-8 text into words and hashing them with numpy.

A word is a longest run of bytes other than space and the ASCII controls
``\\t \\n \\v \\f \\r``. These are single bytes in UTF-8, so words can be found and
hashed on the encoded bytes without a Python object per word.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20210319)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]  # A-Z hash like a-z

# A word's hash is sum(byte_value * BASE**i), taken from running sums and moved
# to the word's start with the inverse of BASE modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 16
_STEP = np.uint64(0xD1342543DE82EF95)  # weighs a word's hash by its place in a window


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(n - 1, base))))


_POWER = _powers(_BASE, _CHUNK)
_POWER_INVERSE = _powers(_INVERSE, _CHUNK)


def _power_of(positions: np.ndarray, table: np.ndarray, base: np.uint64) -> np.ndarray:
    """``base**positions`` modulo 2**64 for positions of any size."""
    if not len(positions) or positions[-1] < _CHUNK:
        return table[positions]
    steps = _powers(np.uint64(pow(int(base), _CHUNK, 2**64)), int(positions[-1] >> 16) + 1)
    return table[positions & (_CHUNK - 1)] * steps[positions >> 16]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))  # a new array, which the steps below change in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order.

    For arrays of a few hundred hashes this takes a fraction of the time of ``np.unique``,
    which puts integers into a hash table before it sorts them.
    """
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    return edges[::2], edges[1::2]


class ByteSums:
    """Running hash sums over UTF-8 bytes, from which any span's hash follows at once."""

    def __init__(self, data: np.ndarray, *, lower: bool = False):
        terms = (_BYTE_LOWER if lower else _BYTE)[data]
        n = len(data)
        terms *= _POWER[:n] if n <= _CHUNK else _power_of(np.arange(n), _POWER, _BASE)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
        spans = self.sums[ends] - self.sums[starts]
        return mix(spans * _power_of(starts, _POWER_INVERSE, _INVERSE))


def word_hashes(data: np.ndarray, *, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; with ``lower`` the letters A-Z count as a-z."""
    return ByteSums(data, lower=lower).hashes(*word_bounds(data))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash per window of ``n`` neighbouring words; order matters."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out *= _STEP
        out += words[i:len(words) - n + 1 + i]
    return mix(out)


def utf8(text: str | None) -> np.ndarray:
    """The bytes of ``text``; null is empty and lone surrogates are kept apart."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
