"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: A random number for each byte, the same for A-Z as for a-z, and an odd base: a word's hash is a polynomial.
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text that are hashed together.
CHUNK = 1 << 16


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order, A-Z in lower case."""
    out, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        cut = _SPACE.search(text, at + CHUNK)
        end = cut.start() if cut else len(text)
        raw = np.frombuffer(text, np.uint8, end - at, at)
        space = np.ones(len(raw) + 2, bool)
        _IS_SPACE.take(raw, out=space[1:-1])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, n = edges[::2], max(2 * CHUNK, 1 << len(raw).bit_length())
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES.take(raw) * _powers(_BASE, n)[:len(raw)], out=sums[1:])
        out.append((sums[edges[1::2]] - sums[starts]) * _powers(_INVERSE, n)[starts])
        at = end
    return np.concatenate(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    out.sort()  # many times faster than np.unique
    return out[np.append(True, out[1:] != out[:-1])]
