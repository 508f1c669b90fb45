"""Hashes of words, shingles and byte runs, computed with NumPy over a whole text at once.

A text is one byte string; the hash of any run of its bytes comes from running
sums, so thousands of overlapping runs cost about as much as reading the text.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse ("down"), modulo 2^64."""
    if len(_powers[kind]) < n:
        factor = np.full(2 * n, BASE if kind == "up" else pow(BASE, -1, 2**64), np.uint64)
        factor[0] = 1
        _powers[kind] = np.cumprod(factor, dtype=np.uint64)
    return _powers[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal runs have equal hashes wherever they lie."""
    values = _BYTES[np.frombuffer(data, np.uint8)] * _power("up", len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


def word_runs(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a text joined by single spaces, A-Z in lower case, and where each starts and ends.

    A word is a run of characters other than the ASCII white space 0x20 and 0x09-0x0D.
    """
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not data:
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    return data, np.append(0, spaces + 1), np.append(spaces, len(data))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words as sorted 64-bit hashes.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    data, starts, ends = word_runs(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    reach = min(width, len(starts)) - 1
    return np.unique(run_hashes(data, starts[: len(starts) - reach], ends[reach:]))
