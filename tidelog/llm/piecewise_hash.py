"""Fingerprints by context-triggered piecewise hashing, and how alike two of them are.

A chunk ends wherever the hash of the last few bytes falls below a limit, so an
edit changes only the chunks that it touches. Each chunk adds one character.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.llm.hashing import run_hashes

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CONTEXT = 7
CHUNKS = 64
# Fingerprints without a common run of so many characters (or half the shorter one) are not alike at all.
COMMON_RUN = 7


def fingerprint(text: str | None) -> str:
    """``level:chunks:chunks of the next level``; each level has chunks about twice as long.

    The level depends on the length of the text alone, so that a text and an
    edited copy of about its length share one. Chunks have a quarter of to
    twice the level's length, which bounds the fingerprint of repetitive texts
    too. Null counts as empty.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return "0::"
    ends = np.arange(1, len(data) + 1)
    triggers = run_hashes(data, np.maximum(ends - CONTEXT, 0), ends)
    level = max(0, ((len(data) - 1) // CHUNKS).bit_length())

    def chunks(level: int) -> str:
        length, start, cuts = 1 << level, 0, [0]
        ends = (np.flatnonzero(triggers <= np.uint64((1 << 64 - level) - 1)) + 1).tolist()
        while start < len(data):
            place = bisect_left(ends, start + max(1, length // 4))
            start = min(len(data), start + 2 * length, ends[place] if place < len(ends) else len(data))
            cuts.append(start)
        hashes = run_hashes(data, np.array(cuts[:-1]), np.array(cuts[1:]))
        return LETTERS[hashes >> np.uint64(58)].tobytes().decode()

    return f"{level}:{chunks(level)}:{chunks(level + 1)}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, a whole column of the edit table at a time."""
    places: dict[str, int] = {}
    for at, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << at
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        met = row & places.get(letter, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over both lengths."""
    if not a or not b:
        return float(a == b)
    run = min(COMMON_RUN, (min(len(a), len(b)) + 1) // 2)
    if {a[k : k + run] for k in range(len(a) - run + 1)}.isdisjoint(b[k : k + run] for k in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """From 0 (nothing in common) to 1 (equal), by edit distance at the levels that both fingerprints have."""
    (level, *a), (other_level, *b) = one.split(":"), other.split(":")
    shift = int(other_level) - int(level)
    if shift == 0:
        return max(_alike(a[0], b[0]), _alike(a[1], b[1])) if one != other else 1.0
    return _alike(a[1], b[0]) if shift == 1 else _alike(a[0], b[1]) if shift == -1 else 0.0


def fingerprint_column(text: str) -> Column:
    """The fingerprint of a text column; null texts count as empty."""

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return F.pandas_udf(run, "string")(F.coalesce(text, F.lit("")))


def likeness_column(one: str, other: str) -> Column:
    """The likeness of two fingerprint columns; null where either is null."""

    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) if x is not None and y is not None else None for x, y in zip(a, b)], dtype="float64")

    return F.pandas_udf(run, "double")(one, other)
