"""Words of many texts at once, found with NumPy in the UTF-8 bytes of an Arrow column.

A batch of texts is one run of bytes with row limits. Words come back as an
Arrow array and the row of each, so no Python object is made per word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled together until they hold so many bytes.
PIECE_BYTES = 1 << 23

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ASCII_ALNUM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# The lead byte of U+00C0 to U+00FF; what follows it always belongs to the same letter.
_LATIN_LEAD = 0xC3
# Longer words are rare, and hashed one by one.
STEPWISE_BYTES = 64
# How one byte changes the inverted state of a CRC-32.
_BYTE_STEP = np.array([zlib.crc32(bytes([255 - byte])) ^ 0xFF000000 for byte in range(256)], np.uint32)


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows that hold about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes) - sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts, with the end of the last; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[limits[0] : limits[-1]] if data and limits[-1] > limits[0] else np.zeros(0, np.uint8)
    return data, limits - limits[0]


def plain_words(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words of any characters but ASCII white space."""
    return ~_SPACE[data]


def letter_or_digit_words(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words of ASCII letters, ASCII digits and all characters beyond ASCII."""
    return _ASCII_ALNUM[data] | (data >= 128)


def latin_letter_runs(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to runs of A-Z, a-z and U+00C0 to U+00FF."""
    inside = _ASCII_LETTER[data] | (data == _LATIN_LEAD)
    inside[1:] |= data[:-1] == _LATIN_LEAD
    return inside


def find_words(data: np.ndarray, limits: np.ndarray, inside: np.ndarray, lower: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words in order, unless told otherwise with A-Z in lower case, the row of each, and where it starts in ``data``.

    ``inside`` tells which bytes belong to words. A word never runs from one text into the next.
    """
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = limits[:-1][limits[:-1] < len(data)]
    first[heads] = inside[heads]
    tails = limits[1:][limits[1:] > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    offsets = np.append(0, np.cumsum(np.flatnonzero(last) + 1 - starts))
    kept = _LOWER[data[inside]] if lower else data[inside]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    rows = np.repeat(np.arange(len(limits) - 1), np.diff(np.searchsorted(starts, limits)))
    return words, rows, starts


def encoded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, and the distinct words in the order of those numbers."""
    found = words.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def lengths(words: pa.Array) -> np.ndarray:
    """Bytes in each word."""
    return pc.binary_length(words).to_numpy()


def crc32(words: pa.Array) -> np.ndarray:
    """The CRC-32 of each word: all first bytes together, then all second bytes, and so on."""
    data, limits = text_bytes(words)
    sizes = np.diff(limits)
    result = np.full(len(words), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero((sizes > 0) & (sizes <= STEPWISE_BYTES))
    place = 0
    while len(left):
        state = result[left]
        result[left] = (state >> np.uint32(8)) ^ _BYTE_STEP[(state & np.uint32(255)) ^ data[limits[left] + place]]
        place += 1
        left = left[sizes[left] > place]
    result = ~result
    for k in np.flatnonzero(sizes > STEPWISE_BYTES):
        result[k] = zlib.crc32(data[limits[k] : limits[k + 1]])
    return result


@lru_cache(1024)
def _shift(length: int) -> np.ndarray:
    """What ``length`` more bytes make of each byte of a CRC-32, as four tables of 256."""
    zeros = bytes(length)
    none = zlib.crc32(zeros)
    bits = [zlib.crc32(zeros, 1 << bit) ^ none for bit in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for bit, value in enumerate(bits):
        table[bit // 8, (np.arange(256) >> bit % 8) & 1 == 1] ^= np.uint32(value)
    return table


def joined_crc32(first: np.ndarray, which: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of byte strings that are each joined with one of some others.

    ``which`` tells which of those follows each; ``second`` and ``sizes`` are their CRC-32 and length.
    """
    if not len(which):
        return np.zeros(0, np.uint32)
    known, table = np.unique(sizes, return_inverse=True)
    tables, table = np.stack([_shift(int(size)) for size in known]), table[which]
    result = second[which]
    for part in range(4):
        result ^= tables[table, part, (first >> np.uint32(8 * part)) & np.uint32(255)]
    return result
