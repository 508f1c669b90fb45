"""Pack documents into training sequences of a fixed token count.

Each task packs its own documents, so nothing is shuffled: it solves how often
to use each short combination of lengths that fills a window, and packs what is
left over one piece after another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidelog.llm import words

WINDOW = 2048
# Lengths are matched in steps of so many tokens; what a combination has too much is cut off and packed elsewhere.
STEP = 64
DEPTH = 3
# Documents are planned together until they hold so many tokens.
PLANNED_TOKENS = 4_000_000
# When more distinct words are known, all are forgotten and encoded anew.
KEPT_WORDS = 1_000_000
# Whether to plan is asked after so many characters.
ENCODED_CHARACTERS = 4_000_000
# So many texts are encoded at once; more take more memory and little less time.
ENCODED_TEXTS = 300
# So many new words are encoded as one text, with this mark after each; a text has a fixed cost, however short.
JOINED_WORDS = 100
MARK = "\x01"

PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Encodes the distinct words of many texts, for tokenizers that never merge across spaces and line ends."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        # The ids of all known words, one after another, and where those of each start.
        self.ids, self.starts = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _new(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has."""
        groups = [new[at : at + JOINED_WORDS] for at in range(0, len(new), JOINED_WORDS)]
        joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join([*group, ""]) for group in groups], add_special_tokens=False)
        all_ids, all_sizes = [], []
        for group, found in zip(groups, joined):
            ids = np.array(found.ids, "<u4")
            marks = np.zeros(len(ids), bool) if self.mark is None else ids == self.mark
            sizes = np.diff(np.flatnonzero(marks), prepend=-1) - 1
            if len(sizes) == len(group):
                ids = ids[~marks]
            else:
                # A word has the id of the mark too, or the mark is not a single id.
                alone = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                ids, sizes = np.fromiter(chain.from_iterable(alone), "<u4"), np.array([len(x) for x in alone])
            all_ids.append(ids)
            all_sizes.append(sizes)
        return np.concatenate(all_ids), np.concatenate(all_sizes)

    def _known(self, distinct: pa.Array) -> np.ndarray:
        """The place of each word among the known ones, after encoding those that are new."""
        if len(self.places) > KEPT_WORDS:
            self._forget()
        # As an object array, which takes a tenth of the time of a list of Arrow's scalars.
        distinct = distinct.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = places < 0
        new = distinct[unknown].tolist()
        if new:
            ids, sizes = self._new(new)
            places[unknown] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip(new, places[unknown].tolist()))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, ids)
        return places

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text, then ``end``."""
        data, limits = words.text_bytes(pa.array(texts, pa.large_string()))
        found, rows, _ = words.find_words(data, limits, (data != 32) & (data != 10), lower=False)
        codes, distinct = words.encoded(found)
        places = self._known(distinct)[codes]
        sizes, starts = np.diff(self.starts)[places], self.starts[places]
        heads = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(starts - heads, sizes) + np.arange(sizes.sum())]
        per_text = np.bincount(rows, weights=sizes, minlength=len(texts)).astype(np.int64)
        return np.split(np.insert(ids, np.cumsum(per_text), end), np.cumsum(per_text + 1)[:-1])


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@cache
def combinations() -> np.ndarray:
    """Every way to fill a window with at most ``DEPTH`` lengths, as counts per length in steps."""
    full, found = WINDOW // STEP, []

    def extend(parts: list[int], least: int, left: int) -> None:
        if left == 0:
            found.append(np.bincount(parts, minlength=full + 1))
        elif len(parts) < DEPTH:
            for part in range(least, left + 1):
                extend([*parts, part], part, left - part)

    extend([], 1, full)
    return np.array(found)


def repeat_counts(histogram: np.ndarray, sweeps: int = 100) -> np.ndarray:
    """How often to use each combination: least squares against the histogram, none negative, rounded down."""
    ways = combinations().astype(float)
    times, rest, norms = np.zeros(len(ways)), histogram.astype(float), (ways**2).sum(axis=1)
    for _ in range(sweeps):
        for way in range(len(ways)):
            change = max(-times[way], ways[way] @ rest / norms[way])
            times[way] += change
            rest -= change * ways[way]
    return np.floor(times + 1e-9).astype(int)


def plan(lengths: list[int], carried: list[tuple[int, int, int]], last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)``, and the pieces that wait for more documents.

    Every sequence is full, except that the last documents' remainder forms
    sequences of 1024, 512, ... tokens, which need no padding either.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    waiting, by_steps = list(carried), [[] for _ in range(WINDOW // STEP + 1)]
    for document, length in enumerate(lengths):
        whole = length // WINDOW * WINDOW
        sequences += [[(document, start, WINDOW)] for start in range(0, whole, WINDOW)]
        if length > whole:
            by_steps[(length - whole) // STEP].append((document, whole, length - whole))
    waiting += by_steps[0]
    by_steps[0] = []
    for way, times in zip(combinations(), repeat_counts(np.array([len(x) for x in by_steps]))):
        parts = np.repeat(np.arange(len(way)), way)
        for _ in range(min([times, *(len(by_steps[k]) // way[k] for k in set(parts))])):
            pieces = [by_steps[k].pop() for k in parts]
            document, start, length = pieces[-1]
            room = WINDOW - sum(x[2] for x in pieces[:-1])
            pieces[-1] = (document, start, room)
            if length > room:
                waiting.append((document, start + room, length - room))
            sequences.append(pieces)
    waiting += [piece for pieces in by_steps for piece in pieces]

    left = sum(x[2] for x in waiting)
    sizes = [WINDOW] * (left // WINDOW)
    if last:
        sizes += [1 << bit for bit in range(WINDOW.bit_length() - 1, -1, -1) if left % WINDOW >> bit & 1]
    waiting.reverse()
    for size in sizes:
        pieces = []
        while size:
            document, start, length = waiting.pop()
            cut = min(size, length)
            pieces.append((document, start, cut))
            size -= cut
            if length > cut:
                waiting.append((document, start + cut, length - cut))
        sequences.append(pieces)
    return sequences, waiting[::-1]


def _packer(path: str, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(path)
        # Sequence ids continue within a partition and never meet those of another.
        following = TaskContext.get().partitionId() << 40
        documents: list[tuple[int, np.ndarray]] = []
        carried: list[tuple[int, int, int]] = []

        def packed(last: bool) -> Iterator[pd.DataFrame]:
            nonlocal documents, carried, following
            old = {piece[0] for piece in carried}
            # Carried documents come first; they only take part with the pieces that wait.
            sequences, waiting = plan([0 if k in old else len(ids) for k, (_, ids) in enumerate(documents)], carried, last)
            rows = []
            for pieces in sequences:
                offset = 0
                for document, start, length in pieces:
                    key, ids = documents[document]
                    rows.append((key, start, length, ids[start : start + length].tobytes(), len(ids), following, offset))
                    offset += length
                following += 1
            keep = sorted({piece[0] for piece in waiting})
            place = {document: k for k, document in enumerate(keep)}
            carried = [(place[d], start, length) for d, start, length in waiting]
            documents = [documents[d] for d in keep]
            for at in range(0, len(rows), 5000):
                pieces = pd.DataFrame(rows[at : at + 5000], columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                yield pieces.assign(id=pd.array([row[0] for row in rows[at : at + 5000]], "Int64"))

        held = 0
        for batch in batches:
            batch = batch.assign(text=batch["text"].fillna(""))
            size = batch["text"].str.len().astype("int64").cumsum()
            for _, part in batch.groupby(size // ENCODED_CHARACTERS):
                texts = part["text"].tolist()
                encoded = [ids for at in range(0, len(texts), ENCODED_TEXTS) for ids in tokenizer.encode(texts[at : at + ENCODED_TEXTS], end)]
                documents += zip((None if key is None else int(key) for key in part["id"]), encoded)
                held += sum(map(len, encoded))
                if held >= PLANNED_TOKENS:
                    yield from packed(last=False)
                    held = 0
        yield from packed(last=True)
        # The worker may serve other jobs next.
        pa.default_memory_pool().release_unused()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens.

    One row per piece: ``id, start`` (tokens of its document before it),
    ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id,
    offset`` (tokens of its sequence before it). A document is the ids of its
    text (null: empty) without special tokens, then ``end``; each of its ids
    lies in exactly one piece. Sequences have 2048 tokens, except that each
    partition's last tokens form sequences whose lengths are powers of two.

    ``tokenizer`` is the path of a tokenizer file, on every executor, that
    never merges across spaces and line ends. Repeated rows are packed as often
    as they occur, and ids may be null; an empty table gives no piece; other columns are ignored.
    """
    # As text, since pandas would round large ids beside a null.
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(_packer(tokenizer, end), PIECES)
