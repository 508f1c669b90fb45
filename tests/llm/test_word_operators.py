"""Spelling variants, resampling and language-model scores against plain computations.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidelog.llm import spelling, words
from tidelog.llm.language_model import score_texts
from tidelog.llm.resampling import cutoff, resample
from tidelog.llm.spelling import spelling_variants, word_counts

# With columns whose names the operators use inside.
DOCUMENTS = "doc_id long, text string, id string, n long, word string, score double, piece int"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Null, empty, punctuation-only, very long and repeated texts, and letters beyond ASCII."""
    rng = random.Random(4)
    known = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 11))) for _ in range(400)]
    texts = [None, "", " \n\t ", "...", "One", "é × ÷ Ünder-über 漢字 x" * 3, "y" * 3000]
    texts += [" ".join(rng.choices(known, weights=range(400, 0, -1), k=rng.choice([5, 19, 20, 60, 300]))) for _ in range(300)]
    texts += [texts[-1]] * 5 + [" ".join(rng.choices(known, k=60_000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, text, "x", 7, "y", 0.5, 1) for k, text in rows], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_crc32_of_words_and_joined_words():
    rng = random.Random(1)
    values = [rng.randbytes(rng.choice([0, 1, 2, 9, 64, 65, 300])) for _ in range(200)]
    crcs = words.crc32(pa.array(values, pa.large_binary()))
    assert crcs.tolist() == [zlib.crc32(v) for v in values]
    which, sizes = np.arange(200)[::-1], np.array([len(v) for v in values])
    joined = words.joined_crc32(crcs, which, crcs, sizes)
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(values, values[::-1])]


def _variants(counts: dict[str, int]) -> set[tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    found = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in found.items() if v and counts[v[0]] >= 10 * counts[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(found[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_word_counts(docs, rows, nothing):
    expected = Counter(run for _, text in rows for run in re.findall("[A-Za-zÀ-ÿ]+", _lower(text)))
    found = {r.word: r.n for r in word_counts(docs, min_length=3).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 3 and n >= 2}
    assert word_counts(nothing).count() == 0


@pytest.mark.parametrize("block_words", [20_000, 30])
def test_spelling_variants(spark, monkeypatch, block_words):
    """Also where blocks are dealt over several tasks; one block holds a third of all words."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(2)
    counts = {"reference": 100_000, "referense": 3_000, "refrense": 100, "refrens": 5, "aaaaaaaa": 9, "aaaaaaa": 90, "aaaaaaaaa": 900, "ß" * 400: 3, "ß" * 401: 2}
    while len(counts) < 300:
        counts["documen" + "".join(rng.choices("abc", k=rng.randint(0, 4)))] = rng.randint(2, 500)
        counts["".join(rng.choices("abé", k=rng.randint(7, 9)))] = rng.randint(2, 500)
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_variants(counts), key=str)


def test_no_spelling_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def _resampled(rows, target: list[str | None]) -> dict[int, tuple]:
    def features(text: str | None) -> tuple[int, list[int]]:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        runs = found + [" ".join(pair) for pair in zip(found, found[1:])]
        return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    own = {k: features(text) for k, text in rows}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scores = {}
    for k, (_, found) in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        scores[k] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((k for k in own if own[k][0] >= 20), key=lambda k: (-scores[k][2], k))
    ranks = {k: place + 1 for place, k in enumerate(order[: 25 * len(order) // 100])}
    return {k: (*scores[k], ranks.get(k)) for k in own}


def test_resample(spark, docs, rows, nothing):
    target = [rows[20][1], None, "", "some other words"]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    assert {r.id: tuple(r)[1:] for r in resample(docs, texts).collect()} == _resampled(rows, target)
    assert resample(nothing, texts).count() == 0
    assert resample(docs, texts.limit(0)).where("rank is not null").count() == sum(v[3] is not None for v in _resampled(rows, []).values())


@pytest.mark.parametrize("values", [list(range(1000)), [5] * 900 + [9] * 50 + [1] * 50, [3]])
def test_cutoff(spark, values):
    scores = spark.createDataFrame([(v,) for v in values], "score long")
    for count in {1, len(values) // 4 or 1, len(values)}:
        assert cutoff(scores, count, len(values)) == sorted(values, reverse=True)[count - 1]


def test_language_model(docs, rows, nothing):
    train_on = F.col("doc_id") % 5 != 2
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", _lower(text)), ""] for k, text in rows}
    counts = Counter(t for k, found in tokens.items() if k % 5 != 2 for t in found)
    total = counts.total()
    found = {r.id: r for r in score_texts(docs, train_on).collect()}
    assert found.keys() == tokens.keys()
    for k, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 5 == 2, len(tokens[k]), sum(t in counts for t in tokens[k]), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[k]))
    assert score_texts(nothing, train_on).count() == 0


def test_language_model_learns_from_context(spark):
    """Held-out texts of two invented languages are more probable than their word frequencies say."""
    rng = random.Random(3)
    languages = [["".join(rng.choices(letters, k=4)) for _ in range(50)] for letters in ("abcd", "wxyz")]
    texts = [" ".join([*rng.choices(languages[k % 2], weights=range(50, 0, -1), k=200)]) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = score_texts(docs, F.col("doc_id") % 7 != 2).where("held_out").collect()
    assert sum(r.score - r.base_score for r in held_out) > 0.15 * sum(r.n_tokens for r in held_out)
