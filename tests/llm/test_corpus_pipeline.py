"""The stages of the corpus pipeline on rows that repeat and rows without an id. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


def _text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40))


def test_repeated_rows_and_null_ids(spark):
    large = 2**60 + 1
    rows = [(1, _text(1), "en", "a")] * 30 + [(None, _text(k), "en", "a") for k in (2, 3, 3)] + [(large, _text(4), "en", "a"), (large, _text(5), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    texts = {_text(k) for k in range(1, 6)}
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        assert Counter(r.text for r in stage(spark, docs, "").collect()) == Counter(texts)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(r.text for r in mixed.collect())
    # The mix takes half as much again as there is, and no row more than twice.
    assert set(taken) == texts and 30 <= taken[_text(1)] <= 60 and abs(taken.total() - 1.5 * len(rows)) <= 2
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()} == {1, None, large}


def test_columns_with_names_that_stages_use(spark):
    """Whatever the input's columns hold, each stage treats its rows as without them."""
    rows = [(k % 4, _text(k % 4), "en", "a", 7, 8, 9) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_key long, time long, TIMES long")
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, "").collect()
        assert Counter(r.text for r in kept) == Counter(_text(k) for k in range(4))
        assert {(r.row_key, r.time, r.TIMES) for r in kept} == {(7, 8, 9)}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and abs(mixed.count() - 18) <= 2


@pytest.mark.parametrize("size", [0, 60])
def test_run(spark, tmp_path, size):
    """The whole pipeline, also on empty tables: copies go, and what is packed has no gaps."""
    docs = spark.createDataFrame([(k, _text(k % 40), "en", "a") for k in range(size)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(size)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sequences = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert len({r.doc_id for r in pieces}) == (40 if size else 0)
