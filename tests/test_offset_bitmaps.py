"""Offsets kept as bitmaps: positions within blocks, and copies that arrive late."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.operators.offset_bitmaps import count_from, holds, offset_bitmaps, place_of
from tidelog.operators.offsets import resume_from_commits
from tidelog.streaming.seen import once_per_record

BLOCK = 32768


def test_bits_and_counts(spark):
    offsets = [0, 7, 8, 9, 100, BLOCK - 1]
    bits = offset_bitmaps(spark.createDataFrame([(0, o) for o in offsets * 2], "partition_id int, record_offset long"))
    sought = [0, 1, 7, 8, 10, 99, 100, BLOCK - 9, BLOCK - 8, BLOCK - 1]
    rows = bits.crossJoin(spark.createDataFrame([(o,) for o in sought], "o long")).select(
        "o", holds(F.col("bits"), place_of("o")).alias("set"), count_from(F.col("bits"), place_of("o")).alias("n")).collect()
    assert {(r.o, r.set, r.n) for r in rows} == {(o, o in offsets, sum(x >= o for x in offsets)) for o in sought}


def test_pending_records_at_the_edges_of_blocks(spark):
    """Partition 0 lacks a whole block, partition 1 is landed twice, partition 2 has no records."""
    present = {0: [*range(100), *range(2 * BLOCK, 2 * BLOCK + 50)], 1: [*range(BLOCK + 3)] * 2}
    rows = [(p, o) for p, offsets in present.items() for o in offsets]
    records = spark.createDataFrame(rows, "partition_id int, record_offset long")
    positions = [0, 99, 100, BLOCK - 1, BLOCK, BLOCK + 2, BLOCK + 3, BLOCK + 4, 2 * BLOCK, 2 * BLOCK + 49, 9 * BLOCK]
    commits = spark.createDataFrame([(f"g{at}", "t", p, at) for at in positions for p in range(3)],
                                    "group_id string, topic_name string, partition_id int, committed_offset long")
    commits = commits.selectExpr("*", "timestamp'2026-03-01' AS commit_ts", "0 AS leader_epoch", "'' AS commit_metadata")
    expected = set()
    for p in range(3):
        known = set(present.get(p, []))
        end = max(known, default=-1) + 1
        expected |= {(f"g{at}", p, min(at, end), end, at > end, sum(o >= at for o in known)) for at in positions}
    assert {tuple(r) for r in resume_from_commits(commits, records, "t").collect()} == expected


def test_late_copies_are_dropped_and_a_repeated_batch_is_the_same(spark, tmp_path):
    got = {}

    def each(batch, batch_id):
        got.setdefault(batch_id, []).append(sorted(tuple(r) for r in batch.collect()))

    run = once_per_record(spark, each, f"{tmp_path}/seen", ("topic",))
    frame = lambda rows: spark.createDataFrame(rows, "topic string, partition_id int, record_offset long, msg_value string")
    first = frame([("a", 0, 0, None), ("a", 0, 0, None), ("a", 0, BLOCK, "x"), ("b", 0, 1, "y")])
    second = frame([("a", 0, 0, None), ("a", 0, 1, "z"), ("a", 1, 0, "w"), ("b", 0, 1, "y"), ("b", 0, BLOCK, "v")])
    run(first, 0)
    run(second, 1)
    run(second, 1)
    run(frame([]), 2)
    assert got[0] == [[("a", 0, 0, None), ("a", 0, BLOCK, "x"), ("b", 0, 1, "y")]]
    assert got[1] == [[("a", 0, 1, "z"), ("a", 1, 0, "w"), ("b", 0, BLOCK, "v")]] * 2
    assert got[2] == [[]]
