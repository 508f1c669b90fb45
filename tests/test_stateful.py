"""Per-user running jobs against the brute-force model.

The running jobs cut each user's records into time slices; very small slices
are used here so that values must be carried across many slices.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

import model
from tidelog.operators import activity, profiles
from tidelog.sources.topics import read_topic

CLOCK = 1775001600
IDLE = 21600


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def log_df(spark, folder):
    return read_topic(spark, f"{folder}/main_logs.parquet")


@pytest.fixture(scope="module")
def profile_df(spark, folder):
    return read_topic(spark, f"{folder}/user_profiles.parquet")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _activity_model(rows):
    """Changelog rows and final last activity per key, one record at a time in arrival order."""
    last, changelog = {}, {}
    for r in sorted(model.distinct(rows), key=model.arrival):
        if r["msg_value"] is None:
            continue
        kind, flds = model.fields_of(r["msg_value"])
        key = model.user_key(r["msg_value"])
        value = model.as_long(model.lookup(flds, "timestamp")) if kind == "object" else None
        last[key] = max(last.get(key, 0), value if value is not None else 0)
        changelog[(r["partition_id"], r["record_offset"])] = (key, last[key])
    return changelog, last


def test_last_activity(log_df):
    _, last = _activity_model(_rows(log_df))
    got = {r.user_key: r.last_activity for r in activity.last_activity(log_df).collect()}
    assert got == last


@pytest.mark.parametrize("slice_seconds", [1, 3600, 10**9])
def test_activity_changelog(log_df, slice_seconds):
    changelog, _ = _activity_model(_rows(log_df))
    got = activity.activity_changelog(log_df, slice_seconds=slice_seconds).collect()
    assert len(got) == len(changelog)
    assert {(r.partition_id, r.record_offset): (r.user_key, r.last_activity) for r in got} == changelog


def test_inactivity(log_df):
    changelog, last = _activity_model(_rows(log_df))
    alerts = activity.inactivity_alerts(activity.activity_changelog(log_df), IDLE, CLOCK).collect()
    want = {k: v for k, v in changelog.items() if CLOCK - v[1] > IDLE}
    assert {(r.partition_id, r.record_offset): (r.user_key, r.last_activity) for r in alerts} == want
    for r in alerts:
        assert r.alert_value == '{"user":' + model.quote(r.user_key) + ',"timestamp":' \
            + str(r.last_activity) + "}"
    idle = activity.inactive_users(activity.last_activity(log_df), IDLE, CLOCK).collect()
    assert {r.user_key: r.last_activity for r in idle} == {
        k: v for k, v in last.items() if CLOCK - v > IDLE}


def _latest_model(rows):
    latest = {}
    for r in sorted(model.distinct(rows), key=model.arrival):
        if r["msg_value"] is not None:
            latest[model.user_key(r["msg_value"])] = r
    return latest


def test_latest_by_key(profile_df):
    latest = _latest_model(_rows(profile_df))
    got = {r.user_key: (r.msg_value, r.broker_ts) for r in profiles.latest_by_key(profile_df).collect()}
    assert got == {k: (r["msg_value"], r["broker_ts"]) for k, r in latest.items()}


def _enriched(log_body, profile_body, field):
    """The enriched body, or the log unchanged."""
    kind, flds = model.fields_of(log_body)
    if kind != "object":
        return log_body
    if profile_body is None:
        new = (field, "null", "null", "null")
    else:
        pkind, pflds = model.fields_of(profile_body)
        if pkind != "object":
            return log_body
        found = model.lookup(pflds, field)
        new = found if found is not None else (field, "null", "null", "null")
    names = [f[0] for f in flds]
    flds = [new if f[0] == field else f for f in flds] if field in names else flds + [new]
    return model.render(flds)


def test_enrich_snapshot(log_df, profile_df):
    latest = _latest_model(_rows(profile_df))
    got = profiles.enrich_snapshot(log_df, profile_df, "plan").distinct().collect()
    want = {}
    for r in model.distinct(_rows(log_df)):
        if r["msg_value"] is None:
            continue
        key = model.user_key(r["msg_value"])
        p = latest.get(key)
        want[(r["partition_id"], r["record_offset"])] = (
            key, p is not None, _enriched(r["msg_value"], p and p["msg_value"], "plan"))
    assert len(got) == len(want)
    assert {(r.partition_id, r.record_offset): (r.user_key, r.matched, r.msg_value)
            for r in got} == want


@pytest.mark.parametrize("slice_seconds", [1, 60, 10**9])
def test_enrich_asof(log_df, profile_df, slice_seconds):
    events = [(r["broker_ts"], 0, r["partition_id"], r["record_offset"], r)
              for r in model.distinct(_rows(profile_df)) if r["msg_value"] is not None]
    events += [(r["broker_ts"], 1, r["partition_id"], r["record_offset"], r)
               for r in model.distinct(_rows(log_df)) if r["msg_value"] is not None]
    current, want = {}, {}
    for ts, side, p, o, r in sorted(events, key=lambda e: e[:4]):
        key = model.user_key(r["msg_value"])
        if side == 0:
            current[key] = r
            continue
        prof = current.get(key)
        want[(p, o)] = (key, prof and prof["broker_ts"],
                        _enriched(r["msg_value"], prof and prof["msg_value"], "grade"))
    got = profiles.enrich_asof(log_df, profile_df, "grade", slice_seconds=slice_seconds).collect()
    assert len(got) == len(want)
    assert {(r.partition_id, r.record_offset): (r.user_key, r.profile_ts, r.msg_value)
            for r in got} == want


def test_late_profiles_change_nothing(spark, log_df, profile_df):
    """Profiles that arrive after the last log leave every enriched log unchanged."""
    from pyspark.sql import functions as F
    last_log = log_df.agg(F.max("broker_ts")).first()[0]
    late = profile_df.withColumn("broker_ts", F.lit(last_log) + F.expr("INTERVAL 1 DAY")) \
        .withColumn("partition_id", F.col("partition_id") + 50)
    base = {(r.partition_id, r.record_offset): r.msg_value
            for r in profiles.enrich_asof(log_df, profile_df, "grade").collect()}
    more = {(r.partition_id, r.record_offset): r.msg_value
            for r in profiles.enrich_asof(log_df, profile_df.unionByName(late), "grade").collect()}
    assert base == more


def test_hot_user_is_split_across_slices(log_df):
    """The busiest user's records fall into many slices, so no single task holds them all."""
    from pyspark.sql import functions as F
    from tidelog.operators.scan import time_slice
    values = activity.activity_values(log_df).withColumn("slice", time_slice(F.col("broker_ts"), 60))
    per_user = values.groupBy("user_key").agg(F.count("*").alias("n"),
                                              F.countDistinct("slice").alias("slices"))
    top = per_user.orderBy(F.desc("n")).first()
    assert top.slices > top.n / 2
    counts = defaultdict(int)
    for r in values.select("user_key", "slice").collect():
        counts[(r.user_key, r.slice)] += 1
    assert max(counts.values()) < top.n
