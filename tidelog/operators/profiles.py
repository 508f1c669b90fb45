"""Profiles per user and enrichment of activity logs with one profile field.

A profile record is a whole version: each version replaces the previous one
of its user, fields are never merged, and a null body deletes nothing.  A
profile that is malformed or not a JSON object is still a version (keyed
``unknown``); logs matched to it pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.json_fields import (
    null_field,
    parse_body,
    read_named_fields,
    render_object,
    with_field,
)
from tidelog.operators.keys import key_of, with_key
from tidelog.operators.scan import running_by_key, time_slice

ARRIVAL_ORDER = ["broker_ts", "partition_id", "record_offset"]
DEFAULT_SLICE_SECONDS = 60


def keyed(records: DataFrame, user_field: str = "user") -> DataFrame:
    """Non-null records with ``user_key``, ``body_kind`` and ``fields``."""
    parsed = parse_body(records.where(F.col("msg_value").isNotNull()))
    return parsed.withColumn("user_key", key_of(F.col("body_kind"), F.col("fields"), user_field))


def latest_by_key(profiles: DataFrame, user_field: str = "user") -> DataFrame:
    """``user_key, msg_value, broker_ts`` of each user's last-arrived profile.

    Arrival order is ``broker_ts, partition_id, record_offset``; the body's
    own update time is ignored.  A partial aggregate keeps one candidate per
    user and input split before the shuffle, so hot users cost nothing extra,
    and landed copies of a record cannot change the result.
    """
    rows = with_key(profiles.where(F.col("msg_value").isNotNull()), user_field)
    latest = F.max_by(F.struct("msg_value", "broker_ts"),
                      F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    return rows.groupBy("user_key").agg(latest.alias("_tl_last")).select(
        "user_key", "_tl_last.msg_value", "_tl_last.broker_ts"
    )


def profile_value(kind: Column, field: Column, version_ts: Column) -> Column:
    """What a log needs from one profile version: is it an object, its field, its time."""
    return F.struct(
        (kind == "object").alias("is_object"),
        F.when(kind == "object", field).alias("field"),
        version_ts.alias("profile_ts"),
    )


def versions(profiles: DataFrame, field: str, user_field: str = "user") -> DataFrame:
    """Non-null profiles with ``user_key`` and ``profile`` (see ``profile_value``).

    Only the key and the copied field are read from each body.
    """
    rows = with_key(profiles.where(F.col("msg_value").isNotNull()), user_field,
                    extra={field: "_tl_profile_field"})
    return rows.withColumn("profile", profile_value(F.col("body_kind"), F.col("_tl_profile_field"),
                                                    F.col("broker_ts"))).drop(
        "body_kind", "_tl_profile_field")


def enriched_body(log_kind: Column, log_fields: Column, msg_value: Column,
                    profile: Column, field: str) -> Column:
    """The log body with ``field`` set from ``profile`` (NULL means no profile).

    Unchanged when the log is not an object or the profile is not one.
    """
    new = F.coalesce(profile["field"], null_field(field))
    new = F.struct(F.lit(field).alias("name"), new["kind"].alias("kind"),
                   new["text"].alias("text"), new["json"].alias("json"))
    usable = (log_kind == "object") & F.coalesce(profile["is_object"], F.lit(True))
    return F.when(usable, render_object(with_field(log_fields, new))).otherwise(msg_value)


def current_values(profiles: DataFrame, field: str, user_field: str = "user") -> DataFrame:
    """``user_key, profile``: the field in each user's current profile (see ``profile_value``)."""
    latest = latest_by_key(profiles, user_field)
    return read_named_fields(latest, {field: "_tl_profile_field"}).select(
        "user_key",
        profile_value(F.col("body_kind"), F.col("_tl_profile_field"),
                      F.col("broker_ts")).alias("profile"),
    )


def snapshot_matches(logs: DataFrame, profiles: DataFrame, field: str, user_field: str = "user") -> DataFrame:
    """How far current profiles cover the logs: ``user_key, logs, matched, null_filled``.

    ``matched`` counts the logs whose user has a profile, ``null_filled`` those
    that ``enrich_snapshot`` gives a JSON null because no profile has the field.
    Logs are counted before the join, so a busy user is one row there.
    """
    keyed = with_key(logs.where(F.col("msg_value").isNotNull()), user_field)
    once = keyed.select("partition_id", "record_offset", "user_key", (F.col("body_kind") == "object").alias("is_object")).distinct()
    counts = once.groupBy("user_key").agg(F.count("*").alias("logs"), F.count_if("is_object").alias("objects"))
    joined = counts.join(current_values(profiles, field, user_field), "user_key", "left")
    known, none = F.col("profile").isNotNull(), F.lit(0).cast("bigint")
    lacking = ~known | (F.col("profile.is_object") & F.col("profile.field").isNull())
    return joined.select("user_key", "logs", F.when(known, F.col("logs")).otherwise(none).alias("matched"),
                         F.when(lacking, F.col("objects")).otherwise(none).alias("null_filled"))


def enrich_snapshot(logs: DataFrame, profiles: DataFrame, field: str,
                    user_field: str = "user") -> DataFrame:
    """Set ``field`` on every log from its user's current profile.

    For the case where every profile precedes the logs: the profile table is
    reduced to one small row per user (the field only) and joined to the logs
    with a left outer equi-join.  Spark picks the strategy; with adaptive
    execution the profile side is broadcast when its measured size is small,
    and a hot user's partition is split when it stays a sort-merge join.
    """
    current = current_values(profiles, field, user_field)
    rows = with_key(logs.where(F.col("msg_value").isNotNull()), user_field).drop("body_kind")
    joined = parse_body(rows.join(current, on="user_key", how="left"))
    return joined.select(
        "partition_id", "record_offset", "user_key",
        F.col("profile").isNotNull().alias("matched"),
        enriched_body(F.col("body_kind"), F.col("fields"), F.col("msg_value"),
                      F.col("profile"), field).alias("msg_value"),
    )


def enrich_asof(logs: DataFrame, profiles: DataFrame, field: str,
                user_field: str = "user",
                slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Set ``field`` on every log from its user's profile as it stood when the log arrived.

    Both topics are merged in arrival order (``broker_ts``, profiles before
    logs, ``partition_id``, ``record_offset``) and each log takes the latest
    earlier profile of its key, so a later version never revises an earlier
    log.  The latest-profile lookup is a running "last" per key computed in
    time slices (see ``tidelog.operators.scan``), which keeps a hot user from
    landing in a single task.  Landed copies of a log give one row.

    Returns ``partition_id, record_offset, user_key, profile_ts, msg_key,
    msg_value`` for every log with a non-null body.
    """
    history = versions(profiles, field, user_field).select(
        "user_key", "broker_ts", F.lit(0).alias("side"), "partition_id", "record_offset",
        "profile",
        F.lit(None).cast("string").alias("msg_key"), F.lit(None).cast("string").alias("msg_value"),
    )
    entries = with_key(logs.where(F.col("msg_value").isNotNull()), user_field).select(
        "user_key", "broker_ts", F.lit(1).alias("side"), "partition_id", "record_offset",
        F.lit(None).cast(history.schema["profile"].dataType).alias("profile"),
        "msg_key", "msg_value",
    )
    merged = history.unionByName(entries).withColumn(
        "slice", time_slice(F.col("broker_ts"), slice_seconds)
    )
    order = ["broker_ts", "side", "partition_id", "record_offset"]
    running = running_by_key(merged, "user_key", "slice", order, "profile", "as_of",
                             how="last", identity=["side", "partition_id", "record_offset"])
    logs_only = parse_body(running.where(F.col("side") == 1))
    return logs_only.select(
        "partition_id", "record_offset", "user_key",
        F.col("as_of.profile_ts").alias("profile_ts"),
        "msg_key",
        enriched_body(F.col("body_kind"), F.col("fields"), F.col("msg_value"),
                        F.col("as_of"), field).alias("msg_value"),
    )
