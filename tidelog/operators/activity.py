"""Last activity per user and inactivity alerts.

Each record raises its user's last activity to the record's ``timestamp``
read as a long (epoch seconds as the payload states it).  The per-user value
starts at 0 and never goes down, so late records are accepted and can never
lower it; a record without ``timestamp`` still creates its user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.json_fields import field_as_long, json_string, read_named_fields
from tidelog.functions.rows import keep_rows
from tidelog.operators.keys import with_key
from tidelog.operators.scan import running_by_key, time_slice

# Times from here on are in milliseconds; as seconds they would lie beyond the year 5000.
FIRST_MILLISECONDS = 100_000_000_000
ARRIVAL_ORDER = ["broker_ts", "partition_id", "record_offset"]
DEFAULT_SLICE_SECONDS = 60


def activity_values(records: DataFrame, user_field: str = "user",
                    time_field: str = "timestamp") -> DataFrame:
    """Non-null records with ``user_key`` and ``activity`` (NULL without a timestamp)."""
    keyed = with_key(records.where(F.col("msg_value").isNotNull()), user_field,
                     extra={time_field: "_tl_time"})
    activity = F.when(F.col("body_kind") == "object", field_as_long(F.col("_tl_time")))
    return keyed.withColumn("activity", activity).drop("body_kind", "_tl_time")


def last_activity(records: DataFrame) -> DataFrame:
    """``user_key, last_activity``: the largest timestamp of each user, and 0.

    Copies of a record and the order of records do not change a maximum, so
    this needs no de-duplication and one hash aggregate with map-side
    combine, which also absorbs hot users before the shuffle.
    """
    values = activity_values(records)
    return values.groupBy("user_key").agg(
        F.greatest(F.max("activity"), F.lit(0).cast("bigint")).alias("last_activity")
    )


def activity_changelog(records: DataFrame,
                       slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per record in arrival order: the user's last activity after it.

    Arrival order is ``broker_ts, partition_id, record_offset``.  Each record
    is counted once even when landed twice.
    """
    values = activity_values(records).withColumn(
        "slice", time_slice(F.col("broker_ts"), slice_seconds)
    ).select("partition_id", "record_offset", "broker_ts", "user_key", "activity", "slice")
    running = running_by_key(values, "user_key", "slice", ARRIVAL_ORDER, "activity",
                             "running", how="max",
                             identity=["partition_id", "record_offset"])
    return running.select(
        "partition_id", "record_offset", "user_key",
        F.greatest(F.col("running"), F.lit(0).cast("bigint")).alias("last_activity"),
    )


def is_idle(last: Column, seconds: int, as_of: int) -> Column:
    """Strictly more than ``seconds`` between ``last`` and the clock ``as_of``."""
    return F.lit(as_of).cast("bigint") - last > F.lit(seconds).cast("bigint")


def alert_message(user_key: Column, last: Column) -> Column:
    """``{"user":KEY,"timestamp":LAST}`` as compact JSON."""
    return F.concat(F.lit('{"user":'), json_string(user_key), F.lit(',"timestamp":'),
                    last.cast("string"), F.lit("}"))


def inactivity_alerts(changelog: DataFrame, seconds: int, as_of: int) -> DataFrame:
    """Changelog rows whose last activity is idle at ``as_of``, with the alert message.

    Repeats per user are kept: every qualifying update alerts.
    """
    return changelog.where(is_idle(F.col("last_activity"), seconds, as_of)).withColumn(
        "alert_value", alert_message(F.col("user_key"), F.col("last_activity"))
    )


def inactive_users(last: DataFrame, seconds: int, as_of: int) -> DataFrame:
    """Users whose final last activity is idle at ``as_of``."""
    return last.where(is_idle(F.col("last_activity"), seconds, as_of))


def seconds_of(time: Column) -> Column:
    """An activity time in whole seconds, also where the client sent milliseconds."""
    return F.when(time >= FIRST_MILLISECONDS, F.floor(time / 1000)).otherwise(time)


def user_times(records: DataFrame, as_of: int, user_field: str = "user", time_field: str = "timestamp") -> DataFrame:
    """``user_key, time`` of every record with a named user and a time after 1970 and up to ``as_of``, in epoch seconds."""
    read = read_named_fields(records, {user_field: "_tl_user", time_field: "_tl_time"})
    named = (F.col("body_kind") == "object") & F.col("_tl_user.kind").isin("string", "integer", "decimal")
    # The number is a column of its own, so that its expression enters the plan once.
    numbers = read.select(F.when(named, F.col("_tl_user.text")).alias("user_key"), field_as_long(F.col("_tl_time")).alias("_tl_number"))
    times = numbers.select("user_key", seconds_of(F.col("_tl_number")).alias("time"))
    return keep_rows(times, F.col("user_key").isNotNull() & F.col("time").between(1, as_of))


def idle_spells(records: DataFrame, seconds: int, as_of: int) -> DataFrame:
    """Every spell of more than ``seconds`` without activity: ``user_key, idle_from, returned_at, idle_seconds``.

    ``returned_at`` is NULL while the user has not returned by the clock ``as_of``.

    Two activities in one slice of ``seconds`` never enclose a spell, so the
    first and last time of each user and slice decide everything. They are
    combined map-side, and a busy user has no more of them than a quiet one.
    """
    slice_number = F.floor(F.col("time") / max(seconds, 1))
    slices = user_times(records, as_of).groupBy("user_key", slice_number.alias("slice")).agg(
        F.min("time").alias("first"), F.max("time").alias("idle_from"))
    returned = F.lead("first").over(Window.partitionBy("user_key").orderBy("slice"))
    spells = slices.select("user_key", "idle_from", returned.alias("returned_at"))
    idle = F.coalesce("returned_at", F.lit(as_of).cast("bigint")) - F.col("idle_from")
    return spells.withColumn("idle_seconds", idle).where(F.col("idle_seconds") > seconds)
