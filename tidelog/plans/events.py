"""The shared ``events`` table used as an activity-log stream.

``events(event_id, ts, user_id, event_type, value, props)`` is shaped into
JSON logs ``{"user":…,"timestamp":…,"event_type":…,"amount":…,"props":…}``
in ``event_id`` order.  These jobs run in typed mode: predicates and keys are
computed on the typed columns, so filters reach the Parquet scan and the
JSON text is rendered only for rows that are kept.  The results equal those
of the document-mode operators applied to the rendered logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.json_fields import (
    complete_json,
    field_of,
    json_string,
    parse_body,
    read_named_fields,
)
from tidelog.operators import filters
from tidelog.operators.activity import alert_message, is_idle
from tidelog.operators.scan import running_by_key
from tidelog.sources.topics import spread, table_path

EVENTS_CLOCK = 1706659200
EVENTS_IDLE_SECONDS = 21600
# Width, in event ids, of the slices that split one user's events across
# tasks in the running jobs.
EVENT_SLICE = 100_000


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, "events")))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (floor) of a timestamp without time zone, read as UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def user_key(user_id: Column) -> Column:
    """Decimal text of the user id; a missing id reads as JSON null, ``'null'``."""
    return F.coalesce(user_id.cast("string"), F.lit("null"))


def _number(value: Column) -> Column:
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    return F.when(value.isNull(), F.lit("null")).when(finite, value.cast("string")).otherwise(
        json_string(value.cast("string")))


def _embedded(df: DataFrame, text: str, out: str) -> DataFrame:
    """``out``: the JSON in column ``text`` re-rendered compactly, or the text as a JSON string."""
    wrapped = F.when(complete_json(F.col(text)), F.concat(F.lit('{"v":'), F.col(text), F.lit("}")))
    staged = parse_body(df.withColumn("_tl_wrapped", wrapped), value="_tl_wrapped",
                        kind_col="_tl_kind", fields_col="_tl_fields")
    rendered = (
        F.when(F.col(text).isNull(), F.lit("null"))
        .when(F.col("_tl_kind") == "object", field_of(F.col("_tl_fields"), "v")["json"])
        .otherwise(json_string(F.col(text)))
    )
    return staged.withColumn(out, rendered).drop("_tl_wrapped", "_tl_kind", "_tl_fields")


def as_logs(rows: DataFrame) -> DataFrame:
    """``seq, msg_value``: each events row as a compact JSON log."""
    with_props = _embedded(rows, "props", "_tl_props")
    body = F.concat(
        F.lit('{"user":'), F.coalesce(F.col("user_id").cast("string"), F.lit("null")),
        F.lit(',"timestamp":'), F.coalesce(epoch_seconds(F.col("ts")).cast("string"), F.lit("null")),
        F.lit(',"event_type":'), F.coalesce(json_string(F.col("event_type")), F.lit("null")),
        F.lit(',"amount":'), _number(F.col("value")),
        F.lit(',"props":'), F.col("_tl_props"), F.lit("}"),
    )
    return with_props.select(F.col("event_id").alias("seq"), body.alias("msg_value"))


def events_as_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_logs(events(spark, tables_dir))


def purchases(spark: SparkSession, tables_dir: str, event_type: str = "purchase") -> DataFrame:
    """Logs whose event type is exactly ``event_type``; the predicate reaches the scan."""
    return as_logs(events(spark, tables_dir).where(F.col("event_type") == event_type))


def amounts_above(spark: SparkSession, tables_dir: str, bound: float = 100.0) -> DataFrame:
    """Logs whose amount is a finite number above ``bound`` (NaN and NULL never qualify)."""
    value = F.col("value")
    kept = events(spark, tables_dir).where(
        (value > F.lit(bound)) & ~F.isnan(value) & (value < float("inf")))
    return as_logs(kept)


def props_k_at_least(spark: SparkSession, tables_dir: str, bound: str = "50") -> DataFrame:
    """Events whose ``props`` document has ``k`` numerically at least ``bound``."""
    docs = events(spark, tables_dir).select("event_id", F.col("props").alias("msg_value"))
    kept = filters.filter_numeric(docs, "k", ">=", bound)
    return kept.select("event_id", F.col("msg_value").alias("props"))


def _signups(rows: DataFrame) -> DataFrame:
    """Signup events as profile versions: ``user_key, event_id, k`` (k as text)."""
    signups = rows.where(F.col("event_type") == "signup")
    parsed = read_named_fields(signups, {"k": "_tl_k"}, value="props", kind_col="_tl_kind")
    k = F.when(F.col("_tl_kind") == "object", F.col("_tl_k.text"))
    return parsed.select(user_key(F.col("user_id")).alias("user_key"), "event_id",
                         F.coalesce(k, F.lit("null")).alias("k"))


def latest_signup_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the ``k`` of the last signup in ``event_id`` order, and that event id."""
    last = F.max_by(F.struct("k", "event_id"), F.col("event_id"))
    return _signups(events(spark, tables_dir)).groupBy("user_key").agg(last.alias("_tl_last")) \
        .select("user_key", "_tl_last.k", "_tl_last.event_id")


def signup_k_as_of(spark: SparkSession, tables_dir: str, slice_width: int = EVENT_SLICE) -> DataFrame:
    """Each non-signup event with the ``k`` of its user's latest earlier signup (NULL if none)."""
    rows = events(spark, tables_dir)
    versions = _signups(rows).select("user_key", "event_id", F.lit(1).alias("side"),
                                     F.col("k").alias("k_text"))
    is_signup = F.coalesce(F.col("event_type") == "signup", F.lit(False))
    entries = rows.where(~is_signup).select(
        user_key(F.col("user_id")).alias("user_key"), "event_id", F.lit(0).alias("side"),
        F.lit(None).cast("string").alias("k_text"))
    merged = versions.unionByName(entries).withColumn(
        "slice", F.floor(F.col("event_id") / F.lit(slice_width)).cast("bigint"))
    # At an equal event id the log comes first: only strictly earlier signups count.
    running = running_by_key(merged, "user_key", "slice", ["event_id", "side"], "k_text",
                             "as_of", how="last")
    return running.where(F.col("side") == 0).select(
        F.col("event_id").alias("seq"), "user_key", F.col("as_of").alias("k_text"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its user's market segment from the static customer profiles."""
    customers = spark.read.parquet(table_path(tables_dir, "customer")).where(
        F.col("c_custkey") % 5 != 0).select(
        F.col("c_custkey").cast("string").alias("user_key"), F.col("c_mktsegment").alias("segment"))
    rows = events(spark, tables_dir).select(F.col("event_id").alias("seq"),
                                            user_key(F.col("user_id")).alias("user_key"))
    return rows.join(customers, on="user_key", how="left").select("seq", "user_key", "segment")


def _activity(rows: DataFrame) -> DataFrame:
    return rows.select("event_id", user_key(F.col("user_id")).alias("user_key"),
                       epoch_seconds(F.col("ts")).alias("activity"))


def idle_users(spark: SparkSession, tables_dir: str, seconds: int = EVENTS_IDLE_SECONDS,
               as_of: int = EVENTS_CLOCK) -> DataFrame:
    """Users whose last event is more than ``seconds`` before ``as_of``."""
    last = _activity(events(spark, tables_dir)).groupBy("user_key").agg(
        F.greatest(F.max("activity"), F.lit(0).cast("bigint")).alias("last_activity"))
    return last.where(is_idle(F.col("last_activity"), seconds, as_of))


def idle_alerts(spark: SparkSession, tables_dir: str, seconds: int = EVENTS_IDLE_SECONDS,
                as_of: int = EVENTS_CLOCK, slice_width: int = EVENT_SLICE) -> DataFrame:
    """Replay of the events in ``event_id`` order: updates whose running last activity is idle."""
    values = _activity(events(spark, tables_dir)).withColumn(
        "slice", F.floor(F.col("event_id") / F.lit(slice_width)).cast("bigint"))
    # Rows that share an event id are taken in order of their activity time,
    # so the replay is deterministic.
    running = running_by_key(values, "user_key", "slice", ["event_id", "activity"], "activity",
                             "running", how="max")
    last = F.greatest(F.col("running"), F.lit(0).cast("bigint"))
    return running.select(F.col("event_id").alias("seq"), "user_key", last.alias("last_activity")) \
        .where(is_idle(F.col("last_activity"), seconds, as_of)) \
        .withColumn("alert_value", alert_message(F.col("user_key"), F.col("last_activity")))


# SQL (DuckDB) stating the result of each events job, over views named after the
# tables.  Used by the tests as an independent statement of each result.

_LOG_TEXT_SQL = """'{"user":' || coalesce(CAST(user_id AS VARCHAR), 'null')
    || ',"timestamp":' || coalesce(CAST(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS VARCHAR), 'null')
    || ',"event_type":' || coalesce(to_json(event_type)::VARCHAR, 'null')
    || ',"amount":' || coalesce(CAST(value AS VARCHAR), 'null')
    || ',"props":' || coalesce(CASE WHEN json_valid(props) THEN json(props)::VARCHAR
                                    ELSE to_json(props)::VARCHAR END, 'null') || '}'"""

EVENTS_AS_LOGS_SQL = f"SELECT event_id AS seq, {_LOG_TEXT_SQL} AS msg_value FROM events"

PURCHASE_LOGS_SQL = (f"SELECT event_id AS seq, {_LOG_TEXT_SQL} AS msg_value FROM events "
                     "WHERE event_type = 'purchase'")

AMOUNT_ABOVE_100_LOGS_SQL = (f"SELECT event_id AS seq, {_LOG_TEXT_SQL} AS msg_value FROM events "
                             "WHERE value > 100 AND NOT isnan(value) AND isfinite(value)")

PROPS_K_AT_LEAST_50_SQL = """
SELECT event_id, props FROM events
WHERE json_valid(props) AND json_type(props) = 'OBJECT'
  AND try_cast(trim(json_extract_string(props, '$.k')) AS DOUBLE) >= 50
  AND isfinite(try_cast(trim(json_extract_string(props, '$.k')) AS DOUBLE))
"""

LATEST_SIGNUP_PROFILE_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), 'null') AS user_key,
       arg_max(coalesce(CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                             THEN json_extract_string(props, '$.k') END, 'null'), event_id) AS k,
       max(event_id) AS event_id
FROM events WHERE event_type = 'signup' GROUP BY 1
"""

SIGNUP_K_AS_OF_SQL = """
WITH signups AS (
  SELECT coalesce(CAST(user_id AS VARCHAR), 'null') AS user_key, event_id,
         coalesce(CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                       THEN json_extract_string(props, '$.k') END, 'null') AS k_text
  FROM events WHERE event_type = 'signup'),
logs AS (
  SELECT event_id AS seq, coalesce(CAST(user_id AS VARCHAR), 'null') AS user_key
  FROM events WHERE event_type IS DISTINCT FROM 'signup')
SELECT l.seq, l.user_key, s.k_text
FROM logs l ASOF LEFT JOIN signups s ON l.user_key = s.user_key AND l.seq > s.event_id
"""

CUSTOMER_SEGMENTS_SQL = """
SELECT e.event_id AS seq, coalesce(CAST(e.user_id AS VARCHAR), 'null') AS user_key,
       c.c_mktsegment AS segment
FROM events e LEFT JOIN (SELECT * FROM customer WHERE c_custkey % 5 <> 0) c
  ON CAST(c.c_custkey AS VARCHAR) = coalesce(CAST(e.user_id AS VARCHAR), 'null')
"""

IDLE_USERS_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), 'null') AS user_key,
       greatest(0, coalesce(max(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT)), 0)) AS last_activity
FROM events GROUP BY 1
HAVING 1706659200 - greatest(0, coalesce(max(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT)), 0)) > 21600
"""

IDLE_ALERTS_SQL = """
WITH running AS (
  SELECT event_id AS seq, coalesce(CAST(user_id AS VARCHAR), 'null') AS user_key,
         greatest(0, coalesce(max(CAST(floor(epoch_us(ts) / 1000000) AS BIGINT)) OVER (
           PARTITION BY coalesce(CAST(user_id AS VARCHAR), 'null')
           ORDER BY event_id, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) AS last_activity
  FROM events)
SELECT seq, user_key, last_activity,
       '{"user":' || to_json(user_key)::VARCHAR || ',"timestamp":' || CAST(last_activity AS VARCHAR) || '}'
         AS alert_value
FROM running WHERE 1706659200 - last_activity > 21600
"""
