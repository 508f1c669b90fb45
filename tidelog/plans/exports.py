"""Exporting topics into append-only text tables, with rejected records set aside.

``export_records`` is the one export step: every JSON-object body becomes a
row mapping each top-level name to its text; null, malformed and non-object
bodies, and bodies with two names that differ only by case, go to the
rejects table with a reason.  The same function serves batch jobs and each
micro-batch of the streaming export (``tidelog.streaming.jobs``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.json_fields import parse_body
from tidelog.operators import envelopes, fields, filters
from tidelog.plans import logs as log_plans
from tidelog.session import job_folder
from tidelog.sinks import tables
from tidelog.sources.topics import distinct_records
from tidelog.functions.rows import keep_rows

EXPORT_REJECT_REASONS = ("null_body", "malformed", "not_object", "case_conflict")


def split_for_export(records: DataFrame, keep: tuple[str, ...] = (),
                     parsed: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): table rows ``partition_id, record_offset, fields`` and rejects.

    ``keep`` names further input columns to carry on the table rows; with
    ``parsed``, ``records`` already went through ``parse_body``.
    """
    parsed = records if parsed else parse_body(records)
    kind = F.col("body_kind")
    names = F.transform(F.col("fields"), lambda f: f["name"])
    reason = (
        F.when(kind == "null", "null_body")
        .when(kind == "malformed", "malformed")
        .when(kind == "other", "not_object")
        .when(tables.case_clash(names), "case_conflict")
    )
    staged = parsed.withColumn("reason", reason)
    rows = keep_rows(staged, F.col("reason").isNull()).select(
        "partition_id", "record_offset",
        F.map_from_arrays(names, F.transform(F.col("fields"), lambda f: f["text"])).alias("fields"),
        *keep,
    )
    rejects = keep_rows(staged, F.col("reason").isNotNull()).select(
        "partition_id", "record_offset", "reason", "msg_value")
    return rows, rejects


def export_records(spark: SparkSession, records: DataFrame, table: str, rejects_table: str,
                   batch_id: int) -> None:
    """Append one batch of records to ``table`` and its rejects to ``rejects_table``.

    The batch is parsed once: the parsed records are kept (memory, then
    disk) for the two writes and released afterwards.
    """
    parsed = parse_body(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rejects = split_for_export(parsed, parsed=True)
        tables.append_text_rows(spark, rows, table, batch_id)
        tables.append_rejects(spark, rejects, rejects_table, batch_id)
    finally:
        parsed.unpersist()


def _export(spark: SparkSession, records: DataFrame, job: str) -> DataFrame:
    folder = job_folder(spark, job)
    export_records(spark, records, f"{folder}/table", f"{folder}/rejects", 0)
    return tables.read_text_table(spark, f"{folder}/table")


def export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log topic exported to a text table; returns what the export set aside, with why."""
    folder = job_folder(spark, "main_logs_export")
    records = distinct_records(log_plans.logs(spark, tables_dir))
    export_records(spark, records, f"{folder}/table", f"{folder}/rejects", 0)
    return tables.read_rejects(spark, f"{folder}/rejects")


def exported_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log topic exported to a new text table; returns the table's rows."""
    return _export(spark, distinct_records(log_plans.logs(spark, tables_dir)), "main_logs_export")


def exported_purchases(spark: SparkSession, tables_dir: str, field: str = "event",
                       literal: str = "purchase") -> DataFrame:
    """Only the logs whose ``field`` text equals ``literal``, exported to a text table."""
    kept = filters.filter_text_eq(log_plans.logs(spark, tables_dir), field, literal)
    return _export(spark, distinct_records(kept), "purchases_export")


def exported_profiles_without(spark: SparkSession, tables_dir: str, field: str = "email") -> DataFrame:
    """The profile topic with ``field`` removed, exported; personal data never reaches the table."""
    records = distinct_records(log_plans.profile_records(spark, tables_dir))
    return _export(spark, fields.drop_field(records, field), "profiles_export")


def exported_alerts(spark: SparkSession, tables_dir: str,
                    seconds: int = log_plans.DEFAULT_IDLE_SECONDS,
                    as_of: int = log_plans.DEFAULT_CLOCK) -> DataFrame:
    """Inactivity alerts appended to a table with text columns ``user`` and ``timestamp``."""
    alerts = log_plans.idle_alerts(spark, tables_dir, seconds, as_of)
    rows = alerts.select(
        "partition_id", "record_offset",
        F.create_map(F.lit("user"), F.col("user_key"),
                     F.lit("timestamp"), F.col("last_activity").cast("string")).alias("fields"),
    )
    path = f"{job_folder(spark, 'breakaway_alerts_table')}/table"
    tables.append_text_rows(spark, rows, path, 0, names=["user", "timestamp"])
    table = tables.read_text_table(spark, path)
    return table.select("partition_id", "record_offset",
                        F.col("fields")["user"].alias("user"),
                        F.col("fields")["timestamp"].alias("ts"))


def table_with_columns(spark: SparkSession, tables_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Every JSON object of the log topic as a row with a real column per field; returns what each column holds.

    ``field_name, column_name, first_seen, records, kinds``: the column of each
    field, when and how often it occurred, and the JSON kinds of its values. The
    topic is parsed once, for the table and the list.
    """
    path = path or f"{job_folder(spark, 'main_logs_columns')}/table"
    parsed = parse_body(distinct_records(log_plans.logs(spark, tables_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = F.transform("fields", lambda f: f["name"])
        rows = keep_rows(parsed, F.col("body_kind") == "object").select(
            "partition_id", "record_offset", F.map_from_arrays(names, F.transform("fields", lambda f: f["text"])).alias("fields"))
        tables.append_text_rows(spark, rows, path, batch_id)
        seen = parsed.select("broker_ts", F.inline(F.transform("fields", lambda f: F.struct(f["name"].alias("field_name"), f["kind"].alias("kind")))))
        found = seen.groupBy("field_name").agg(F.min("broker_ts").alias("first_seen"), F.count("*").alias("records"), F.sort_array(F.collect_set("kind")).alias("kinds"))
        tables.write_batch(spark, found, f"{path}-fields", batch_id)
    finally:
        parsed.unpersist()
    columns = spark.createDataFrame(list(tables.table_columns(spark, path).items()), "field_name string, column_name string")
    fields_seen = tables.read_batches(spark, f"{path}-fields").groupBy("field_name").agg(
        F.min("first_seen").alias("first_seen"), F.sum("records").alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("kinds"))
    return fields_seen.join(columns, "field_name").select("field_name", "column_name", "first_seen", "records", "kinds")


def envelope_rejects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that do not unwrap, written to their own rejects table and read back."""
    path = f"{job_folder(spark, 'wrapped_records_rejects')}/rejects"
    tables.append_rejects(spark, log_plans.unwrap_rejects(spark, tables_dir), path, 0)
    return tables.read_rejects(spark, path)


def sink_envelopes(spark: SparkSession, records: DataFrame, existing: DataFrame, table: str,
                   rejects_table: str, batch_id: int) -> None:
    """Append unwrapped envelopes to an existing table; reject what cannot be stored.

    A record is rejected when it does not unwrap, or when one of its names
    equals an existing column ignoring case but not exactly.
    """
    unwrapped = envelopes.unwrap_envelopes(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _sink_unwrapped(spark, unwrapped, existing, table, rejects_table, batch_id)
    finally:
        unwrapped.unpersist()


def _sink_unwrapped(spark: SparkSession, unwrapped: DataFrame, existing: DataFrame, table: str,
                    rejects_table: str, batch_id: int) -> None:
    # Existing columns are table metadata, bounded like any column list; the
    # clash test is then a per-record expression and needs no join.
    exact = tables.column_names(existing)
    tables.add_columns(spark, table, exact)
    lowered = sorted({n.lower() for n in exact})
    clash = F.exists(F.map_keys("fields"),
                     lambda k: F.lower(k).isin(lowered) & ~k.isin(exact)) if exact else F.lit(False)
    reason = F.coalesce(F.col("reason"), F.when(clash, F.lit("case_conflict")))
    flagged = unwrapped.withColumn("reason", reason)
    tables.append_text_rows(spark, keep_rows(flagged, F.col("reason").isNull()), table, batch_id)
    tables.append_rejects(spark, keep_rows(flagged, F.col("reason").isNotNull()), rejects_table,
                          batch_id)


def sunk_envelopes(spark: SparkSession, tables_dir: str,
                   target: str = "wrapped_records_sink") -> DataFrame:
    """Envelopes of the processed topic appended to ``target`` (columns from the catalog table)."""
    folder = job_folder(spark, target)
    existing = log_plans.existing_columns(spark, tables_dir, target)
    records = distinct_records(log_plans.wrapped(spark, tables_dir))
    sink_envelopes(spark, records, existing, f"{folder}/table", f"{folder}/rejects", 0)
    return tables.read_text_table(spark, f"{folder}/table")


def database_changes(spark: SparkSession, tables_dir: str, target: str = "main_logs_sink") -> DataFrame:
    """``ALTER TABLE`` statements an export of the log topic needs on a SQL table.

    The target's current columns come from the catalog table ``sink_columns``;
    names clashing by case are reported, not added.
    """
    rows, _ = split_for_export(log_plans.logs(spark, tables_dir), keep=("broker_ts",))
    incoming = tables.incoming_names(rows, "fields", seen="broker_ts")
    plan = tables.plan_new_columns(incoming, log_plans.existing_columns(spark, tables_dir, target))
    statements = tables.add_column_statements(target, plan)
    rejected = plan.where(F.col("action") == "reject").select(
        F.lit(target).alias("table_name"), "column_name", "first_seen",
        F.lit(None).cast("string").alias("ddl"))
    return statements.unionByName(rejected)
