"""Append-only tables of text columns that grow new columns as fields appear.

A text table is what the export jobs write: one nullable STRING column per
field name, no key, no update or delete, duplicates kept.  Two backends:

* **Parquet folder** (``append_text_rows`` / ``read_text_table``): every field
  name has a physical column of its own, listed in a column catalogue beside
  the table. Parquet columns are matched without regard to case, while
  ``price`` and ``Price`` are different fields, so the second of two such names
  gets a numbered column. New columns are added to the catalogue before the rows
  that need them; columns are never renamed, and older files need no rewrite.
  Each attempt to write a micro-batch has its own sub-folder and is recorded
  once it is complete.  Readers use recorded attempts only, so neither a
  retried batch nor what a broken attempt left behind adds rows, and nothing is
  ever deleted.
* **JDBC** (``append_jdbc_rows``): before appending, missing columns are added
  as nullable text with ``ALTER TABLE ... ADD COLUMNS`` through Spark's JDBC
  table catalog; existing columns are never changed.

A SQL database matches names without regard to case too, and its existing
columns are not ours to name: ``plan_new_columns`` lists which incoming names
such a table can gain and which it must reject.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_PARTITION = "source_partition"
SOURCE_OFFSET = "source_offset"
BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
RESERVED_COLUMNS = (SOURCE_PARTITION, SOURCE_OFFSET, BATCH_COLUMN, ATTEMPT_COLUMN)

# More columns than this no table of the common SQL databases can have.
MAX_COLUMNS = 4096


def incoming_names(rows: DataFrame, fields: str = "fields", seen: str | None = None) -> DataFrame:
    """Distinct field names in ``rows``, with the earliest ``seen`` time of each."""
    exploded = rows.select(F.explode(F.map_keys(F.col(fields))).alias("column_name"),
                           *([F.col(seen).alias("_tl_seen")] if seen else []))
    if seen:
        return exploded.groupBy("column_name").agg(F.min("_tl_seen").alias("first_seen"))
    return exploded.distinct()


def plan_new_columns(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Columns a table must gain: ``column_name, first_seen, action``.

    ``incoming`` has ``column_name, first_seen``; ``existing`` has
    ``column_name``.  Names already present exactly are not listed.  The
    action is ``'reject'`` when the name equals an existing column or
    another incoming name ignoring case but not exactly, else ``'add'``.
    """
    exact = existing.select("column_name").distinct()
    new = incoming.join(exact, on="column_name", how="left_anti")
    existing_lower = exact.select(F.lower("column_name").alias("_tl_lower")).distinct() \
        .withColumn("_tl_clash_existing", F.lit(True))
    spellings = Window.partitionBy("_tl_lower")
    with_lower = incoming.select("column_name", F.lower("column_name").alias("_tl_lower")) \
        .withColumn("_tl_spellings", F.count(F.lit(1)).over(spellings))
    clashes = with_lower.select("column_name", "_tl_lower", "_tl_spellings")
    planned = new.join(clashes, on="column_name").join(existing_lower, on="_tl_lower", how="left")
    reject = F.coalesce(F.col("_tl_clash_existing"), F.lit(False)) | (F.col("_tl_spellings") > 1)
    return planned.select(
        "column_name", "first_seen",
        F.when(reject, "reject").otherwise("add").alias("action"),
    )


def case_clash(names: Column) -> Column:
    """True when a name list holds two names that differ only by case."""
    return F.size(F.array_distinct(F.transform(names, F.lower))) < F.size(names)


def committed_batches(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, attempt`` of the batches that were written completely."""
    schema = f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string"
    try:
        return spark.read.schema(schema).parquet(f"{path.rstrip('/')}-commits")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def batch_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether ``batch_id`` was written completely and recorded."""
    return not committed_batches(spark, path).where(F.col(BATCH_COLUMN) == batch_id).isEmpty()


def write_batch(spark: SparkSession, rows: DataFrame, path: str, batch_id: int, divide_by: tuple[str, ...] = ()) -> bool:
    """Write ``rows`` as batch ``batch_id``; False, writing nothing, when it is committed already.

    The rows go to a folder of this attempt, which is recorded last; within it,
    to a sub-folder per value of the ``divide_by`` columns.
    """
    if batch_committed(spark, path, batch_id):
        return False
    path, attempt = path.rstrip("/"), f"a{uuid.uuid4().hex}"
    rows.write.partitionBy(*divide_by).parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    record = spark.createDataFrame([(batch_id, attempt)], f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string")
    record.coalesce(1).write.mode("append").parquet(f"{path}-commits")
    return True


def quoted(column: str) -> Column:
    """A column by its exact name, whatever characters that has."""
    return F.col("`" + column.replace("`", "``") + "`")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All committed rows of a table written by ``write_batch``, with their ``batch_id``.

    A ``schema`` is needed where later batches have columns that earlier ones lack.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(path).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    committed = committed_batches(spark, path)
    return rows.join(committed, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)


def column_names(columns: DataFrame) -> list[str]:
    """The distinct ``column_name`` values of a table's column list, sorted."""
    return sorted(r[0] for r in columns.select("column_name").distinct().collect())


def table_columns(spark: SparkSession, path: str) -> dict[str, str]:
    """The table's column for each field name, in the order in which they were added."""
    try:
        listed = spark.read.schema("place int, field_name string, column_name string").parquet(f"{path.rstrip('/')}-columns")
        return {r.field_name: r.column_name for r in sorted(listed.collect(), key=lambda r: r.place)}
    except AnalysisException:
        return {}


def name_columns(names: list[str], known: dict[str, str]) -> dict[str, str]:
    """Columns for new field names, none equal to another ignoring case.

    A name keeps itself where it is free; of names that differ only by case the
    first one does, and the others get a number. No new name takes what another
    new name can keep.
    """
    taken = {c.lower() for c in known.values()} | {c.lower() for c in RESERVED_COLUMNS}
    named, later = {}, []
    for name in (n for n in names if n not in known):
        if name and name.lower() not in taken:
            named[name] = name
            taken.add(name.lower())
        else:
            later.append(name)
    for name in later:
        number = 2
        while f"{name}_{number}".lower() in taken:
            number += 1
        named[name] = f"{name}_{number}"
        taken.add(named[name].lower())
    return named


def add_columns(spark: SparkSession, path: str, names: list[str]) -> dict[str, str]:
    """Give each new field name a nullable text column; returns all columns of the table."""
    known = table_columns(spark, path)
    new = name_columns(names, known)
    if len(known) + len(new) > MAX_COLUMNS:
        raise ValueError(f"{len(known) + len(new)} field names are more than the {MAX_COLUMNS} columns a table can have")
    if new:
        rows = [(len(known) + k, *pair) for k, pair in enumerate(new.items())]
        listed = spark.createDataFrame(rows, "place int, field_name string, column_name string")
        listed.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}-columns")
    return known | new


def append_text_rows(spark: SparkSession, rows: DataFrame, path: str, batch_id: int,
                     fields: str = "fields", names: list[str] | None = None) -> bool:
    """Append ``rows`` (``partition_id, record_offset, fields``) as batch ``batch_id``.

    Creates the table on first use and adds a column for every new name in
    ``fields`` first.  Returns False, writing nothing, when the batch was
    already committed. Without the ``names`` that ``fields`` can hold, ``rows``
    is read once more to find them.
    """
    if batch_committed(spark, path, batch_id):
        return False
    if names is None:
        # One name more than a table can have is enough to tell that there are too many.
        names = column_names(incoming_names(rows, fields).limit(MAX_COLUMNS + 1))
    columns = add_columns(spark, path, names)
    stored = rows.select(
        F.col("partition_id").alias(SOURCE_PARTITION),
        F.col("record_offset").alias(SOURCE_OFFSET),
        *[F.col(fields)[name].alias(column) for name, column in columns.items()],
    )
    return write_batch(spark, stored, path, batch_id)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """The table with its real columns, after ``source_partition`` and ``source_offset``."""
    texts = [T.StructField(column, T.StringType()) for column in table_columns(spark, path).values()]
    schema = T.StructType([T.StructField(SOURCE_PARTITION, T.IntegerType()), T.StructField(SOURCE_OFFSET, T.LongType()), *texts,
                           T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.StringType())])
    return read_batches(spark, path, schema).drop(BATCH_COLUMN)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as ``partition_id, record_offset, fields``: field names with their text, where not NULL."""
    columns = table_columns(spark, path)
    row = F.map_from_arrays(F.array(*map(F.lit, columns)).cast("array<string>"),
                            F.array(*map(quoted, columns.values())).cast("array<string>"))
    return read_text_columns(spark, path).select(
        F.col(SOURCE_PARTITION).alias("partition_id"),
        F.col(SOURCE_OFFSET).alias("record_offset"),
        F.map_filter(row, lambda k, v: v.isNotNull()).alias("fields"),
    )


def append_rejects(spark: SparkSession, rejects: DataFrame, path: str, batch_id: int) -> bool:
    """Append rejected records (``partition_id, record_offset, reason, msg_value``)."""
    return write_batch(spark, rejects.select("partition_id", "record_offset", "reason", "msg_value"), path, batch_id)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path).drop(BATCH_COLUMN)


def add_column_statements(table: str, plan: DataFrame) -> DataFrame:
    """``ALTER TABLE`` text for every column a plan adds (nullable text)."""
    quoted = F.concat(F.lit('"'), F.regexp_replace("column_name", '"', '""'), F.lit('"'))
    return plan.where(F.col("action") == "add").select(
        F.lit(table).alias("table_name"), "column_name", "first_seen",
        F.concat(F.lit(f"ALTER TABLE {table} ADD COLUMN "), quoted, F.lit(" TEXT NULL")).alias("ddl"),
    )


def append_jdbc_rows(spark: SparkSession, rows: DataFrame, catalog: str, table: str,
                     url: str, properties: dict[str, str], fields: str = "fields") -> None:
    """Append ``rows`` to a SQL table through JDBC, adding nullable text columns first.

    ``catalog`` must be registered as a ``JDBCTableCatalog`` for the same
    database (``spark.sql.catalog.<catalog>``).  Rows whose names clash with
    existing columns by case should be filtered out by the caller.
    """
    existing = set(spark.table(f"{catalog}.{table}").columns)
    names = column_names(incoming_names(rows, fields))
    for name in names:
        if name not in existing:
            spark.sql(f"ALTER TABLE {catalog}.{table} ADD COLUMNS (`{name}` STRING)")
    wide = rows.select(*[F.col(fields).getItem(n).cast("string").alias(n) for n in names])
    wide.write.mode("append").jdbc(url, table, properties=properties)
