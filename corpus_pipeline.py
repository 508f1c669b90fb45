"""A text corpus from raw documents to packed training sequences.

``run(spark, tables)`` applies the stages to ``documents`` in a folder of
tables. Each stage takes what the one before kept, written as Parquet under the
shared checkpoint folder, and returns documents of the same columns; the last
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.exact_duplicates import exact_duplicates
from tidelog.llm.jobs import tokenizer_path
from tidelog.llm.mixing import mix_sources
from tidelog.llm.near_duplicates import near_duplicates
from tidelog.llm.packing import pack_documents
from tidelog.llm.quality import text_quality
from tidelog.session import job_folder


# Marks the column that tells rows apart where a ``doc_id`` repeats or is null; stages hand it on.
ROW_KEY = {"tidelog": "row key"}


def _free(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column has yet."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a distinct number per row, stored so that every later read finds the same numbers, and its column."""
    for field in docs.schema:
        if field.metadata == ROW_KEY:
            return docs, field.name
    folder, key = job_folder(docs.sparkSession, "keyed"), _free(docs, "row_key")
    docs.select("*", F.monotonically_increasing_id().alias(key, metadata=ROW_KEY)).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Documents whose row is not in ``dropped``; few keys are compared, not texts."""
    return docs.join(dropped.select(F.col("id").alias(key)), key, "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are unlike the trusted text of their language."""
    docs, key = _keyed(docs)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id")
    trusted = docs.select(key, "doc_id").join(labels, "doc_id", "left_semi").select(key)
    return _without(docs, key, text_quality(docs, trusted, id_column=key).where("not accepted"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    docs, key = _keyed(docs)
    return _without(docs, key, exact_duplicates(docs, id_column=key).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its 5-word shingles."""
    docs, key = _keyed(docs)
    return _without(docs, key, near_duplicates(docs, id_column=key).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each row as often as the mix asks for, to the nearest whole time."""
    docs, key = _keyed(docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    repeats = _free(docs, "times")
    taken = mix_sources(docs, id_column=key).select(F.col("id").alias(key), times.alias(repeats))
    repeated = docs.join(taken.where(F.col(repeats) > 0), key)
    # Repeated rows share their key, so it ends here.
    columns = docs.drop(key).columns
    return repeated.select(*columns, F.explode(F.sequence(F.lit(1), F.col(repeats))).alias(repeats)).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed corpus: the result of the last stage."""
    folder, docs = job_folder(spark, "corpus"), spark.read.parquet(f"{tables}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
