"""Exact duplicates of whole texts, combined in stages that no large group can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import job_folder

SALTS = 64


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical, character for character; null
    counts as the empty text. Of equal texts the row with the largest id stays.
    Ids must be distinct and not null; other columns are ignored.

    Texts whose digest occurs once need no comparison. The others are combined
    within each task, then per digest and salt, then over all salts, and every
    stage compares the full text besides the digest.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts.groupBy("digest").agg(F.max("id").alias("id"), F.count("*").alias("n")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")

    texts.join(digests.where("n > 1").select("digest"), "digest").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    salted = repeated.groupBy("digest", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"), "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    # As a table, so that Spark can split the join where one text has very many copies.
    groups.write.parquet(f"{folder}/groups")

    copies = repeated.join(spark.read.parquet(f"{folder}/groups"), ["digest", "text"]).select("id", "keep_id", "group_size", "digest")
    single = digests.where("n = 1").select("id", F.col("id").alias("keep_id"), F.col("n").alias("group_size"), "digest")
    return single.union(copies).select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
