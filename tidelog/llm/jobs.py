"""Corpus jobs over a folder of tables: ``documents``, ``pages`` and ``labels``.

Each job applies one operator to a whole table and returns one row per
document, page or piece, small enough to compare between runs: texts and token
ids appear as lengths and digests where the operator itself returns them.
"""

from __future__ import annotations

import os
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.exact_duplicates import exact_duplicates
from tidelog.llm.html_text import extract_text
from tidelog.llm.language_model import score_texts
from tidelog.llm.licenses import license_statements
from tidelog.llm.mixing import mix_sources
from tidelog.llm.near_duplicates import near_duplicates
from tidelog.llm.packing import pack_documents
from tidelog.llm.quality import text_quality
from tidelog.llm.resampling import resample
from tidelog.llm.url_filter import filter_urls
from tidelog.llm.warc import read_warc, write_warc
from tidelog.session import job_folder

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return str(PurePosixPath(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=4)
    return found.withColumnsRenamed({"id": "doc_id", "component": "component_id"})


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page by its URL: ``page_id, host, path, rule, verdict, score``."""
    found = filter_urls(spark.read.parquet(f"{tables}/pages.parquet"), BLOCKED, ALLOWED)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it comes back from a WARC archive: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    folder = job_folder(spark, "archives")
    write_warc(spark.read.parquet(f"{tables}/pages.parquet"), folder, date="2024-01-01T00:00:00Z")
    records = read_warc(spark, folder).select(
        F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("long").alias("refers_to"),
    )
    records.write.parquet(f"{folder}-index")
    records = spark.read.parquet(f"{folder}-index")
    # A revisit has the payload of the record that it refers to.
    full = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, "refers_to")
    return records.where("record_type = 'response'").unionByName(revisits)


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet")).withColumnRenamed("id", "doc_id")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """License statements in documents: ``doc_id, license, coverage, start_char, end_char, matched``."""
    return license_statements(spark.read.parquet(f"{tables}/documents.parquet")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 2048 tokens: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_path())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document a weighted mix takes: ``doc_id, size, source, source_size, target, taken``."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).withColumnRenamed("id", "doc_id")


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good: ``doc_id, language, perplexity, threshold, accepted``."""
    trusted = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id")
    judged = text_quality(spark.read.parquet(f"{tables}/documents.parquet"), trusted)
    return judged.select(F.col("id").alias("doc_id"), "language", "perplexity", "threshold", "accepted")


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quarter of the documents that is most like the benchmark texts: ``doc_id, n_features, weight, score, rank``."""
    docs, target = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    return resample(docs, target).withColumnRenamed("id", "doc_id")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``."""
    train_on = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"), train_on).withColumnRenamed("id", "doc_id")
