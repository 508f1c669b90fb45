"""Where jobs put the tables and checkpoints they write.

Every job output goes under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``; when a session has none, under its SQL warehouse
folder, which is shared storage on a cluster too.  Never a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/tidelog/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def job_database(spark: SparkSession, job: str) -> Iterator[tuple[str, str]]:
    """The name and the new folder of a database for what ``job`` stores only while it runs; all of it goes at the end."""
    folder = job_folder(spark, job)
    name = f"spark_catalog.{folder.rsplit('/', 1)[1].replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    try:
        yield name, folder
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
