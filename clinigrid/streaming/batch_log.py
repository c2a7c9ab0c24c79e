"""Exactly-once output for ``foreachBatch`` sinks.

Spark may run a micro-batch again after a failure.  Each attempt writes to
a new folder, and a one-row commit record ``(attempt, committed_at)`` is
appended to ``<root>/_commits/batch_id=<id>`` only after that write has
finished.  A
replayed batch that finds its commit reuses the committed output, and
readers see exactly one committed attempt per batch, so a retry replaces a
half-written attempt without anything being deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_DDL = "attempt string, committed_at timestamp, batch_id bigint"
BATCH_COMMITS_DDL = "attempt string, committed_at timestamp"


def commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def new_attempt(root: str, batch_id: int) -> tuple[str, str]:
    """``(attempt name, folder)`` of a new, unused output folder for this batch."""
    attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    return attempt, f"{root.rstrip('/')}/batches/{attempt}"


def attempt_folder(root: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/batches/{attempt}"


def _read_or_empty(spark: SparkSession, schema: str, path: str, base: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The whole commit log, one folder per batch; a log not yet written reads as empty."""
    return _read_or_empty(spark, COMMITS_DDL, commits_path(root), commits_path(root))


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed attempt of ``batch_id``, or None when the batch has not committed.

    Only this batch's folder of the log is read, so the check costs the same
    however many batches the stream has run.
    """
    rows = (
        _read_or_empty(spark, BATCH_COMMITS_DDL, f"{commits_path(root)}/batch_id={batch_id}")
        .orderBy("committed_at", "attempt").select("attempt").limit(1).collect()
    )
    return rows[0]["attempt"] if rows else None


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Record ``attempt`` as the output of ``batch_id``, in the batch's own folder of the log."""
    spark.createDataFrame([(attempt,)], "attempt string").select(
        "attempt", F.current_timestamp().alias("committed_at")
    ).coalesce(1).write.mode("append").parquet(f"{commits_path(root)}/batch_id={batch_id}")


def first_commits(spark: SparkSession, root: str) -> DataFrame:
    """``(attempt)``: the committed attempt of every batch (the first commit of a batch wins)."""
    return (
        _commits(spark, root).groupBy("batch_id")
        .agg(F.min(F.struct("committed_at", "attempt")).alias("c"))
        .select(F.col("c.attempt").alias("attempt"))
    )


def read_committed(spark: SparkSession, root: str, schema: str, leaf: str = "") -> DataFrame:
    """Union of the committed outputs, one attempt per batch; empty when nothing committed.

    Every attempt folder is read through one glob, each row takes its
    attempt from its file's path, and a semi-join with the commit log keeps
    the committed ones, so no list of attempts passes through the driver
    however long the stream has run.
    """
    pattern = f"{root.rstrip('/')}/batches/*" + (f"/{leaf}" if leaf else "")
    try:
        outputs = spark.read.schema(schema).parquet(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    attempt = F.regexp_extract(F.col("_metadata.file_path"), r".*/batches/([^/]+)/", 1)
    return (
        outputs.withColumn("_attempt", attempt)
        .join(first_commits(spark, root).withColumnRenamed("attempt", "_attempt"), "_attempt", "left_semi")
        .drop("_attempt")
    )
