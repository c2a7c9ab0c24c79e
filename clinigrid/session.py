"""Session helpers: the shared work folder that jobs write staging data to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables (staging, receipts, stream
    output) write below this folder, so every executor can read it back.
    A local-mode session without the setting gets a fresh temporary folder,
    which is set as its checkpoint directory; a cluster session without it
    is refused, because a machine-local folder is not shared.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="clinigrid-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the workspace for one run of a job."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the workspace and read back.

    Adaptive execution splits a hot key's rows over several tasks only where
    both sides of a join are shuffled for that join.  An aggregated side keeps
    the partitioning of its aggregation instead; written first, it is a plain
    table, and the other side's hot keys can be split.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parallelism(spark: SparkSession) -> int:
    """Number of tasks the cluster runs at once (its total executor cores).

    A session without a SparkContext (Spark Connect) falls back to the
    shuffle partition count.
    """
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


# Below this estimated size per core, adaptive execution packs a table into
# fewer partitions than there are cores (it coalesces by bytes, not by CPU cost).
SPREAD_BELOW_BYTES_PER_CORE = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, computed from the plan without running it.

    Where the plan cannot be inspected (Spark Connect) the size counts as
    unknown and large, so nothing is spread.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return 2**63 - 1
    return size if isinstance(size, int) else int(size.toString())


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over every core before CPU-heavy per-row work.

    A table estimated at ``SPREAD_BELOW_BYTES_PER_CORE`` per core or more
    already fills the cores and is returned as it is; a smaller one (a single
    small file is a single split, and a small shuffle is coalesced into a few
    partitions) is dealt round-robin over every core, a shuffle of few rows
    that lets every core take part.
    """
    cores = parallelism(df.sparkSession)
    if cores == 1 or estimated_bytes(df) >= cores * SPREAD_BELOW_BYTES_PER_CORE:
        return df
    return df.repartition(cores)
