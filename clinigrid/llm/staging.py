"""Intermediate tables in the session's shared folder, and joins that broadcast only small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.session import run_folder

#: A side is broadcast up to this many values (rows plus array elements); larger sides are shuffled.
MAX_BROADCAST_VALUES = 4_000_000


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    The written table cuts the lineage: a lost executor costs only the tasks
    that read it, and later passes do not compute it again.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame, array_column: str | None = None) -> bool:
    """Whether a staged table holds few enough values to be broadcast."""
    values = F.lit(1) if array_column is None else F.lit(1) + F.coalesce(F.size(array_column), F.lit(0))
    total = df.agg(F.sum(values.cast("long")).alias("n")).first()["n"]
    return (total or 0) <= MAX_BROADCAST_VALUES


def join_small_or_shuffled(
    big: DataFrame, side: DataFrame, on: str, how: str, array_column: str | None = None
) -> DataFrame:
    """Join a staged ``side`` to ``big``: broadcast when its counted size allows, else by a shuffle on the key."""
    return big.join(F.broadcast(side) if small_enough(side, array_column) else side, on, how)
