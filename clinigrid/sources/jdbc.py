"""Parallel JDBC extraction of a hospital table.

The key range is read first with one aggregate query pushed to the
database; the table is then read in ``partitions`` key ranges, one task
each.  Spark leaves the first and last ranges open, so keys outside the
bounds (rows added after the bound query) are still read, and each row is
read exactly once whatever the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinigrid.sources.tables import bind_columns


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """``(min, max)`` of the key column, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def extract_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
                 properties: dict | None = None,
                 declared: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Every row of ``table`` read in ``partitions`` parallel key ranges, bound to ``declared`` types."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, partitions), properties=props,
    )
    return bind_columns(df, declared) if declared else df
