"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.staging import stage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (long ``a``, ``b``) other than the smallest of its component: ``node``, ``component``.

    Alternates two steps that keep components as they are. Each node sends its
    larger neighbours to the smallest node it knows, then its smaller ones. The
    number of edges never grows, paths shorten by about half, and in the end
    every edge leads to its component's smallest node. Each round is written to
    the shared folder, and only a count and a checksum reach the driver.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        around = _both_ways(edges)
        smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stage(larger.where("a <> b").distinct(), "edges")
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stage(smaller.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
