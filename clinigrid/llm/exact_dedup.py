"""Exact deduplication of texts that stays balanced when one text fills a large part of the table.

A frequent-items pass (the Misra-Gries counters behind ``freqItems``) names the
few digests that may be frequent. Their winners are then counted exactly, and
that bounded table is broadcast, so copies of a frequent text are decided where
they are read. All other digests, each with few rows, are grouped by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A digest with more than this share of all rows counts as frequent; at most ``1 / share`` digests do.
FREQUENT_SHARE = 0.001


def mark_exact_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Every row of ``docs`` with the outcome of its group of identical texts.

    Adds ``text_sha256`` (lowercase hex of the UTF-8 text), ``keep_id`` (the
    largest ``key`` of the group, whose row stays), ``group_size`` and ``kept``.
    Columns of those names in ``docs`` are replaced. A null text counts as
    empty. A null key loses to any other; of rows repeated with the winning key
    exactly one stays. An empty table gives an empty result.
    """
    digested = docs.drop("keep_id", "group_size", "kept").withColumn(
        "text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    )
    digests = digested.select("text_sha256", F.col(key).alias("keep_id"))
    candidates = (
        digests.stat.freqItems(["text_sha256"], frequent_share)
        .select(F.explode("text_sha256_freqItems").alias("text_sha256"))
        .distinct()
    )
    # One exact count for each candidate: at most 1 / frequent_share rows.
    winners = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    beaten = F.col("keep_id").isNotNull() & ~F.col(key).eqNullSafe(F.col("keep_id"))
    seen = digested.join(F.broadcast(winners), "text_sha256", "left")
    columns = [*digested.columns, "keep_id", "group_size", "kept"]
    removed = seen.where(beaten).withColumn("kept", F.lit(False)).select(columns)
    group = Window.partitionBy("text_sha256")
    order = F.row_number().over(group.orderBy(F.col(key).desc_nulls_last()))
    rest = (
        seen.where(~beaten)
        .withColumn("kept", order == 1)
        .withColumn("keep_id", F.max(key).over(group))
        .withColumn("group_size", F.coalesce(F.max("group_size").over(group), F.count("*").over(group)))
        .select(columns)
    )
    return removed.unionByName(rest)


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs``, all columns as they were, with one row for each distinct text: the one with the largest ``key``."""
    packed = docs.select(F.col(text).alias("text"), F.col(key).alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return mark_exact_duplicates(packed).where("kept").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the identical text that stays and the size of its group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The same result in one statement over a view named ``documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
