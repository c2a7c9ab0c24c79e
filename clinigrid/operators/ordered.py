"""What each row needs to know of the rows before and after it in its group, however large the group is.

A window over a group gathers the whole group in one task.  Here all rows are
sorted into ranges instead, by group and order together, so a patient with a
tenth of all rows lies in many ranges.  Windows run within the ranges, and one
summary row per group and range carries numbers and values from range to range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.session import run_folder


def scan_in_order(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], number: str | None = None,
    previous: Sequence[str] = (), following: Sequence[str] = (), latest: Sequence[str] = (),
) -> DataFrame:
    """``rows`` with columns that depend on their ``order`` within each ``group``.

    ``number`` names a column counting 1, 2, ... within the group.  For each
    column ``c``, ``previous`` adds ``previous_c`` of the row just before,
    ``following`` adds ``following_c`` of the row just after (both null where
    there is none), and ``latest`` adds ``latest_c``, the last non-null value
    up to and including the row.  NULL group values are equal to each other.
    ``order`` should tell all rows of a group apart unless they are copies.

    The sorted rows are written once below the session's shared work folder,
    which fixes their places even if a task is retried.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "ordered-rows")
    by = [*[F.col(c).asc() for c in group], *order]
    rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "_place", F.monotonically_increasing_id()
    ).write.parquet(folder)
    ordered = spark.read.parquet(folder).withColumns(
        {"_range": F.shiftright("_place", 33), "_group": F.struct(*group)}
    )

    before = F.struct(*previous) if previous else F.lit(None)
    after = F.struct(*following) if following else F.lit(None)
    pieces = ordered.groupBy("_range", "_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(before, "_place").alias("last"),
        F.min_by(after, "_place").alias("first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_place"))).alias(f"latest_{c}") for c in latest],
    )
    ranges = Window.partitionBy("_group").orderBy("_range")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(
        "_range", "_group",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_numbered"),
        F.lag("last").over(ranges).alias("_last"),
        F.lead("first").over(ranges).alias("_first"),
        *[F.last(f"latest_{c}", ignorenulls=True).over(earlier).alias(f"_latest_{c}") for c in latest],
    )

    own = Window.partitionBy("_range", "_group").orderBy("_place")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = ordered.select(
        "*", F.row_number().over(own).alias("_number"),
        F.lag(before).over(own).alias("_before"), F.lead(after).over(own).alias("_after"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(f"_own_{c}") for c in latest],
    ).join(carried, ["_range", "_group"])
    return seen.select(
        *rows.columns,
        *([(F.col("_number") + F.col("_numbered")).cast("bigint").alias(number)] if number else []),
        *[F.coalesce("_before", "_last")[c].alias(f"previous_{c}") for c in previous],
        *[F.coalesce("_after", "_first")[c].alias(f"following_{c}") for c in following],
        *[F.coalesce(f"_own_{c}", f"_latest_{c}").alias(f"latest_{c}") for c in latest],
    )
