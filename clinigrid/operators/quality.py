"""Constraint checks of the hospital tables, and serial keys for keyless rows.

The source database enforces primary keys, foreign keys and varchar
lengths; extracts read from files carry no such guarantee.  These
operators report the violations as rows, so a pipeline can quarantine or
count them, and :func:`assign_serial_ids` gives keyless rows a gap-free key
the way a serial column does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinigrid.session import run_folder, written

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
ORPHAN = "orphan"
TOO_LONG = "too_long"
NOT_INT = "not_int"
NOT_DATE = "not_date"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def type_failures(df: DataFrame, lengths: dict[str, int], integers=(), dates=()) -> Column:
    """Array of ``(column_name, reason)`` for the rules this row breaks; nulls pass.

    Lengths count Unicode code points.  Integer and date rules apply to text
    columns; a column already typed as such always passes.
    """
    checks = []
    for name, limit in lengths.items():
        checks.append((name, TOO_LONG, F.length(F.col(name)) > limit))
    types = dict(df.dtypes)
    for name in integers:
        if types[name] == "string":
            checks.append((name, NOT_INT, F.col(name).isNotNull() & F.col(name).try_cast("bigint").isNull()))
    for name in dates:
        if types[name] == "string":
            checks.append((name, NOT_DATE, F.col(name).isNotNull() & F.try_to_date(F.col(name), "yyyy-MM-dd").isNull()))
    return F.filter(
        F.array(*[
            F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason")))
            for name, reason, cond in checks
        ]),
        lambda x: x.isNotNull(),
    )


def check_column_types(df: DataFrame, table: str, key: str, lengths: dict[str, int],
                       integers=(), dates=()) -> DataFrame:
    """``(table_name, key_value, column_name, reason)`` per failing value of ``df``; one projection."""
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).try_cast("bigint").alias("key_value"),
        F.explode(type_failures(df, lengths, integers, dates)).alias("f"),
    ).select("table_name", "key_value", "f.column_name", "f.reason")


def check_primary_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """``(table_name, key_value, problem, n)``: repeated key values with their row count, and null keys.

    One aggregation on the key; its partial step collapses a hot key before the shuffle.
    """
    return (
        df.groupBy(F.col(key).try_cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("key_value").isNull() | (F.col("n") > 1))
        .select(
            F.lit(table).alias("table_name"), "key_value",
            F.when(F.col("key_value").isNull(), F.lit(NULL_KEY)).otherwise(F.lit(REPEATED_KEY)).alias("problem"),
            F.col("n").cast("bigint").alias("n"),
        )
    )


def check_foreign_keys(child: DataFrame, parent: DataFrame, child_table: str, child_key: str,
                       on: str, parent_key: str) -> DataFrame:
    """``(child_table, child_key, patient_id)``: child rows whose non-null reference has no parent.

    The distinct references are checked first (a hot reference is one row
    after the partial aggregation).  Only the missing ones are written and
    joined back to the child rows; adaptive execution broadcasts them when
    they are few, and else can split a hot reference over several tasks.
    """
    refs = child.filter(F.col(on).isNotNull()).select(on).distinct()
    missing = refs.join(parent.select(F.col(parent_key).alias(on)), on, "left_anti")
    return child.join(written(missing, "missing-references"), on, "left_semi").select(
        F.lit(child_table).alias("child_table"),
        F.col(child_key).try_cast("bigint").alias("child_key"),
        F.col(on).try_cast("bigint").alias("patient_id"),
    )


def rule_counts(df: DataFrame, table: str, lengths: dict[str, int]) -> DataFrame:
    """``(table_name, column_name, rule, n_rows)`` of the length rules, in one aggregation."""
    agg = df.agg(*[F.count(F.when(F.length(F.col(c)) > n, True)).alias(c) for c, n in lengths.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(TOO_LONG).alias("rule"), F.col(c).cast("bigint").alias("n_rows"))
        for c in lengths
    ])).alias("r")).select("r.*")


def key_rule_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows with a null key and rows whose key repeats, as rule counts."""
    problems = check_primary_keys(df, table, key)
    return problems.groupBy("table_name", "problem").agg(F.sum("n").cast("bigint").alias("n_rows")).select(
        "table_name", F.lit(key).alias("column_name"), F.col("problem").alias("rule"), "n_rows"
    )


def orphan_counts(child: DataFrame, parent: DataFrame, child_table: str, child_key: str,
                  on: str, parent_key: str) -> DataFrame:
    orphans = check_foreign_keys(child, parent, child_table, child_key, on, parent_key)
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(child_table).alias("table_name"), F.lit(on).alias("column_name"), F.lit(ORPHAN).alias("rule"), "n_rows"
    )


def quality_report(parts: list[DataFrame]) -> DataFrame:
    """Union of rule counts, keeping the rules that some row fails."""
    return union_all(parts).filter(F.col("n_rows") > 0)


def assign_serial_ids(df: DataFrame, order_by: list[str], start: int = 1, column: str = "serial_id",
                      buckets: int | None = None) -> DataFrame:
    """Add ``column``: ``start``, ``start + 1``, ... in ``order_by`` order, with no gap or repeat.

    The rows are range-partitioned on the order, sorted within each range
    and written once below the session's shared work folder, which fixes
    every row's range and position even if a task is retried.  Each range's row
    count then gives its offset (a running sum over one row per range, a
    bounded table that is broadcast), so no range is gathered in one task.
    ``order_by`` must be unique across rows for the result to be unique.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "serial-ids")
    (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.parquet(folder)
    )
    ordered = spark.read.parquet(folder)
    part = F.shiftright(F.col("_pos"), 33)
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(column, (local + F.col("_offset") + F.lit(start)).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def duplicate_registrations(patients: DataFrame, key: str = "patient_id",
                            person: tuple[str, ...] = ("full_name", "gender", "date_of_birth")) -> DataFrame:
    """``(patient_id, person_id, registrations)`` for people registered under more than one key.

    A person is the exact ``person`` values (text compared byte for byte); rows
    with any of them NULL identify no one and are left out.  ``person_id`` is
    the smallest key of the person.  One aggregation per person (partial on
    the map side), written and joined back to its rows; no pair of rows is ever
    formed, and adaptive execution can split a very common person's rows.
    """
    known = patients.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in person]))
    people = (
        known.groupBy(*person)
        .agg(F.min(key).alias("person_id"), F.count(F.lit(1)).alias("registrations"))
        .filter(F.col("registrations") > 1)
    )
    return known.join(written(people, "repeated-people"), list(person), "inner").select(
        F.col(key).cast("bigint").alias("patient_id"),
        F.col("person_id").cast("bigint").alias("person_id"),
        F.col("registrations").cast("bigint").alias("registrations"),
    )
