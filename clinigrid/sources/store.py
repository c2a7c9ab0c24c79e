"""The tenant-tagged resource store: one Parquet table per resource type, partitioned by tenant.

Layout: ``<store>/generation=<name>/resource_type=<type>/tenant=<tenant>/part-*.parquet``
with data columns ``id``, ``tenant_id`` and ``resource``.  ``tenant_id`` keeps the
exact text (``007`` stays ``007``, ``h-0001 `` keeps its space, an empty
tenant stays empty) while the ``tenant`` directory level gives partition
pruning for reads of one hospital.  The store is read with an explicit
schema, so partition values are never re-typed.

A record in ``<store>/_generations`` names the generations that make up the
store, and the open one that appends go to.  Compaction writes merged files as a
new generation and then adds a record that names it in place of the old ones.
Until that record is complete the old files stay valid, and files of a run that
stopped midway are never read.  Folders that the last record does not name can be
deleted once no older read is running.

Writes append; one writer per store is assumed, compaction included.
Insert-if-absent is the ingest plan's job (anti-join of arriving keys against
stored ones).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid import schemas

RESOURCE_COLUMNS = ("resource_type", "id", "tenant_id", "resource")


# Generations of a store that was never compacted.
FIRST_GENERATION = "0"
GENERATIONS_DDL = "number int, valid array<string>, open string"


def _read_or_empty(spark: SparkSession, schema: str, path: str, base: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def generations(spark: SparkSession, store: str) -> tuple[int, list[str], str]:
    """Number of the last record, the generations that make up the store, and the open one among them."""
    path = f"{store.rstrip('/')}/_generations"
    last = _read_or_empty(spark, GENERATIONS_DDL, path, path).orderBy(F.desc("number")).first()
    return tuple(last) if last else (0, [FIRST_GENERATION], FIRST_GENERATION)


def _read_generations(spark: SparkSession, store: str, names: Sequence[str], resource_type: str | None = None) -> DataFrame:
    """All columns of the named generations; those not yet written are empty."""
    below = "" if resource_type is None else f"/resource_type={resource_type}"
    path = f"{store}/generation={{{','.join(names)}}}{below}"
    return _read_or_empty(spark, schemas.STORE_DDL, path, store)


def write_resources(envelopes: DataFrame, store: str, resource_type: str | None = None) -> None:
    """Append envelopes ``(id, tenant_id, resource[, resource_type])`` to the store.

    With ``resource_type`` given, every row goes to that type's table;
    otherwise the rows' own ``resource_type`` column routes them.
    """
    rows = envelopes if resource_type is None else envelopes.withColumn("resource_type", F.lit(resource_type))
    routed = rows.select(
        F.when(F.col("resource_type").isin(*schemas.RESOURCE_TYPES), F.col("resource_type"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown resource type: "), F.coalesce(F.col("resource_type"), F.lit("NULL")))))
        .alias("resource_type"),
        "id", "tenant_id", "resource",
        F.col("tenant_id").alias("tenant"),
    )
    _, _, open_generation = generations(envelopes.sparkSession, store)
    _write_generation(routed, store.rstrip("/"), open_generation)


def _write_generation(rows: DataFrame, store: str, name: str) -> None:
    # Rebalance groups the rows by partition directory, so a write makes few
    # files per tenant, while adaptive execution still splits a hot tenant.
    (
        rows.hint("rebalance", "resource_type", "tenant")
        .write.mode("append")
        .partitionBy("resource_type", "tenant")
        .option("compression", "zstd")
        .parquet(f"{store}/generation={name}")
    )


def read_store(
    spark: SparkSession, store: str, resource_type: str | None = None,
    tenant: str | Sequence[str] | None = None,
) -> DataFrame:
    """Stored resources ``(resource_type, id, tenant_id, resource)``, optionally of one type and tenant.

    ``tenant`` is one tenant or a list of them; only their directories are
    read.  A store, or a type, not yet written reads as empty rather than failing.
    """
    _, valid, _ = generations(spark, store)
    df = _read_generations(spark, store.rstrip("/"), valid, resource_type)
    if tenant is not None:
        # The directory filter prunes partitions; the exact filter keeps the
        # text comparison exact (an empty tenant has no partition value).
        wanted = [tenant] if isinstance(tenant, str) else list(tenant)
        named = [t for t in wanted if t != ""]
        pruning = F.col("tenant").isin(*named) if named else F.lit(False)
        if "" in wanted:
            pruning = pruning | F.col("tenant").isNull()
        df = df.filter(pruning & F.col("tenant_id").isin(*wanted))
    return df.select(*RESOURCE_COLUMNS)


def scan_resources(
    spark: SparkSession, store: str, resource_type: str, tenant: str | None = None
) -> DataFrame:
    """Stored resources of one type ``(id, tenant_id, resource)``, optionally for one tenant."""
    return read_store(spark, store, resource_type, tenant).select("id", "tenant_id", "resource")


def store_files(spark: SparkSession, store: str) -> DataFrame:
    """``(generation, resource_type, tenant, file, bytes)`` of every file that makes up the store."""
    _, valid, _ = generations(spark, store)
    return _read_generations(spark, store.rstrip("/"), valid).select(
        "generation", "resource_type", "tenant",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"),
    ).distinct()


def compact_store(spark: SparkSession, store: str) -> bool:
    """Merge the small files that appends have left; whether any file was rewritten.

    The open generation is merged, together with older ones as long as they are no
    larger than all younger ones together, so that a resource is rewritten a few
    times only, however often the store is compacted.  Nothing is rewritten where
    no tenant has several files in what would be merged.
    """
    number, valid, open_generation = generations(spark, store)
    files = store_files(spark, store)
    sizes = dict(files.groupBy("generation").agg(F.sum("bytes")).collect())
    merged, total = [], 0
    for name in reversed(valid):
        if merged and sizes.get(name, 0) > total:
            break
        merged.append(name)
        total += sizes.get(name, 0)
    several = files.filter(F.col("generation").isin(*merged)).groupBy("resource_type", "tenant").count().filter("count > 1")
    if sizes.get(open_generation, 0) == 0 or several.isEmpty():
        return False
    # New names in every run: a stopped run's files are never taken for this one's.
    made, opened = (f"{number + 1}-{kind}-{uuid.uuid4().hex[:8]}" for kind in ("merged", "open"))
    rows = _read_generations(spark, store.rstrip("/"), merged).select(*RESOURCE_COLUMNS, "tenant")
    _write_generation(rows, store.rstrip("/"), made)
    kept = [name for name in valid if name not in merged]
    spark.createDataFrame([(number + 1, [*kept, made, opened], opened)], GENERATIONS_DDL).coalesce(1).write.mode(
        "append"
    ).parquet(f"{store.rstrip('/')}/_generations")
    return True
