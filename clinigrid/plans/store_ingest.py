"""Ingest submissions into the resource store, reporting a receipt per submitted row.

The run is staged: receipts (with the rows to append and the rows to
quarantine) are first written to a staging folder, which fixes the outcome
and cuts the lineage; only then are the inserted rows appended.  Without the
stage, lazy evaluation would re-run the anti-join after the append and
report the new rows as duplicates.  A retried run recomputes against the
store as it then is, so rows that already landed are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid import schemas
from clinigrid.operators import ingest
from clinigrid.sources.store import read_store, write_resources


# Most distinct tenants of one batch whose names are taken to the driver to
# prune the store read; a batch with more reads every tenant's directories.
PRUNE_TENANTS_UP_TO = 1000


def submitting_tenants(submissions: DataFrame) -> list[str] | None:
    """The distinct non-null tenants of ``submissions``, or None when there are too many to list.

    At most ``PRUNE_TENANTS_UP_TO + 1`` names ever reach the driver.
    """
    found = [
        r[0] for r in submissions.filter(F.col("tenant_id").isNotNull())
        .select("tenant_id").distinct().limit(PRUNE_TENANTS_UP_TO + 1).collect()
    ]
    return found if len(found) <= PRUNE_TENANTS_UP_TO else None


def stage_receipts(
    spark: SparkSession, submissions: DataFrame, store: str, staging: str,
    key: tuple[str, ...] = schemas.KEY_ID, tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Compute weighted receipts against the store and write them to ``staging``; return them read back.

    The submissions are written first (``staging/submissions``): the receipt
    plan reads them in three places (winners, holders, rejects), and reading
    a written table is cheaper than validating or mapping every row three
    times.  The rejected rows are also written to ``staging/quarantine``.

    With the tenant-scoped key no other tenant's stored key can match, so
    only the submitting tenants' directories of the store are read: those in
    ``tenants`` when given, else the batch's own, when there are at most
    ``PRUNE_TENANTS_UP_TO`` of them.
    """
    submissions.write.option("compression", "zstd").parquet(f"{staging}/submissions")
    written = spark.read.parquet(f"{staging}/submissions")
    scope = None
    if key == schemas.KEY_TENANT_ID:
        scope = list(tenants) if tenants is not None else submitting_tenants(written)
    stored = read_store(spark, store, tenant=scope).select("resource_type", "id", "tenant_id")
    weighted = ingest.weighted_receipts(written, stored, key)
    weighted.write.option("compression", "zstd").parquet(f"{staging}/receipts")
    staged = spark.read.parquet(f"{staging}/receipts")
    rejected = staged.filter(~F.col("status").isin(ingest.INSERTED, ingest.DUPLICATE, ingest.TENANT_COLLISION))
    rejected.select(
        "seq", "resource_type", "tenant_id", F.col("status").alias("reason"),
        F.col("resource").alias("payload"), "n",
    ).write.parquet(f"{staging}/quarantine")
    return staged


def apply_receipts(
    spark: SparkSession, staged: DataFrame, store: str,
    key: tuple[str, ...] = schemas.KEY_ID, guard: bool = False,
) -> None:
    """Append the staged inserts to the store.

    With ``guard`` set (a replay of a run that may have appended already),
    inserts whose key is already stored are skipped.
    """
    inserts = ingest.inserts_of(staged)
    if guard:
        held = read_store(spark, store).select(*ingest.store_key(key))
        inserts = inserts.join(held, ingest.store_key(key), "left_anti")
    write_resources(inserts, store)


def ingest_into_store(
    spark: SparkSession, submissions: DataFrame, store: str, staging: str,
    key: tuple[str, ...] = schemas.KEY_ID, tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Stage, then apply; returns the weighted receipts of this run.

    ``staging`` must be a new folder: it receives the receipts and, in
    ``quarantine``, the rejected rows with their reason and payload.
    """
    staged = stage_receipts(spark, submissions, store, staging, key, tenants)
    apply_receipts(spark, staged, store, key)
    return staged


def seed_store(spark: SparkSession, stored_resources: DataFrame, store: str) -> None:
    """Load a delivered store listing as the store's prior content."""
    write_resources(stored_resources.select(*[c for c in ("resource_type", "id", "tenant_id", "resource")]), store)
