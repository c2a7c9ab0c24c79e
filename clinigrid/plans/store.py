"""Store jobs: load the delivered store listing into the resource store and read it back.

The store is the layout of :mod:`clinigrid.sources.store`: one Parquet table
per resource type, partitioned by tenant.  These jobs write a new store
below the session's shared work folder, so each run starts empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinigrid.plans.store_ingest import seed_store
from clinigrid.session import run_folder
from clinigrid.sources.store import read_store, scan_resources as scan_store
from clinigrid.sources.tables import read_table

# Resource type and tenant that the sample scan reads; None means all tenants.
SCAN_TYPE = "patient"
SCAN_TENANT = None


def loaded_store(spark: SparkSession, tables_dir: str) -> str:
    """A new store holding the delivered ``stored_resources`` rows; returns its folder."""
    store = f"{run_folder(spark, 'store')}/store"
    seed_store(spark, read_table(spark, tables_dir, "stored_resources"), store)
    return store


def write_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``stored_resources`` into an empty store and read every row back unchanged."""
    return read_store(spark, loaded_store(spark, tables_dir))


def scan_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, tenant_id, resource)`` of the stored Patients, all tenants, read from the store."""
    return scan_store(spark, loaded_store(spark, tables_dir), SCAN_TYPE, SCAN_TENANT)
