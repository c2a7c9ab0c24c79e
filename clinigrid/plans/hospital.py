"""Hospital extract jobs: map the three tables to resources and sync them into the store.

Each function taking ``(spark, tables_dir)`` reads the named Parquet tables
from ``tables_dir`` and returns a DataFrame; jobs that write do so below a
new folder of the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid import schemas
from clinigrid.operators import fhir, ingest, reconciliation, records
from clinigrid.plans.store_ingest import ingest_into_store, seed_store
from clinigrid.session import run_folder
from clinigrid.sources.store import read_store
from clinigrid.sources.tables import read_labs, read_patients, read_table, read_visits

# Tenant that the sample sync runs as.
DEFAULT_TENANT = "h-0001"


def mapped_hospital(patients: DataFrame, visits: DataFrame, labs: DataFrame,
                    null_text: str | None = fhir.DEFAULT_NULL_TEXT) -> DataFrame:
    """All three tables as ``(resource_type, id, resource json, reject_reason, source_key, source_row)``."""
    parts = (
        ("patient", fhir.fhir_patient(patients, null_text)),
        ("encounter", fhir.fhir_encounter(visits, null_text)),
        ("observation", fhir.fhir_observation(labs, null_text)),
    )
    out = None
    for resource_type, mapped in parts:
        source_row = F.col("source_row") if "source_row" in mapped.columns else F.lit(None).cast("string")
        rows = fhir.as_json(mapped).select(
            F.lit(resource_type).alias("resource_type"), "id", "resource", "reject_reason", "source_key",
            source_row.alias("source_row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def hospital_submissions(mapped: DataFrame, tenant: str) -> DataFrame:
    """Ingest submissions from mapped hospital rows: the source key orders them, each row once.

    A rejected row carries its source row, which ends in the quarantine.
    """
    return mapped.select(
        F.col("source_key").alias("seq"),
        "resource_type",
        F.lit(tenant).alias("tenant_id"),
        "id",
        F.coalesce("resource", "source_row").alias("resource"),
        F.col("reject_reason").alias("reason"),
        F.lit(1).cast("bigint").alias("copies"),
    )


def sync_hospital(
    spark: SparkSession, patients: DataFrame, visits: DataFrame, labs: DataFrame,
    store: str, staging: str, tenant: str = DEFAULT_TENANT, key: tuple[str, ...] = schemas.KEY_ID,
) -> DataFrame:
    """Move one hospital's three tables into the store; returns the weighted receipts.

    Patients without gender are rejected (``null_gender``) and quarantined;
    every other row is inserted unless its key is held, in which case it is
    ``duplicate`` (same tenant) or ``tenant_collision``.  A rerun inserts nothing.
    """
    submissions = hospital_submissions(mapped_hospital(patients, visits, labs), tenant)
    return ingest_into_store(spark, submissions, store, staging, key, tenants=[tenant])


def _sync_run(spark: SparkSession, tables_dir: str, key: tuple[str, ...], run: str | None = None) -> DataFrame:
    """Receipts of the sync; the store is left in ``store`` below the folder ``run`` (by default a new one)."""
    run = run or run_folder(spark, "hospital-sync")
    store = f"{run}/store"
    seed_store(spark, read_table(spark, tables_dir, "stored_resources"), store)
    return sync_hospital(
        spark, read_patients(spark, tables_dir), read_visits(spark, tables_dir),
        read_labs(spark, tables_dir), store, f"{run}/staging", DEFAULT_TENANT, key,
    )


def sync_hospital_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt counts ``(resource_type, status, n)`` of syncing hospital h-0001, keyed by id alone."""
    return ingest.receipt_counts(_sync_run(spark, tables_dir, schemas.KEY_ID), ("resource_type", "status"))


def sync_hospital_counts_tenant_scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`sync_hospital_counts` with the store keyed by tenant plus id."""
    return ingest.receipt_counts(_sync_run(spark, tables_dir, schemas.KEY_TENANT_ID), ("resource_type", "status"))


def sync_hospital_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt ``(resource_type, id, status)`` per source row of the sync."""
    return ingest.expand_receipts(_sync_run(spark, tables_dir, schemas.KEY_ID)).select(
        "resource_type", "id", "status"
    )


def reconcile_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What hospital h-0001 has now against what the store holds for it after its sync.

    The first write of a resource wins, so later changes never reach the store; this shows where it is out of date.
    """
    run = run_folder(spark, "hospital-reconciliation")
    _sync_run(spark, tables_dir, schemas.KEY_ID, run)
    current = mapped_hospital(
        read_patients(spark, tables_dir), read_visits(spark, tables_dir), read_labs(spark, tables_dir)
    )
    return reconciliation.reconcile(current, read_store(spark, f"{run}/store", tenant=DEFAULT_TENANT))


def fhir_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, resource, reject_reason)`` per patient row; null-gender rows have no resource."""
    return fhir.as_json(fhir.fhir_patient(read_patients(spark, tables_dir))).select(
        "id", "resource", "reject_reason"
    )


def fhir_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, resource)`` per visit row."""
    return fhir.as_json(fhir.fhir_encounter(read_visits(spark, tables_dir))).select("id", "resource")


def fhir_encounters_real_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, resource)`` per visit row, with JSON nulls for a missing patient or date."""
    return fhir.as_json(fhir.fhir_encounter(read_visits(spark, tables_dir), null_text=None)).select(
        "id", "resource"
    )


def fhir_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, resource)`` per lab row."""
    return fhir.as_json(fhir.fhir_observation(read_labs(spark, tables_dir))).select("id", "resource")


def patient_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store envelopes ``(id, tenant_id, resource, seq)`` of the accepted patients, as hospital h-0001."""
    accepted, _ = fhir.split_rejects(fhir.fhir_patient(read_patients(spark, tables_dir)))
    return fhir.tenant_envelope(accepted, DEFAULT_TENANT, seq="source_key")


def hospital_patient_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, text)``: the indexing text of every accepted hospital patient."""
    return records.hospital_patient_text(fhir.fhir_patient(read_patients(spark, tables_dir)))


def write_hospital_resources(mapped: DataFrame, out: str) -> None:
    """Write accepted resources as JSON lines, one folder per type, and rejects with their reason.

    Each folder is written straight from the rows of its type.  Staging all types in one
    partitioned write would sort every task's rows by type, in memory that grows with the files read.
    """
    accepted = mapped.filter(F.col("reject_reason").isNull())
    for resource_type in schemas.RESOURCE_TYPES:
        (
            accepted.filter(F.col("resource_type") == resource_type)
            .select("resource")
            .write
            .text(f"{out}/{resource_type}")
        )
    mapped.filter(F.col("reject_reason").isNotNull()).select(
        "resource_type", "id", F.col("reject_reason").alias("reason")
    ).write.json(f"{out}/rejects")


def extract_hospital_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the three tables as JSON folders; returns ``(resource_type, id, resource)`` written."""
    out = run_folder(spark, "hospital-extract")
    mapped = mapped_hospital(
        read_patients(spark, tables_dir), read_visits(spark, tables_dir), read_labs(spark, tables_dir)
    )
    write_hospital_resources(mapped, out)
    written = None
    for resource_type in schemas.RESOURCE_TYPES:
        part = spark.read.text(f"{out}/{resource_type}").select(
            F.lit(resource_type).alias("resource_type"),
            F.get_json_object("value", "$.id").alias("id"),
            F.col("value").alias("resource"),
        )
        written = part if written is None else written.unionByName(part)
    return written


def scan_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient row with the declared schema, columns bound by name."""
    return read_patients(spark, tables_dir)


def scan_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit row with the declared schema, columns bound by name."""
    return read_visits(spark, tables_dir)


def scan_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab result row with the declared schema, columns bound by name."""
    return read_labs(spark, tables_dir)
