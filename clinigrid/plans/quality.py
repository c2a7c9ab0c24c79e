"""Data-quality jobs over the hospital extracts and the source catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinigrid import schemas
from clinigrid.operators import quality
from clinigrid.sources import catalog
from clinigrid.sources.tables import read_labs, read_patients, read_table, read_visits

# Tables whose integer key must be present and unique, with that key.
KEYED_TABLES = (
    ("patients", "patient_id"),
    ("visits", "visit_id"),
    ("labs", "lab_id"),
    ("arrivals", "seq"),
    ("questions", "question_id"),
    ("question_vectors", "question_id"),
)

# Schema of the source database that the extracts come from.
SOURCE_SCHEMA = "public"


def _hospital(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "patients": read_patients(spark, tables_dir),
        "visits": read_visits(spark, tables_dir),
        "labs": read_labs(spark, tables_dir),
    }


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the three hospital tables that break their declared types or lengths."""
    tables = _hospital(spark, tables_dir)
    return quality.union_all([
        quality.check_column_types(
            df, name, schemas.PRIMARY_KEYS[name], schemas.VARCHAR_LENGTHS[name],
            schemas.INTEGER_COLUMNS[name], schemas.DATE_COLUMNS[name],
        )
        for name, df in tables.items()
    ])


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated keys of the hospital, arrival and question tables."""
    return quality.union_all([
        quality.check_primary_keys(read_table(spark, tables_dir, name).select(key), name, key)
        for name, key in KEYED_TABLES
    ])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and lab results referring to a patient that does not exist."""
    tables = _hospital(spark, tables_dir)
    patients = tables["patients"]
    return quality.union_all([
        quality.check_foreign_keys(tables[child], patients, child, schemas.PRIMARY_KEYS[child], on, "patient_id")
        for child, on in schemas.PATIENT_FOREIGN_KEYS.items()
    ])


def hospital_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each key, reference and length rule of the three hospital tables."""
    tables = _hospital(spark, tables_dir)
    parts = []
    for name, df in tables.items():
        parts.append(quality.key_rule_counts(df, name, schemas.PRIMARY_KEYS[name]))
        parts.append(quality.rule_counts(df, name, schemas.VARCHAR_LENGTHS[name]))
    for child, on in schemas.PATIENT_FOREIGN_KEYS.items():
        parts.append(quality.orphan_counts(
            tables[child], tables["patients"], child, schemas.PRIMARY_KEYS[child], on, "patient_id"
        ))
    return quality.quality_report(parts)


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients registered again under another key, each with the smallest key of its person."""
    return quality.duplicate_registrations(read_patients(spark, tables_dir))


def assign_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial ids for questions in load order ``(asked_at, question_id)``."""
    qs = read_table(spark, tables_dir, "questions").select("question_id", "asked_at")
    return quality.assign_serial_ids(qs, ["asked_at", "question_id"]).select("question_id", "serial_id")


def schema_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the source's public schema, sorted by table and position."""
    return catalog.schema_columns(read_table(spark, tables_dir, "source_columns"), SOURCE_SCHEMA)


def schema_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``{column, type}`` list per table of the source's public schema."""
    return catalog.schema_by_table(catalog.columns_of(read_table(spark, tables_dir, "source_columns"), SOURCE_SCHEMA))
