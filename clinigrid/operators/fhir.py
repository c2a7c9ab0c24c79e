"""Map hospital rows to FHIR-shaped resources and wrap them into store envelopes.

Every mapper is a single projection (no shuffle): the resource is built as a
nested struct whose field order is the emitted key order, and serialised with
nulls kept, so a NULL name stays ``"name":[{"text":null}]``.

``null_text`` is what a NULL patient key or date becomes: the text ``None``
by default (what a Python ``str(None)`` gives), or a real JSON null with
``null_text=None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.json_fields import to_json_keep_nulls

DEFAULT_NULL_TEXT = "None"

# Reject reason of a patient row without gender.
NULL_GENDER = "null_gender"


def _text(col: Column, null_text: str | None) -> Column:
    text = col.cast("string")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def _patient_reference(patient_id: Column, null_text: str | None) -> Column:
    if null_text is None:
        return F.concat(F.lit("Patient/"), patient_id.cast("string"))
    return F.concat(F.lit("Patient/"), _text(patient_id, null_text))


def patient_resource(null_text: str | None = DEFAULT_NULL_TEXT) -> Column:
    """Patient struct from a row of ``patients``."""
    return F.struct(
        F.lit("Patient").alias("resourceType"),
        F.col("patient_id").cast("string").alias("id"),
        F.array(F.struct(F.col("full_name").alias("text"))).alias("name"),
        F.lower(F.col("gender")).alias("gender"),
        _text(F.col("date_of_birth"), null_text).alias("birthDate"),
    )


def encounter_resource(null_text: str | None = DEFAULT_NULL_TEXT) -> Column:
    """Encounter struct from a row of ``visits``."""
    return F.struct(
        F.lit("Encounter").alias("resourceType"),
        F.col("visit_id").cast("string").alias("id"),
        F.struct(_patient_reference(F.col("patient_id"), null_text).alias("reference")).alias("subject"),
        F.struct(_text(F.col("visit_date"), null_text).alias("start")).alias("period"),
        F.array(F.struct(F.col("diagnosis").alias("text"))).alias("reasonCode"),
        F.struct(F.col("doctor_name").alias("display")).alias("serviceProvider"),
    )


def observation_resource(null_text: str | None = DEFAULT_NULL_TEXT) -> Column:
    """Observation struct from a row of ``labs``."""
    return F.struct(
        F.lit("Observation").alias("resourceType"),
        F.col("lab_id").cast("string").alias("id"),
        F.struct(_patient_reference(F.col("patient_id"), null_text).alias("reference")).alias("subject"),
        F.struct(F.col("test_name").alias("text")).alias("code"),
        F.col("test_result").alias("valueString"),
        _text(F.col("test_date"), null_text).alias("effectiveDateTime"),
    )


def fhir_patient(patients: DataFrame, null_text: str | None = DEFAULT_NULL_TEXT) -> DataFrame:
    """``(id, resource struct, reject_reason, source_key, source_row)`` per patient row.

    A row without gender cannot be lower-cased and is rejected as
    ``null_gender`` with a NULL resource and its columns as JSON in
    ``source_row``; every other row is kept.
    """
    rejected = F.col("gender").isNull()
    return patients.select(
        F.col("patient_id").cast("string").alias("id"),
        F.when(~rejected, patient_resource(null_text)).alias("resource"),
        F.when(rejected, F.lit(NULL_GENDER)).alias("reject_reason"),
        F.col("patient_id").alias("source_key"),
        F.when(rejected, to_json_keep_nulls(F.struct(*patients.columns))).alias("source_row"),
    )


def fhir_encounter(visits: DataFrame, null_text: str | None = DEFAULT_NULL_TEXT) -> DataFrame:
    """``(id, resource struct, reject_reason)`` per visit row; no visit is rejected."""
    return visits.select(
        F.col("visit_id").cast("string").alias("id"),
        encounter_resource(null_text).alias("resource"),
        F.lit(None).cast("string").alias("reject_reason"),
        F.col("visit_id").alias("source_key"),
    )


def fhir_observation(labs: DataFrame, null_text: str | None = DEFAULT_NULL_TEXT) -> DataFrame:
    """``(id, resource struct, reject_reason)`` per lab row; no lab result is rejected."""
    return labs.select(
        F.col("lab_id").cast("string").alias("id"),
        observation_resource(null_text).alias("resource"),
        F.lit(None).cast("string").alias("reject_reason"),
        F.col("lab_id").alias("source_key"),
    )


def as_json(mapped: DataFrame) -> DataFrame:
    """Replace the resource struct by its JSON text, keys in emitted order and nulls kept."""
    return mapped.withColumn("resource", to_json_keep_nulls(F.col("resource")))


def split_rejects(mapped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; together they hold every input row once."""
    return (
        mapped.filter(F.col("reject_reason").isNull()),
        mapped.filter(F.col("reject_reason").isNotNull()),
    )


def tenant_envelope(resources: DataFrame, tenant: str | Column, seq: str | Column = "seq") -> DataFrame:
    """Store envelopes ``(id, tenant_id, resource, seq)`` from mapped resources.

    ``resources`` holds a ``resource`` column, either a struct (serialised
    with nulls kept) or JSON text (kept byte for byte, with the id lifted out
    of it).  ``tenant`` is a literal tenant or a column; ``seq`` gives the
    arrival order and passes through.
    """
    tenant_col = F.lit(tenant) if isinstance(tenant, str) else tenant
    seq_col = F.col(seq) if isinstance(seq, str) else seq
    resource_type = resources.schema["resource"].dataType.typeName()
    if resource_type == "struct":
        resource_id = F.col("resource.id").cast("string")
        text = to_json_keep_nulls(F.col("resource"))
    else:
        resource_id = F.try_variant_get(F.try_parse_json(F.col("resource")), "$.id", "string")
        text = F.col("resource")
    return resources.select(
        resource_id.alias("id"),
        tenant_col.cast("string").alias("tenant_id"),
        text.alias("resource"),
        seq_col.cast("bigint").alias("seq"),
    )
