"""Stored visits and lab results: the patients they name, and their text for retrieval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions import json_fields as J
from clinigrid.operators.records import BAD_RESOURCE, patient_fields

# Resource types that name a patient.
CLINICAL_TYPES = ("encounter", "observation")

REFERENCE = "$.subject.reference"
REFERENCE_PREFIX = "Patient/"

OWN_PATIENT = "own_patient"
OTHER_TENANT = "other_tenant"
UNKNOWN_PATIENT = "unknown_patient"
NO_PATIENT = "no_patient"

# Labelled lines of each type after the patient's name, with the fields they show.
LINES = {
    "encounter": (
        ("Visit Date", "$.period.start"), ("Diagnosis", "$.reasonCode[0].text"), ("Doctor", "$.serviceProvider.display"),
    ),
    "observation": (("Test Date", "$.effectiveDateTime"), ("Test", "$.code.text"), ("Result", "$.valueString")),
}


def named_patient(resource: Column) -> Column:
    """Id of the patient that the JSON text ``resource`` names in ``subject.reference``, else NULL.

    ``Patient/None`` stands for a missing patient.  Text that is not a JSON
    object, or repeats a key in one, names nobody.
    """
    value = J.field(J.parse(resource), REFERENCE)
    reference = F.when(J.starts_as_object(resource) & (J.kind(value) == "STRING"), F.try_variant_get(value, "$", "string"))
    patient = F.substring(reference, len(REFERENCE_PREFIX) + 1, 2**31 - 1)
    return F.when(reference.startswith(REFERENCE_PREFIX) & (patient != J.NULL_TEXT), patient)


def link_records_to_patients(store: DataFrame) -> DataFrame:
    """Every stored visit and lab result with ``patient_id`` and the ``status`` of that patient.

    The patient is the stored one with that id: ``own_patient`` if the same
    tenant holds it, ``other_tenant`` if another does or either tenant is NULL,
    ``unknown_patient`` if no one does; ``no_patient`` if none is named.  All
    columns of ``store`` stay.  Both sides of the join are plain rows, so
    adaptive execution can split a patient that very many records name.
    """
    records = store.filter(F.col("resource_type").isin(*CLINICAL_TYPES)).withColumn(
        "patient_id", named_patient(F.col("resource"))
    )
    patients = store.filter(F.col("resource_type") == "patient").select(
        F.col("id").alias("patient_id"), F.col("tenant_id").alias("_holder"), F.lit(True).alias("_held")
    )
    status = (
        F.when(F.col("patient_id").isNull(), F.lit(NO_PATIENT))
        .when(F.col("_held").isNull(), F.lit(UNKNOWN_PATIENT))
        .when(F.col("_holder") == F.col("tenant_id"), F.lit(OWN_PATIENT))
        .otherwise(F.lit(OTHER_TENANT))
    )
    return records.join(patients, "patient_id", "left").select(*store.columns, "patient_id", status.alias("status"))


def render_clinical_records(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents (resource_type, tenant_id, id, text), rejects (resource_type, tenant_id, id, reason))``.

    The text names the record's patient only if the patient is the record's own
    hospital's, so no record takes a name from another hospital.
    """
    readable = J.parse(F.col("resource")).isNotNull() & J.starts_as_object(F.col("resource"))
    clinical = store.filter(F.col("resource_type").isin(*CLINICAL_TYPES))
    rejects = clinical.filter(~F.coalesce(readable, F.lit(False))).select(
        "resource_type", "tenant_id", "id", F.lit(BAD_RESOURCE).alias("reason")
    )
    names = patient_fields(store.filter(F.col("resource_type") == "patient")).select(
        F.col("tenant_id").alias("_tenant"), F.col("id").alias("_patient"), "name"
    )
    # The join on tenant and id finds exactly the patients that link_records_to_patients calls the record's own.
    named = clinical.filter(readable).withColumn("_named", named_patient(F.col("resource"))).join(
        names, (F.col("_named") == F.col("_patient")) & (F.col("tenant_id") == F.col("_tenant")), "left"
    ).withColumn("_v", J.parse(F.col("resource")))
    texts = {
        kind: F.concat(
            F.lit("Patient Name: "), F.coalesce("name", F.lit(J.ABSENT_TEXT)), F.lit("\n"),
            *[part for label, path in lines
              for part in (F.lit(f"{label}: "), J.render(F.col("resource"), F.col("_v"), path), F.lit("\n"))],
        )
        for kind, lines in LINES.items()
    }
    text = F.when(F.col("resource_type") == "encounter", texts["encounter"]).otherwise(texts["observation"])
    return named.select("resource_type", "tenant_id", "id", text.alias("text")), rejects
