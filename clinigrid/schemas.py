"""Declared schemas and constraint specs of the hospital and store tables."""

from __future__ import annotations

# Hospital extract tables: (column, Spark SQL type), in declared order.
PATIENTS = (
    ("patient_id", "bigint"),
    ("full_name", "string"),
    ("gender", "string"),
    ("date_of_birth", "date"),
)
VISITS = (
    ("visit_id", "bigint"),
    ("patient_id", "bigint"),
    ("visit_date", "date"),
    ("doctor_name", "string"),
    ("diagnosis", "string"),
)
LABS = (
    ("lab_id", "bigint"),
    ("patient_id", "bigint"),
    ("test_name", "string"),
    ("test_result", "string"),
    ("test_date", "date"),
)

HOSPITAL_TABLES = {"patients": PATIENTS, "visits": VISITS, "labs": LABS}

# Primary key of each hospital table.
PRIMARY_KEYS = {"patients": "patient_id", "visits": "visit_id", "labs": "lab_id"}

# Foreign keys to patients: child table -> referencing column.
PATIENT_FOREIGN_KEYS = {"visits": "patient_id", "labs": "patient_id"}

# Declared VARCHAR lengths of the hospital tables (table -> column -> max characters).
VARCHAR_LENGTHS = {
    "patients": {"full_name": 100, "gender": 10},
    "visits": {"doctor_name": 100},
    "labs": {"test_name": 100, "test_result": 50},
}

# Declared non-text types checked when a table arrives as text.
INTEGER_COLUMNS = {
    "patients": ("patient_id",),
    "visits": ("visit_id", "patient_id"),
    "labs": ("lab_id", "patient_id"),
}
DATE_COLUMNS = {
    "patients": ("date_of_birth",),
    "visits": ("visit_date",),
    "labs": ("test_date",),
}

# Resource types of the store.
RESOURCE_TYPES = ("patient", "encounter", "observation")

# Store envelope as written to disk; `tenant` is the partition column and
# `tenant_id` keeps the exact text (an empty tenant has no partition value).
STORE_DDL = "id string, tenant_id string, resource string, generation string, resource_type string, tenant string"

# Arriving resources and the prior store content as delivered.
ARRIVALS_DDL = (
    "seq bigint, resource_type string, tenant_id string, payload string, received_at timestamp"
)
STORED_RESOURCES_DDL = (
    "id string, resource_type string, tenant_id string, resource string, stored_at timestamp"
)

# Question embeddings and texts.
QUESTION_VECTORS_DDL = (
    "question_id bigint, tenant_id string, embedding array<float>, encoder_id string"
)
QUESTIONS_DDL = "question_id bigint, tenant_id string, question string, asked_at timestamp"

# Store key modes: the default keys a resource by id alone, as a primary key on id does; the
# tenant-scoped mode keeps equal ids of different hospitals apart.
KEY_ID = ("id",)
KEY_TENANT_ID = ("tenant_id", "id")
