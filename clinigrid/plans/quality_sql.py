"""Reference SQL (DuckDB dialect) for the data-quality jobs of :mod:`clinigrid.plans.quality`.

Each constant states what the job of the same purpose returns, over the
tables registered as views under their own names.
"""

from __future__ import annotations

# Declared VARCHAR lengths, as (table, key, column, limit).
_LENGTH_RULES = (
    ("patients", "patient_id", "full_name", 100),
    ("patients", "patient_id", "gender", 10),
    ("visits", "visit_id", "doctor_name", 100),
    ("labs", "lab_id", "test_name", 100),
    ("labs", "lab_id", "test_result", 50),
)

# Key column of every table whose key must be present and unique.
_KEYS = (
    ("patients", "patient_id"),
    ("visits", "visit_id"),
    ("labs", "lab_id"),
    ("arrivals", "seq"),
    ("questions", "question_id"),
    ("question_vectors", "question_id"),
)

TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, '{column}' AS column_name, "
    f"'too_long' AS reason FROM {table} WHERE length({column}) > {limit}"
    for table, key, column, limit in _LENGTH_RULES
)

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, 'repeated_key' AS problem, count(*) AS n "
    f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1\n"
    f"UNION ALL\n"
    f"SELECT '{table}', NULL, 'null_key', count(*) FROM {table} WHERE {key} IS NULL HAVING count(*) > 0"
    for table, key in _KEYS
)

ORPHAN_REFERENCES_SQL = """
SELECT 'visits' AS child_table, CAST(v.visit_id AS BIGINT) AS child_key, CAST(v.patient_id AS BIGINT) AS patient_id
FROM visits v
WHERE v.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = v.patient_id)
UNION ALL
SELECT 'labs', CAST(l.lab_id AS BIGINT), CAST(l.patient_id AS BIGINT)
FROM labs l
WHERE l.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = l.patient_id)
"""

_RULE_COUNTS = [
    f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'null_key' AS rule, count(*) AS n_rows "
    f"FROM {table} WHERE {key} IS NULL"
    for table, key in _KEYS[:3]
] + [
    f"SELECT '{table}', '{key}', 'repeated_key', COALESCE(sum(n), 0) FROM "
    f"(SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
    for table, key in _KEYS[:3]
] + [
    f"SELECT '{table}', '{column}', 'too_long', count(*) FROM {table} WHERE length({column}) > {limit}"
    for table, _, column, limit in _LENGTH_RULES
] + [
    f"SELECT child_table, 'patient_id', 'orphan', count(*) FROM ({ORPHAN_REFERENCES_SQL}) "
    f"WHERE child_table = '{child}' GROUP BY child_table"
    for child in ("visits", "labs")
]

QUALITY_REPORT_SQL = (
    "SELECT table_name, column_name, rule, CAST(n_rows AS BIGINT) AS n_rows FROM (\n"
    + "\nUNION ALL\n".join(_RULE_COUNTS)
    + "\n) WHERE n_rows > 0"
)

# Spark orders NULL first in ascending order; DuckDB must be told to.
SERIAL_IDS_SQL = """
SELECT question_id,
       CAST(row_number() OVER (ORDER BY asked_at ASC NULLS FIRST, question_id ASC NULLS FIRST) AS BIGINT) AS serial_id
FROM questions
"""

SCHEMA_COLUMNS_SQL = """
SELECT table_name, column_name, data_type, CAST(ordinal_position AS INTEGER) AS ordinal
FROM source_columns
WHERE table_schema = 'public'
ORDER BY table_name, ordinal
"""

SCHEMA_BY_TABLE_SQL = """
SELECT table_name, list({'column': column_name, 'type': data_type} ORDER BY ordinal_position) AS columns
FROM source_columns
WHERE table_schema = 'public'
GROUP BY table_name
"""

DUPLICATE_REGISTRATIONS_SQL = """
WITH known AS (
    SELECT * FROM patients WHERE full_name IS NOT NULL AND gender IS NOT NULL AND date_of_birth IS NOT NULL
),
people AS (
    SELECT full_name, gender, date_of_birth, min(patient_id) AS person_id, count(*) AS registrations
    FROM known GROUP BY full_name, gender, date_of_birth HAVING count(*) > 1
)
SELECT CAST(k.patient_id AS BIGINT) AS patient_id, CAST(p.person_id AS BIGINT) AS person_id,
       CAST(p.registrations AS BIGINT) AS registrations
FROM known k JOIN people p
  ON k.full_name = p.full_name AND k.gender = p.gender AND k.date_of_birth = p.date_of_birth
"""
