"""Reference SQL (DuckDB dialect) for the hospital extract jobs of :mod:`clinigrid.plans.hospital`.

Each constant states, over the tables registered as views under their own
names, what the job of the same purpose returns; the tests run both and
compare.  ``chr(10)`` is a newline.
"""

from __future__ import annotations

# JSON text of each mapped resource, keys in emitted order, nulls kept; the
# text "None" stands for a NULL patient key or date.
PATIENT_RESOURCE = """CAST(json_object(
    'resourceType', 'Patient',
    'id', CAST(patient_id AS VARCHAR),
    'name', json_array(json_object('text', full_name)),
    'gender', lower(gender),
    'birthDate', COALESCE(CAST(date_of_birth AS VARCHAR), 'None')) AS VARCHAR)"""

ENCOUNTER_RESOURCE = """CAST(json_object(
    'resourceType', 'Encounter',
    'id', CAST(visit_id AS VARCHAR),
    'subject', json_object('reference', 'Patient/' || COALESCE(CAST(patient_id AS VARCHAR), 'None')),
    'period', json_object('start', COALESCE(CAST(visit_date AS VARCHAR), 'None')),
    'reasonCode', json_array(json_object('text', diagnosis)),
    'serviceProvider', json_object('display', doctor_name)) AS VARCHAR)"""

ENCOUNTER_RESOURCE_REAL_NULLS = """CAST(json_object(
    'resourceType', 'Encounter',
    'id', CAST(visit_id AS VARCHAR),
    'subject', json_object('reference', 'Patient/' || CAST(patient_id AS VARCHAR)),
    'period', json_object('start', CAST(visit_date AS VARCHAR)),
    'reasonCode', json_array(json_object('text', diagnosis)),
    'serviceProvider', json_object('display', doctor_name)) AS VARCHAR)"""

OBSERVATION_RESOURCE = """CAST(json_object(
    'resourceType', 'Observation',
    'id', CAST(lab_id AS VARCHAR),
    'subject', json_object('reference', 'Patient/' || COALESCE(CAST(patient_id AS VARCHAR), 'None')),
    'code', json_object('text', test_name),
    'valueString', test_result,
    'effectiveDateTime', COALESCE(CAST(test_date AS VARCHAR), 'None')) AS VARCHAR)"""

PATIENT_RESOURCES_SQL = f"""
SELECT CAST(patient_id AS VARCHAR) AS id,
       CASE WHEN gender IS NOT NULL THEN {PATIENT_RESOURCE} END AS resource,
       CASE WHEN gender IS NULL THEN 'null_gender' END AS reject_reason
FROM patients
"""

ENCOUNTER_RESOURCES_SQL = f"SELECT CAST(visit_id AS VARCHAR) AS id, {ENCOUNTER_RESOURCE} AS resource FROM visits"

ENCOUNTER_RESOURCES_REAL_NULLS_SQL = (
    f"SELECT CAST(visit_id AS VARCHAR) AS id, {ENCOUNTER_RESOURCE_REAL_NULLS} AS resource FROM visits"
)

OBSERVATION_RESOURCES_SQL = f"SELECT CAST(lab_id AS VARCHAR) AS id, {OBSERVATION_RESOURCE} AS resource FROM labs"

PATIENT_ENVELOPES_SQL = f"""
SELECT CAST(patient_id AS VARCHAR) AS id, 'h-0001' AS tenant_id, {PATIENT_RESOURCE} AS resource,
       CAST(patient_id AS BIGINT) AS seq
FROM patients
WHERE gender IS NOT NULL
"""

HOSPITAL_PATIENT_TEXT_SQL = """
SELECT CAST(patient_id AS VARCHAR) AS id,
       'Patient Name: ' || COALESCE(full_name, 'None') || chr(10)
       || 'Gender: ' || lower(gender) || chr(10)
       || 'Date of Birth: ' || COALESCE(CAST(date_of_birth AS VARCHAR), 'None') || chr(10) AS text
FROM patients
WHERE gender IS NOT NULL
"""

EXTRACTED_RESOURCES_SQL = f"""
SELECT 'patient' AS resource_type, CAST(patient_id AS VARCHAR) AS id, {PATIENT_RESOURCE} AS resource
FROM patients WHERE gender IS NOT NULL
UNION ALL
SELECT 'encounter', CAST(visit_id AS VARCHAR), {ENCOUNTER_RESOURCE} FROM visits
UNION ALL
SELECT 'observation', CAST(lab_id AS VARCHAR), {OBSERVATION_RESOURCE} FROM labs
"""

# Receipt of every source row of hospital h-0001 against the prior store, keyed by id alone.
_SYNC_RECEIPTS = """
WITH source_rows AS (
    SELECT 'patient' AS resource_type, CAST(patient_id AS VARCHAR) AS id, gender IS NULL AS rejected FROM patients
    UNION ALL SELECT 'encounter', CAST(visit_id AS VARCHAR), FALSE FROM visits
    UNION ALL SELECT 'observation', CAST(lab_id AS VARCHAR), FALSE FROM labs
),
holders AS (
    SELECT resource_type, id, min(tenant_id) AS holder_tenant
    FROM stored_resources GROUP BY resource_type, id
),
receipts AS (
    SELECT s.resource_type, s.id,
           CASE WHEN s.rejected THEN 'null_gender'
                WHEN h.id IS NULL THEN 'inserted'
                WHEN h.holder_tenant = 'h-0001' THEN 'duplicate'
                ELSE 'tenant_collision' END AS status
    FROM source_rows s LEFT JOIN holders h ON h.resource_type = s.resource_type AND h.id = s.id
)
"""

SYNC_RECEIPTS_SQL = _SYNC_RECEIPTS + "SELECT resource_type, id, status FROM receipts"

SYNC_RECEIPT_COUNTS_SQL = (
    _SYNC_RECEIPTS + "SELECT resource_type, status, count(*) AS n FROM receipts GROUP BY resource_type, status"
)

# The sync adds the resources whose id no hospital holds. json_tree lists repeated keys of an object twice.
RECONCILIATION_SQL = f"""
WITH here AS (
    SELECT 'patient' AS resource_type, CAST(patient_id AS VARCHAR) AS id, gender IS NULL AS rejected,
           {PATIENT_RESOURCE} AS resource FROM patients
    UNION ALL SELECT 'encounter', CAST(visit_id AS VARCHAR), FALSE, {ENCOUNTER_RESOURCE} FROM visits
    UNION ALL SELECT 'observation', CAST(lab_id AS VARCHAR), FALSE, {OBSERVATION_RESOURCE} FROM labs
),
there AS (
    SELECT resource_type, id, resource FROM stored_resources WHERE tenant_id = 'h-0001'
    UNION ALL
    SELECT resource_type, id, resource FROM here ANTI JOIN stored_resources USING (resource_type, id) WHERE NOT rejected
),
sides AS (
    SELECT resource_type, id, here.rejected, here.resource AS mine, there.resource AS theirs,
           here.id IS NULL AS gone, there.id IS NULL AS missing,
           COALESCE(json_valid(there.resource), FALSE) AND NOT EXISTS (
               SELECT 1 FROM json_tree(CASE WHEN json_valid(there.resource) THEN there.resource ELSE '{{}}' END) t
               WHERE t.parent IS NOT NULL GROUP BY t.parent, t.key HAVING count(*) > 1
           ) AS parses
    FROM here FULL JOIN there USING (resource_type, id)
),
compared AS (
    SELECT *, CASE WHEN rejected THEN 'null_gender' WHEN missing THEN 'missing' WHEN gone THEN 'gone'
                   WHEN NOT parses OR json_type(theirs) <> 'OBJECT' THEN 'unreadable' END AS found
    FROM sides
),
fields AS (
    SELECT *, CASE WHEN found IS NULL THEN list_sort(list_filter(
        list_distinct(list_concat(json_keys(mine), json_keys(theirs))),
        lambda k: json_type(mine, '$."' || k || '"') IS DISTINCT FROM json_type(theirs, '$."' || k || '"')
            OR CAST(json_extract(mine, '$."' || k || '"') AS VARCHAR)
               IS DISTINCT FROM CAST(json_extract(theirs, '$."' || k || '"') AS VARCHAR))) END AS differing
    FROM compared
)
SELECT resource_type, id, COALESCE(found, CASE WHEN len(differing) = 0 THEN 'same' ELSE 'changed' END) AS status,
       CASE WHEN len(differing) > 0 THEN differing END AS changed_fields
FROM fields
"""

SYNC_RECEIPT_COUNTS_TENANT_SCOPED_SQL = """
WITH source_rows AS (
    SELECT 'patient' AS resource_type, CAST(patient_id AS VARCHAR) AS id, gender IS NULL AS rejected FROM patients
    UNION ALL SELECT 'encounter', CAST(visit_id AS VARCHAR), FALSE FROM visits
    UNION ALL SELECT 'observation', CAST(lab_id AS VARCHAR), FALSE FROM labs
),
held AS (
    SELECT DISTINCT resource_type, id FROM stored_resources WHERE tenant_id = 'h-0001'
)
SELECT s.resource_type,
       CASE WHEN s.rejected THEN 'null_gender' WHEN h.id IS NULL THEN 'inserted' ELSE 'duplicate' END AS status,
       count(*) AS n
FROM source_rows s LEFT JOIN held h ON h.resource_type = s.resource_type AND h.id = s.id
GROUP BY ALL
"""

SCAN_PATIENTS_SQL = "SELECT patient_id, full_name, gender, date_of_birth FROM patients"
SCAN_VISITS_SQL = "SELECT visit_id, patient_id, visit_date, doctor_name, diagnosis FROM visits"
SCAN_LABS_SQL = "SELECT lab_id, patient_id, test_name, test_result, test_date FROM labs"
