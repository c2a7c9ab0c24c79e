"""Reference SQL (DuckDB dialect) for the arrival jobs of :mod:`clinigrid.plans.arrivals`.

Each constant states what the job of the same purpose returns, over the
tables registered as views under their own names.  A payload that repeats a
key in any object is malformed; ``json_tree`` lists every member with its
parent, so a repeat is a (parent, key) pair occurring twice.
"""

from __future__ import annotations

# Arrivals with the payload checks: ``reason`` (NULL when accepted) and ``id``
# (the id string, or the number's text; NULL when rejected).  ``route_checked``
# adds the unknown_type check on resource_type first.
_CHECKED = """
parsed AS (
    SELECT a.*,
           json_valid(a.payload) AND NOT EXISTS (
               SELECT 1 FROM json_tree(CASE WHEN json_valid(a.payload) THEN a.payload ELSE '{{}}' END) t
               WHERE t.parent IS NOT NULL
               GROUP BY t.parent, t.key HAVING count(*) > 1
           ) AS parses
    FROM arrivals a
),
typed AS (
    SELECT *,
           CASE WHEN parses THEN json_type(payload) END AS payload_type,
           CASE WHEN parses AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.id') END AS id_type
    FROM parsed
),
checked AS (
    SELECT seq, resource_type, tenant_id, payload,
           CASE {route}
                WHEN NOT parses THEN 'malformed_json'
                WHEN payload_type <> 'OBJECT' THEN 'not_object'
                WHEN id_type IS NULL THEN 'missing_id'
                WHEN id_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'bad_id'
           END AS reason,
           CASE WHEN id_type = 'VARCHAR' THEN json_extract_string(payload, '$.id')
                WHEN id_type IS NOT NULL THEN CAST(json_extract(payload, '$.id') AS VARCHAR) END AS id_text
    FROM typed
),
"""

_ROUTE = "WHEN resource_type IS NULL OR resource_type NOT IN ('patient', 'encounter', 'observation') THEN 'unknown_type'"


def _checked(route: bool) -> str:
    return _CHECKED.format(route=_ROUTE if route else "")


PAYLOAD_CHECKS_SQL = (
    "WITH" + _checked(False).rstrip().rstrip(",")
    + "\nSELECT seq, resource_type, tenant_id, CASE WHEN reason IS NULL THEN id_text END AS id, reason FROM checked"
)


def _receipts(key: tuple[str, ...]) -> str:
    """CTEs up to ``receipts``: one row per arrivals row with its status under ``key``."""
    on = " AND ".join(f"s.{c} = r.{c}" for c in key)
    part = ", ".join(key)
    part_checked = ", ".join("id_text" if c == "id" else c for c in key)
    scoped = "tenant_id" in key
    status = (
        "CASE WHEN r.reason IS NOT NULL THEN r.reason "
        "WHEN NOT r.held AND r.first_of_key THEN 'inserted' "
        "ELSE 'duplicate' END"
        if scoped else
        "CASE WHEN r.reason IS NOT NULL THEN r.reason "
        "WHEN NOT r.held AND r.first_of_key THEN 'inserted' "
        "WHEN r.holder_tenant = r.tenant_id THEN 'duplicate' "
        "ELSE 'tenant_collision' END"
    )
    return (
        "WITH" + _checked(True) + f"""
accepted AS (
    SELECT seq, resource_type, tenant_id, payload, id_text AS id,
           row_number() OVER (PARTITION BY {part_checked} ORDER BY seq) = 1 AS first_of_key,
           first_value(tenant_id) OVER (PARTITION BY {part_checked} ORDER BY seq) AS first_tenant
    FROM checked WHERE reason IS NULL
),
stored AS (
    SELECT {part}, min(tenant_id) AS stored_tenant, TRUE AS held FROM stored_resources GROUP BY {part}
),
resolved AS (
    SELECT r.*, s.held IS NOT NULL AS held,
           CASE WHEN s.held THEN s.stored_tenant ELSE r.first_tenant END AS holder_tenant,
           CAST(NULL AS VARCHAR) AS reason
    FROM accepted r LEFT JOIN stored s ON {on}
),
receipts AS (
    SELECT seq, resource_type, tenant_id, id, {status} AS status, holder_tenant
    FROM (
        SELECT seq, resource_type, tenant_id, id, held, first_of_key, holder_tenant, reason FROM resolved
        UNION ALL
        SELECT seq, resource_type, tenant_id, NULL, FALSE, FALSE, NULL, reason FROM checked WHERE reason IS NOT NULL
    ) r
)
"""
    )


def _winners(key: tuple[str, ...], resource_type: str | None = None) -> str:
    """CTEs up to ``store_after``: the prior store plus the winning arrival of every new key."""
    part = ", ".join("id_text" if c == "id" else c for c in key)
    on = " AND ".join(f"s.{c} = w.{c}" for c in key)
    type_filter = f"AND resource_type = '{resource_type}'" if resource_type else ""
    stored_filter = f"WHERE resource_type = '{resource_type}'" if resource_type else ""
    return (
        "WITH" + _checked(True) + f"""
winners AS (
    SELECT resource_type, id_text AS id, tenant_id, payload AS resource, seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY seq) AS pick
        FROM checked WHERE reason IS NULL {type_filter}
    ) WHERE pick = 1
),
store_after AS (
    SELECT resource_type, id, tenant_id, resource FROM stored_resources {stored_filter}
    UNION ALL
    SELECT w.resource_type, w.id, w.tenant_id, w.resource FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM stored_resources s WHERE {on})
)
"""
    )


_ID = ("resource_type", "id")
_TENANT_ID = ("resource_type", "tenant_id", "id")

STORE_AFTER_ARRIVALS_SQL = _winners(_ID) + "SELECT resource_type, id, tenant_id, resource FROM store_after"

STORE_AFTER_ARRIVALS_TENANT_SCOPED_SQL = (
    _winners(_TENANT_ID) + "SELECT resource_type, tenant_id, id, resource FROM store_after"
)

PATIENT_STORE_AFTER_ARRIVALS_SQL = (
    _winners(_ID, "patient") + "SELECT id, tenant_id, resource FROM store_after"
)
ENCOUNTER_STORE_AFTER_ARRIVALS_SQL = (
    _winners(_ID, "encounter") + "SELECT id, tenant_id, resource FROM store_after"
)
OBSERVATION_STORE_AFTER_ARRIVALS_SQL = (
    _winners(_ID, "observation") + "SELECT id, tenant_id, resource FROM store_after"
)

FIRST_WRITES_SQL = (
    _winners(_ID) + "SELECT resource_type, id, CAST(seq AS BIGINT) AS seq, tenant_id, resource AS payload FROM winners"
)

ARRIVAL_RECEIPTS_SQL = _receipts(_ID) + "SELECT seq, resource_type, tenant_id, id, status FROM receipts"

ARRIVAL_RECEIPTS_TENANT_SCOPED_SQL = (
    _receipts(_TENANT_ID) + "SELECT seq, resource_type, tenant_id, id, status FROM receipts"
)

ARRIVAL_RECEIPT_COUNTS_SQL = _receipts(_ID) + (
    "SELECT resource_type, tenant_id, status, count(*) AS n FROM receipts GROUP BY resource_type, tenant_id, status"
)

TENANT_COLLISIONS_SQL = _receipts(_ID) + """
SELECT resource_type, id, min(holder_tenant) AS winner_tenant, count(*) AS lost_rows,
       count(DISTINCT tenant_id) AS lost_tenants
FROM receipts WHERE status = 'tenant_collision'
GROUP BY resource_type, id
"""

TENANT_STORE_SUMMARY_SQL = _receipts(_ID) + """,
store_after AS (
    SELECT resource_type, id, tenant_id FROM stored_resources
    UNION ALL
    SELECT resource_type, id, tenant_id FROM receipts WHERE status = 'inserted'
)
SELECT resource_type, tenant_id,
       CAST(sum(held) AS BIGINT) AS held,
       CAST(sum(inserted) AS BIGINT) AS inserted,
       CAST(sum(duplicate) AS BIGINT) AS duplicate,
       CAST(sum(tenant_collision) AS BIGINT) AS tenant_collision
FROM (
    SELECT resource_type, tenant_id, 1 AS held, 0 AS inserted, 0 AS duplicate, 0 AS tenant_collision FROM store_after
    UNION ALL
    SELECT resource_type, tenant_id, 0, CAST(status = 'inserted' AS INTEGER), CAST(status = 'duplicate' AS INTEGER),
           CAST(status = 'tenant_collision' AS INTEGER)
    FROM receipts WHERE status IN ('inserted', 'duplicate', 'tenant_collision')
)
GROUP BY resource_type, tenant_id
"""

IGNORED_UPDATES_SQL = _receipts(_ID) + """,
winners AS (
    SELECT resource_type, id_text AS id, payload AS resource
    FROM (
        SELECT *, row_number() OVER (PARTITION BY resource_type, id_text ORDER BY seq) AS pick
        FROM checked WHERE reason IS NULL
    ) WHERE pick = 1
),
held AS (
    SELECT resource_type, id, resource FROM stored_resources
    UNION ALL
    SELECT w.resource_type, w.id, w.resource FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM stored_resources s WHERE s.resource_type = w.resource_type AND s.id = w.id)
),
sent AS (
    SELECT seq, resource_type, tenant_id, payload, id_text AS id, reason FROM checked
)
SELECT r.seq, r.resource_type, r.tenant_id, r.id
FROM receipts r
JOIN (SELECT DISTINCT seq, resource_type, tenant_id, id, payload FROM sent WHERE reason IS NULL) b
  ON b.seq = r.seq AND b.resource_type = r.resource_type AND b.tenant_id = r.tenant_id AND b.id = r.id
JOIN held h ON h.resource_type = r.resource_type AND h.id = r.id
WHERE r.status = 'duplicate' AND b.payload IS DISTINCT FROM h.resource
"""

STORED_ENVELOPES_SQL = "SELECT resource_type, id, tenant_id, resource FROM stored_resources"

STORED_PATIENTS_SQL = "SELECT id, tenant_id, resource FROM stored_resources WHERE resource_type = 'patient'"

# Every version of a resource: a body that differs from the one before it within its key.
RESOURCE_VERSIONS_SQL = (
    "WITH" + _checked(True) + """
bodies AS (
    SELECT resource_type, tenant_id, id, CAST(NULL AS BIGINT) AS seq, resource FROM stored_resources
    UNION ALL
    SELECT resource_type, tenant_id, id_text, seq, payload FROM checked WHERE reason IS NULL
),
compared AS (
    SELECT *, row_number() OVER sent AS place, lag(resource) OVER sent AS before FROM bodies
    WINDOW sent AS (PARTITION BY resource_type, tenant_id, id ORDER BY seq NULLS FIRST)
)
SELECT resource_type, tenant_id, id, CAST(row_number() OVER sent AS INT) AS version, seq AS from_seq,
       lead(seq) OVER sent AS to_seq, resource
FROM compared
WHERE place = 1 OR resource IS DISTINCT FROM before
WINDOW sent AS (PARTITION BY resource_type, tenant_id, id ORDER BY seq NULLS FIRST)
"""
)
