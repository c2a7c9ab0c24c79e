"""Validate arriving resource payloads.

A payload is accepted when it is a JSON object without repeated keys whose
top-level ``id`` is a string or a number.  The checks run in this order and
the first failure is the reason: ``malformed_json`` (not JSON, a repeated key
at any depth, or empty text), ``not_object``, ``missing_id``, ``bad_id``
(null, boolean, object or array).  ``resourceType`` inside the payload is
never checked.  Ingest adds ``unknown_type`` before these checks for a route
other than patient, encounter or observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid import schemas
from clinigrid.functions import json_fields as J

MALFORMED_JSON = "malformed_json"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"
BAD_ID = "bad_id"
UNKNOWN_TYPE = "unknown_type"


def validate_payloads(arrivals: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``id`` (the key text, NULL when rejected) and ``reason`` (NULL when accepted).

    A string id is kept unchanged; a numeric id becomes its text as written (``9``, ``1.50``).
    """
    v = J.parse(F.col(payload))
    id_value = J.field(v, "$.id")
    reason = (
        F.when(v.isNull(), F.lit(MALFORMED_JSON))
        .when(~J.starts_as_object(F.col(payload)), F.lit(NOT_OBJECT))
        .when(id_value.isNull(), F.lit(MISSING_ID))
        .when(F.is_variant_null(id_value), F.lit(BAD_ID))
        .when(~((J.kind(id_value) == "STRING") | J.is_number(id_value)), F.lit(BAD_ID))
    )
    checked = arrivals.withColumn("_id_value", id_value).withColumn("reason", reason)
    return checked.select(
        *arrivals.columns,
        F.when(
            F.col("reason").isNull(),
            F.when(
                J.is_number(F.col("_id_value")), J.written(F.col(payload), "$.id")
            ).otherwise(F.try_variant_get(F.col("_id_value"), "$", "string")),
        ).alias("id"),
        "reason",
    )


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Payload checks preceded by the route check: ``unknown_type`` unless exactly a known type."""
    checked = validate_payloads(arrivals)
    known = F.col("resource_type").isin(*schemas.RESOURCE_TYPES)
    return checked.select(
        *arrivals.columns,
        F.when(known, F.col("id")).alias("id"),
        F.when(~known | F.col("resource_type").isNull(), F.lit(UNKNOWN_TYPE))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )
