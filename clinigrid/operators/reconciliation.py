"""Comparison of a hospital's current resources with those that the store holds for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions import json_fields as J
from clinigrid.operators.fhir import NULL_GENDER

MISSING = "missing"
GONE = "gone"
UNREADABLE = "unreadable"
SAME = "same"
CHANGED = "changed"


def _members(resource: Column) -> Column:
    """Top-level keys with their values as JSON text in one layout and key order; NULL unless an object without repeated keys."""
    parsed = F.when(J.starts_as_object(resource), J.parse(resource))
    return F.transform_values(
        F.try_variant_get(parsed, "$", "map<string,variant>"), lambda _, v: F.coalesce(F.to_json(v), F.lit("null"))
    )


def reconcile(current: DataFrame, held: DataFrame) -> DataFrame:
    """``(resource_type, id, status, changed_fields)`` of every resource found on either side.

    ``current``: the hospital's mapped rows ``(resource_type, id, resource,
    reject_reason)``; ``held``: its resources in the store ``(resource_type, id,
    resource)``.  Patients without gender are ``null_gender``, whether held or not.
    Others are ``missing`` from the store, ``gone`` from the hospital,
    ``unreadable`` in the store, ``same`` or ``changed``.  Layout and key order
    don't matter; ``changed_fields`` names the top-level keys that differ.
    """
    here = current.select("resource_type", "id", F.struct("resource", "reject_reason").alias("here"))
    there = held.select("resource_type", "id", F.struct("resource").alias("there"))
    both = here.join(there, ["resource_type", "id"], "full")
    # Most resources are held as they were sent; only the others are parsed.
    differs = F.col("here").isNotNull() & F.col("there").isNotNull() & ~F.col("here.resource").eqNullSafe(F.col("there.resource"))
    compared = both.withColumn("mine", F.when(differs, _members(F.col("here.resource")))).withColumn(
        "theirs", F.when(differs, _members(F.col("there.resource")))
    )
    keys = F.array_union(F.map_keys("mine"), F.map_keys("theirs"))
    unequal = F.array_sort(
        F.filter(keys, lambda k: ~F.try_element_at("mine", k).eqNullSafe(F.try_element_at("theirs", k)))
    )
    status = (
        F.when(F.col("here.reject_reason") == NULL_GENDER, NULL_GENDER)
        .when(F.col("there").isNull(), MISSING)
        .when(F.col("here").isNull(), GONE)
        .when(~differs, SAME)
        .when(F.col("theirs").isNull(), UNREADABLE)
        .when(F.size("unequal") == 0, SAME)
        .otherwise(CHANGED)
    )
    return compared.withColumn("unequal", unequal).withColumn("status", status).select(
        "resource_type", "id", "status", F.when(F.col("status") == CHANGED, F.col("unequal")).alias("changed_fields")
    )
