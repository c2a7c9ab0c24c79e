"""Every version of a resource that a hospital sent, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid import schemas
from clinigrid.operators.ordered import scan_in_order

RESOURCE_KEY = ("resource_type", *schemas.KEY_TENANT_ID)


def resource_history(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """``(resource_type, tenant_id, id, version, from_seq, to_seq, resource)``, one row per version.

    ``accepted`` holds checked arrivals with ``seq``, the key columns and
    ``resource``; ``stored`` the store before them, which comes first.  A body
    equal byte for byte to the one before it is no new version, so repeated
    deliveries change nothing, while a body that returns after another one is
    a version again.  ``from_seq`` is the arrival that brought the version, NULL
    for a stored one, and ``to_seq`` the arrival that replaced it.
    """
    key = list(RESOURCE_KEY)
    digest = F.sha2("resource", 256).alias("digest")
    bodies = stored.select(*key, F.lit(None).cast("bigint").alias("seq"), "resource", digest).unionByName(
        accepted.select(*key, "seq", "resource", digest)
    )
    order = [F.col("seq").asc_nulls_first()]
    compared = scan_in_order(bodies, key, order, number="place", previous=["digest"])
    changed = (F.col("place") == 1) | ~F.col("digest").eqNullSafe(F.col("previous_digest"))
    versions = compared.filter(changed).select(*key, "seq", "resource")
    return scan_in_order(versions, key, order, number="version", following=["seq"]).select(
        *key, F.col("version").cast("int").alias("version"), F.col("seq").alias("from_seq"),
        F.col("following_seq").alias("to_seq"), "resource",
    )
