"""Insert-if-absent ingest: first write wins per resource key, with a true receipt per row.

A store holds one resource per key.  The key is ``(resource_type, id)`` by
default, as with a primary key on the id alone, or ``(resource_type,
tenant_id, id)`` in tenant-scoped mode.  A key already stored keeps its row;
otherwise the submission with the lowest ``seq`` wins.

Plan shape, chosen for skew: the winner per key is a hash aggregate
(``min`` over ``struct(seq, ...)``) whose partial aggregation collapses a hot
key on the map side; the stored keys are first reduced by a semi-join to the
keys that arrive (broadcast at run time by adaptive execution when the
arriving keys are few).  The holders are then written, so that adaptive
execution can split a hot key when every submission is joined to its holder.

Submissions carry a ``copies`` weight: identical redelivered rows are
collapsed once up front, so counts stay exact without carrying the copies
through the joins.  Of identical copies of a winning row only the first is
``inserted``; the rest are ``duplicate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid import schemas
from clinigrid.operators.payloads import validate_arrivals
from clinigrid.session import written

INSERTED = "inserted"
DUPLICATE = "duplicate"
TENANT_COLLISION = "tenant_collision"

SUBMISSION_COLUMNS = ("seq", "resource_type", "tenant_id", "id", "resource", "reason", "copies")


def store_key(key: tuple[str, ...] = schemas.KEY_ID) -> list[str]:
    """Columns of the store key: the resource type plus ``key`` (``("id",)`` or ``("tenant_id", "id")``)."""
    if key not in (schemas.KEY_ID, schemas.KEY_TENANT_ID):
        raise ValueError(f"unsupported store key {key!r}")
    return ["resource_type", *key]


def arrival_submissions(arrivals: DataFrame) -> DataFrame:
    """Submissions from raw arrivals: identical copies collapsed into ``copies``, then validated.

    ``resource`` is the payload byte for byte; ``reason`` is the reject reason or NULL.
    """
    distinct_rows = arrivals.groupBy("seq", "resource_type", "tenant_id", "payload").agg(
        F.count(F.lit(1)).alias("copies")
    )
    checked = validate_arrivals(distinct_rows)
    return checked.select(
        "seq", "resource_type", "tenant_id", "id",
        F.col("payload").alias("resource"), "reason", "copies",
    )


def first_write_wins(accepted: DataFrame, key: tuple[str, ...] = schemas.KEY_ID) -> DataFrame:
    """One row per store key: the accepted submission with the lowest ``seq``.

    Returns the key columns, ``seq``, ``tenant_id`` and ``resource``.  Rows equal
    in ``seq`` are copies, so the minimum is one row; the struct order decides
    any other tie deterministically.
    """
    k = store_key(key)
    carried = [c for c in ("tenant_id", "resource") if c not in k]
    return (
        accepted.groupBy(*k)
        .agg(F.min(F.struct("seq", *carried)).alias("w"))
        .select(*k, *[F.col(f"w.{c}").alias(c) for c in ("seq", *carried)])
    )


def resource_digest(resource: Column) -> Column:
    """16 bytes that stand for the text of a resource; NULL for NULL."""
    return F.unhex(F.md5(resource))


# Up to so many keys that were submitted more than once are broadcast.
MAX_REPEATED_KEYS = 100_000


def without_lone_text(accepted: DataFrame, key: tuple[str, ...] = schemas.KEY_ID) -> DataFrame:
    """``accepted`` with a NULL ``resource`` where no other row has the same key.

    Such a row wins its key whatever its text, so the text need not be compared,
    or moved for that.  Where very many keys repeat, all texts stay.
    """
    k = store_key(key)
    repeated = written(accepted.groupBy(*k).count().filter("count > 1").select(*k), "repeated-keys")
    if repeated.count() > MAX_REPEATED_KEYS:
        return accepted
    flagged = accepted.join(F.broadcast(repeated.withColumn("_repeated", F.lit(True))), k, "left")
    return flagged.withColumn("resource", F.when(F.col("_repeated"), F.col("resource"))).drop("_repeated")


def key_holders(accepted: DataFrame, stored: DataFrame, key: tuple[str, ...] = schemas.KEY_ID) -> DataFrame:
    """Holder of every arriving key after the batch.

    Columns: key, ``held`` (already stored), ``holder_tenant``, and the winning
    arrival's ``win_seq``, ``win_tenant``, ``win_digest`` (set when not held).
    The digest tells the winning resource from others without carrying its text; it
    is NULL where the key was submitted once.
    ``stored`` needs ``resource_type``, ``id`` and ``tenant_id``.
    """
    k = store_key(key)
    winners = first_write_wins(without_lone_text(accepted, key), key).select(
        *k,
        F.col("seq").alias("win_seq"),
        F.col("tenant_id").alias("win_tenant"),
        resource_digest(F.col("resource")).alias("win_digest"),
    )
    prior = (
        stored.select(*k, F.col("tenant_id").alias("prior_tenant"))
        .join(winners.select(*k), k, "left_semi")
        .groupBy(*k)
        .agg(F.min("prior_tenant").alias("prior_tenant"))
        .withColumn("held", F.lit(True))
    )
    holders = winners.join(prior, k, "left")
    held = F.coalesce(F.col("held"), F.lit(False))
    return holders.select(
        *k,
        held.alias("held"),
        F.when(held, F.col("prior_tenant")).otherwise(F.col("win_tenant")).alias("holder_tenant"),
        F.when(~held, F.col("win_seq")).alias("win_seq"),
        F.when(~held, F.col("win_tenant")).alias("win_tenant"),
        F.when(~held, F.col("win_digest")).alias("win_digest"),
    )


def weighted_receipts(
    submissions: DataFrame, stored: DataFrame, key: tuple[str, ...] = schemas.KEY_ID
) -> DataFrame:
    """Outcome of every distinct submission, weighted.

    Columns: ``seq, resource_type, tenant_id, id, status, n, holder_tenant, resource``.
    ``n`` counts the submitted rows with that status; ``resource`` is set for
    inserted rows (what to append) and for rejected rows (what to quarantine).
    Statuses: a reject reason, ``inserted``, ``duplicate`` (holder has the
    same tenant) or ``tenant_collision`` (the key is held by another tenant).
    """
    k = store_key(key)
    accepted = submissions.filter(F.col("reason").isNull())
    rejected = submissions.filter(F.col("reason").isNotNull())
    holders = written(key_holders(accepted, stored, key), "key-holders")

    matched = accepted.join(holders, k, "inner")
    is_winner = (
        ~F.col("held")
        & (F.col("seq") == F.col("win_seq"))
        & (F.col("tenant_id") == F.col("win_tenant"))
        & F.when(F.col("win_digest").isNull(), F.col("resource").isNotNull())
        .otherwise(resource_digest(F.col("resource")) == F.col("win_digest"))
    )
    same_tenant = F.col("holder_tenant").eqNullSafe(F.col("tenant_id"))
    loser_status = F.when(same_tenant, F.lit(DUPLICATE)).otherwise(F.lit(TENANT_COLLISION))
    outcomes = F.when(
        is_winner,
        F.array(
            F.struct(F.lit(INSERTED).alias("status"), F.lit(1).cast("bigint").alias("n")),
            F.struct(F.lit(DUPLICATE).alias("status"), (F.col("copies") - 1).alias("n")),
        ),
    ).otherwise(F.array(F.struct(loser_status.alias("status"), F.col("copies").alias("n"))))
    accepted_out = (
        matched.select(
            "seq", "resource_type", "tenant_id", "id", "holder_tenant", "resource",
            F.explode(F.filter(outcomes, lambda o: o["n"] > 0)).alias("o"),
        )
        .select(
            "seq", "resource_type", "tenant_id", "id",
            F.col("o.status").alias("status"),
            F.col("o.n").alias("n"),
            "holder_tenant",
            F.when(F.col("o.status") == INSERTED, F.col("resource")).alias("resource"),
        )
    )
    rejected_out = rejected.select(
        "seq", "resource_type", "tenant_id", "id",
        F.col("reason").alias("status"),
        F.col("copies").alias("n"),
        F.lit(None).cast("string").alias("holder_tenant"),
        "resource",
    )
    return accepted_out.unionByName(rejected_out)


# Copies generated per step when a weighted row is expanded back into rows.
REPEAT_CHUNK = 1024


def repeat_rows(df: DataFrame, count: str = "n") -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (the column is dropped).

    Two explodes, over chunks of ``REPEAT_CHUNK`` copies and then over the
    copies of a chunk, keep every generated array small even when one row
    stands for billions of identical submissions.
    """
    n = F.col(count).cast("bigint")
    chunk = F.lit(REPEAT_CHUNK).cast("bigint")
    chunks = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk)))
    )
    return (
        chunks.withColumn("_copy", F.explode(F.sequence(
            F.lit(1).cast("bigint"), F.least(chunk, n - F.col("_chunk") * chunk))))
        .drop("_chunk", "_copy", count)
    )


def expand_receipts(weighted: DataFrame) -> DataFrame:
    """One receipt row per submitted row: ``seq, resource_type, tenant_id, id, status``."""
    return repeat_rows(weighted.select("seq", "resource_type", "tenant_id", "id", "status", "n"))


def inserts_of(weighted: DataFrame) -> DataFrame:
    """Rows to append to the store: ``resource_type, id, tenant_id, resource``."""
    return weighted.filter(F.col("status") == INSERTED).select(
        "resource_type", "id", "tenant_id", "resource"
    )


def receipt_counts(weighted: DataFrame, by: tuple[str, ...] = ("resource_type", "tenant_id", "status")) -> DataFrame:
    """Number of submitted rows per ``by`` group (zero counts absent)."""
    return weighted.groupBy(*by).agg(F.sum("n").cast("bigint").alias("n"))


def tenant_collisions(weighted: DataFrame) -> DataFrame:
    """Per key with a silent loss: the holder's tenant, the lost rows and the distinct losing tenants."""
    lost = weighted.filter(F.col("status") == TENANT_COLLISION)
    return lost.groupBy("resource_type", "id").agg(
        F.min("holder_tenant").alias("winner_tenant"),
        F.sum("n").cast("bigint").alias("lost_rows"),
        F.countDistinct("tenant_id").cast("bigint").alias("lost_tenants"),
    )


def store_after(stored: DataFrame, weighted: DataFrame) -> DataFrame:
    """The store after the batch, without writing it: stored rows plus the inserted ones."""
    return stored.select("resource_type", "id", "tenant_id", "resource").unionByName(inserts_of(weighted))


def tenant_store_summary(store_rows: DataFrame, weighted: DataFrame) -> DataFrame:
    """Per ``(resource_type, tenant_id)``: resources held, and the batch's accepted rows by outcome.

    Columns ``held, inserted, duplicate, tenant_collision``.  Both inputs are
    reduced to one narrow row per stored resource or receipt and summed in
    one aggregation (partial on the map side), so a hot tenant is combined
    before the shuffle.  A NULL tenant is a group of its own.
    """
    zero = F.lit(0).cast("bigint")
    held = store_rows.select(
        "resource_type", "tenant_id", F.lit(1).cast("bigint").alias("held"),
        zero.alias(INSERTED), zero.alias(DUPLICATE), zero.alias(TENANT_COLLISION),
    )
    outcomes = weighted.filter(F.col("status").isin(INSERTED, DUPLICATE, TENANT_COLLISION)).select(
        "resource_type", "tenant_id", zero.alias("held"),
        *[F.when(F.col("status") == s, F.col("n")).otherwise(zero).cast("bigint").alias(s)
          for s in (INSERTED, DUPLICATE, TENANT_COLLISION)],
    )
    return held.unionByName(outcomes).groupBy("resource_type", "tenant_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("held", INSERTED, DUPLICATE, TENANT_COLLISION)]
    )


def ignored_updates(submissions: DataFrame, weighted: DataFrame, store_rows: DataFrame,
                    key: tuple[str, ...] = schemas.KEY_ID) -> DataFrame:
    """Resent resources whose body differs from the one the store keeps: ``(seq, resource_type, tenant_id, id)``.

    First write wins, so a hospital's changed body for a key it already holds
    gets a ``duplicate`` receipt and is never stored.  These are the
    duplicate submissions whose text differs, byte for byte, from the held
    resource; one row per submitted row (repeated copies each count).  The
    held resource comes from an equi-join on the store key, which adaptive
    skew handling can split for a hot key.
    """
    k = store_key(key)
    dup = weighted.filter(F.col("status") == DUPLICATE).select("seq", "resource_type", "tenant_id", "id", "n")
    bodies = submissions.filter(F.col("reason").isNull()).select(
        "seq", "resource_type", "tenant_id", "id", F.col("resource").alias("sent"))
    held = store_rows.select(*k, F.col("resource").alias("held"))
    changed = (
        dup.join(bodies, ["seq", "resource_type", "tenant_id", "id"])
        .join(held, k)
        .filter(~F.col("sent").eqNullSafe(F.col("held")))
    )
    return repeat_rows(changed.select("seq", "resource_type", "tenant_id", "id", "n"))
