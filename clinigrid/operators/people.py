"""The same person among patient records of several hospitals, by birth date and nearly equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.functions import json_fields as J
from clinigrid.session import written

# White space of any script.
_SPACES = r"(?U)\s+"


def normalised_name(name: Column) -> Column:
    """Lower case, with single spaces between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), _SPACES, " "))


def _identity(patients: DataFrame) -> DataFrame:
    """``(record, name, birth)``; both are NULL where a record lacks a readable name or birth date."""
    parsed = F.when(J.starts_as_object(F.col("resource")), J.parse(F.col("resource")))

    def string(path: str) -> Column:
        value = J.field(F.col("parsed"), path)
        return F.when(J.kind(value) == "STRING", F.try_variant_get(value, "$", "string"))

    rows = patients.select(F.struct("tenant_id", "id").alias("record"), parsed.alias("parsed")).select(
        "record", normalised_name(string("$.name[0].text")).alias("name"), string("$.birthDate").alias("birth")
    )
    usable = (F.col("name") != "") & (normalised_name(F.col("birth")) != "") & (F.col("birth") != J.NULL_TEXT)
    return rows.select("record", F.when(usable, F.col("name")).alias("name"), F.when(usable, F.col("birth")).alias("birth"))


def _links(identities: DataFrame) -> DataFrame:
    """``(a, b)`` between identities ``(node, name, birth)`` whose names are one character apart, enough to connect all of them.

    Names that are equal once the character at one place is left out differ in
    that character alone; each links to the first of them.  A name that equals
    another one with a character left out links to that.  So no pairs are tried.
    """
    place = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place")
    without = F.concat(F.expr("substr(name, 1, place - 1)"), F.expr("substr(name, place + 1)"))
    shorter = identities.select("node", "name", "birth", place).select("node", "birth", "place", without.alias("name"))
    replaced = shorter.select("node", F.min("node").over(Window.partitionBy("birth", "name", "place")).alias("other"))
    removed = shorter.join(identities.withColumnRenamed("node", "other"), ["birth", "name"]).select("node", "other")
    one_way = replaced.unionByName(removed).filter(F.col("node") != F.col("other"))
    return one_way.select(F.explode(F.array(
        F.struct(F.col("node").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("node").alias("b"))
    )).alias("link")).select("link.*").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, first)`` for every node of the two-way ``links`` ``(a, b)``: the smallest node that it is connected with.

    In each round a node takes the smallest node known to its neighbours, then the
    one known to that node, so a chain is covered in a number of rounds that grows
    with the logarithm of its length.  Every round is written.
    """
    known = written(links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("first")), "connected")
    while True:
        near = links.join(known, F.col("b") == F.col("node")).groupBy("a").agg(F.min("first").alias("near"))
        nearer = written(
            known.join(near, F.col("node") == F.col("a")).select("node", "first", F.least("first", "near").alias("next")), "connected"
        )
        of_next = nearer.select(F.col("node").alias("next"), F.col("next").alias("after"))
        jumped = written(
            nearer.join(of_next, "next").select("node", "after", (F.col("after") != F.col("first")).alias("changed")), "connected"
        )
        known = jumped.select("node", F.col("after").alias("first"))
        if jumped.filter("changed").isEmpty():
            return known


def link_people(patients: DataFrame) -> DataFrame:
    """Every Patient record ``(tenant_id, id)`` with the first record of its person and that person's numbers.

    ``patients``: ``(tenant_id, id, resource)``, one row for each tenant and id.
    Records match if their birth dates are the same text and their names differ by at most one character
    added, left out or replaced, whatever their case and spacing; a person is all
    records joined by matches.  A record without a name or birth date stays alone.
    Returns ``(tenant_id, id, person_tenant, person_id, n_records, n_tenants)``.
    """
    records = written(_identity(patients), "patient-identities")
    identities = written(
        records.filter(F.col("name").isNotNull()).groupBy("name", "birth").agg(F.min("record").alias("node")), "identities"
    )
    people = identities.join(connected(written(_links(identities), "identity-links")), "node", "left").select(
        "name", "birth", F.coalesce("first", "node").alias("person")
    )
    found = written(
        records.join(written(people, "people"), ["name", "birth"], "left").select(
            "record", F.coalesce("person", "record").alias("person")),
        "people-records",
    )
    sizes = found.groupBy("person", "record.tenant_id").agg(F.count(F.lit(1)).alias("n")).groupBy("person").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_tenants")
    )
    return found.join(written(sizes, "people-sizes"), "person").select(
        "record.tenant_id", "record.id", F.col("person.tenant_id").alias("person_tenant"), F.col("person.id").alias("person_id"),
        "n_records", "n_tenants",
    )
