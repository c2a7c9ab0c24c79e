"""Release of clinical events for research, without names, keys or dates."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.operators.timelines import LAB, clinical_events
from clinigrid.session import written

#: Fewest people that a released gender and birth must have in common.
K = 5


def pseudonym(key: F.Column, secret: str) -> F.Column:
    """Lower-case hexadecimal SHA-256 of ``secret`` followed by the key.

    The secret travels to the workers with the function.  As a literal it would
    be part of the plan, which ``explain`` and event logs write down.
    """

    @F.pandas_udf("string")
    def digest(keys: pd.Series) -> pd.Series:
        start = hashlib.sha256(secret.encode())

        def of(key: str) -> str:
            own = start.copy()
            own.update(key.encode())
            return own.hexdigest()

        return keys.map(of)

    return digest(key.cast("string"))


def coarsened_births(people: DataFrame, k: int = K) -> DataFrame:
    """``(gender, year, birth)``: how exactly the birth of people of a gender and year may be released.

    ``people`` has ``gender`` and ``year`` (null if unknown).  ``birth`` is the year
    where at least ``k`` people share it, else the decade where at least ``k`` of
    those left share that, else empty where at least ``k`` are left of the gender.
    Groups that stay smaller are missing: their people can't be released.  Only
    counts per gender and year are compared, never the people themselves.
    """
    decade = F.concat((F.floor(F.col("year") / 10) * 10).cast("string"), F.lit("s"))
    by_decade, by_gender = Window.partitionBy("gender", "decade"), Window.partitionBy("gender")
    by_year = F.col("year").isNotNull() & (F.col("n") >= k)
    left = F.when(~by_year, F.col("n")).otherwise(0)
    return (
        people.groupBy("gender", "year").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("decade", decade)
        .withColumn("in_decade", F.when(F.col("decade").isNotNull(), F.sum(left).over(by_decade)).otherwise(0))
        .withColumn("birth", F.when(by_year, F.col("year").cast("string")).when(F.col("in_decade") >= k, F.col("decade")))
        .withColumn("in_gender", F.sum(F.when(F.col("birth").isNull(), F.col("n"))).over(by_gender))
        .withColumn("birth", F.when(F.col("birth").isNull() & (F.col("in_gender") >= k), "").otherwise(F.col("birth")))
        .filter(F.col("birth").isNotNull())
        .select("gender", "year", "birth")
    )


def research_extract(patients: DataFrame, visits: DataFrame, labs: DataFrame, secret: str, k: int = K) -> DataFrame:
    """Events ``(pseudonym, gender, birth, event_type, day, title, result)`` of all people who can't be recognised.

    ``day`` counts from the person's first dated event.  At least ``k`` people share
    every gender and birth released; the others are withheld with all their events.
    Keep ``secret``: the same one gives a person the same pseudonym again.
    """
    events = clinical_events(visits, labs)
    first = events.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.min("event_date").alias("first_date"))
    gender = F.coalesce(F.trim(F.lower("gender")), F.lit(""))
    people = written(
        patients.select("patient_id", gender.alias("gender"), F.year("date_of_birth").alias("year")).join(first, "patient_id"),
        "research-people",
    )
    births = coarsened_births(people, k).withColumnRenamed("gender", "of_gender").withColumnRenamed("year", "of_year")
    same = (F.col("gender") == F.col("of_gender")) & F.col("year").eqNullSafe(F.col("of_year"))
    released = people.join(births, same).select(
        "patient_id", pseudonym(F.col("patient_id"), secret).alias("pseudonym"), "gender", "birth", "first_date"
    )
    return events.join(released, "patient_id").select(
        "pseudonym", "gender", "birth", "event_type", F.datediff("event_date", "first_date").alias("day"), "title",
        F.when(F.col("event_type") == LAB, F.col("detail")).alias("result"),
    )
