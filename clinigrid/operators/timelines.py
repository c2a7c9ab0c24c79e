"""Visits and lab results of a patient in the order in which they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.operators.ordered import scan_in_order

VISIT = "visit"
LAB = "lab"


def clinical_events(visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Visits and lab results as events ``(patient_id, event_type, event_id, event_date, title, detail)``."""
    return visits.select(
        "patient_id", F.lit(VISIT).alias("event_type"), F.col("visit_id").alias("event_id"),
        F.col("visit_date").alias("event_date"), F.col("diagnosis").alias("title"), F.col("doctor_name").alias("detail"),
    ).unionByName(labs.select(
        "patient_id", F.lit(LAB).alias("event_type"), F.col("lab_id").alias("event_id"),
        F.col("test_date").alias("event_date"), F.col("test_name").alias("title"), F.col("test_result").alias("detail"),
    ))


def patient_timelines(patients: DataFrame, visits: DataFrame, labs: DataFrame) -> DataFrame:
    """Each registered patient's events with their ``position`` and ``days_since_previous``.

    Events are ordered by date (unknown dates last), visits before lab results,
    then by key.  Events of no or an unregistered patient belong to no timeline.
    """
    events = clinical_events(visits, labs).join(patients.select("patient_id"), "patient_id", "left_semi")
    order = [F.col("event_date").asc_nulls_last(), F.col("event_type").desc(), F.col("event_id").asc()]
    return scan_in_order(events, ["patient_id"], order, number="position", previous=["event_date"]).select(
        "patient_id", "position", "event_type", "event_id", "event_date", "title", "detail",
        F.datediff("event_date", "previous_event_date").alias("days_since_previous"),
    )


def match_labs_to_visits(visits: DataFrame, labs: DataFrame) -> DataFrame:
    """For every lab result the patient's latest visit on or before its date.

    ``(lab_id, patient_id, visit_id, visit_date, diagnosis, days_after_visit)``;
    of several visits on that date the one with the highest key counts.  Visits
    and lab results are merged in order, and each result takes the last visit
    before it, so no pairs of visits and results are formed.
    """
    visit = F.struct("visit_id", "visit_date", "diagnosis").alias("visit")
    known = visits.filter(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
    dated = F.col("patient_id").isNotNull() & F.col("test_date").isNotNull()
    no_visit = F.lit(None).cast(known.select(visit).schema["visit"].dataType).alias("visit")
    merged = known.select(
        "patient_id", F.col("visit_date").alias("on"), F.lit(None).cast("bigint").alias("lab_id"), visit
    ).unionByName(labs.filter(dated).select("patient_id", F.col("test_date").alias("on"), "lab_id", no_visit))
    order = [F.col("on").asc(), F.col("lab_id").asc_nulls_first(), F.col("visit.visit_id").asc()]
    matched = scan_in_order(merged, ["patient_id"], order, latest=["visit"]).filter(F.col("visit").isNull())
    undated = labs.filter(~dated).select("lab_id", "patient_id", F.lit(None).cast("date").alias("on"), no_visit)
    return matched.select("lab_id", "patient_id", "on", F.col("latest_visit").alias("visit")).unionByName(undated).select(
        "lab_id", "patient_id", "visit.visit_id", "visit.visit_date", "visit.diagnosis",
        F.datediff("on", "visit.visit_date").alias("days_after_visit"),
    )
