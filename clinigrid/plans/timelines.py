"""Jobs that put a hospital's visits and lab results in order, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinigrid.operators import timelines
from clinigrid.sources.tables import read_labs, read_patients, read_visits


def patient_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of a registered patient with its position in the patient's record."""
    return timelines.patient_timelines(
        read_patients(spark, tables_dir), read_visits(spark, tables_dir), read_labs(spark, tables_dir)
    )


def match_labs_to_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab result with the visit that it followed."""
    return timelines.match_labs_to_visits(read_visits(spark, tables_dir), read_labs(spark, tables_dir))


PATIENT_TIMELINES_SQL = """
WITH events AS (
    SELECT patient_id, 'visit' AS event_type, visit_id AS event_id, visit_date AS event_date,
           diagnosis AS title, doctor_name AS detail FROM visits
    UNION ALL
    SELECT patient_id, 'lab', lab_id, test_date, test_name, test_result FROM labs
)
SELECT patient_id, row_number() OVER timeline AS position, event_type, event_id, event_date, title, detail,
       event_date - lag(event_date) OVER timeline AS days_since_previous
FROM events
WHERE patient_id IN (SELECT patient_id FROM patients)
WINDOW timeline AS (PARTITION BY patient_id ORDER BY event_date NULLS LAST, event_type DESC, event_id)
"""

LABS_WITH_VISITS_SQL = """
SELECT l.lab_id, l.patient_id, v.visit_id, v.visit_date, v.diagnosis, l.test_date - v.visit_date AS days_after_visit
FROM labs l
LEFT JOIN LATERAL (
    SELECT visit_id, visit_date, diagnosis FROM visits
    WHERE patient_id = l.patient_id AND visit_date <= l.test_date
    ORDER BY visit_date DESC, visit_id DESC LIMIT 1
) v ON TRUE
"""
