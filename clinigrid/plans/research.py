"""The research release of a hospital's events, with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinigrid.operators import research
from clinigrid.sources.tables import read_labs, read_patients, read_visits


def release_research_extract(spark: SparkSession, tables_dir: str, secret: str) -> DataFrame:
    """Visits and lab results under pseudonyms made with ``secret``, for everyone who at least four others resemble."""
    return research.research_extract(
        read_patients(spark, tables_dir), read_visits(spark, tables_dir), read_labs(spark, tables_dir), secret
    )


#: Set the DuckDB variable ``secret`` before running it.
RESEARCH_EXTRACT_SQL = """
WITH events AS (
    SELECT patient_id, 'visit' AS event_type, visit_date AS event_date, diagnosis AS title, NULL AS result FROM visits
    UNION ALL
    SELECT patient_id, 'lab', test_date, test_name, test_result FROM labs
),
people AS (
    SELECT p.patient_id, COALESCE(trim(lower(p.gender)), '') AS gender, year(p.date_of_birth) AS born, e.first_date
    FROM patients p
    JOIN (SELECT patient_id, min(event_date) AS first_date FROM events GROUP BY patient_id) e USING (patient_id)
),
by_year AS (
    SELECT *, CAST(born AS VARCHAR) AS birth FROM people
    WHERE born IS NOT NULL QUALIFY count(*) OVER (PARTITION BY gender, born) >= 5
),
by_decade AS (
    SELECT *, CAST(born // 10 * 10 AS VARCHAR) || 's' AS birth FROM people ANTI JOIN by_year USING (patient_id)
    WHERE born IS NOT NULL QUALIFY count(*) OVER (PARTITION BY gender, born // 10) >= 5
),
by_gender AS (
    SELECT *, '' AS birth FROM people ANTI JOIN by_year USING (patient_id) ANTI JOIN by_decade USING (patient_id)
    QUALIFY count(*) OVER (PARTITION BY gender) >= 5
),
released AS (SELECT * FROM by_year UNION ALL SELECT * FROM by_decade UNION ALL SELECT * FROM by_gender)
SELECT sha256(getvariable('secret') || CAST(patient_id AS VARCHAR)) AS pseudonym, r.gender, r.birth, e.event_type,
       e.event_date - r.first_date AS day, e.title, e.result
FROM events e JOIN released r USING (patient_id)
"""
