"""Physical plans: projections stay shuffle-free and in the JVM, scans read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinigrid.operators import ingest, quality
from clinigrid.operators.ordered import scan_in_order
from clinigrid.plans import hospital, retrieval, store
from clinigrid.sources.store import read_store
from table_checks import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.mark.parametrize("job", [
    hospital.fhir_patients, hospital.fhir_encounters, hospital.fhir_observations,
    hospital.patient_envelopes, hospital.hospital_patient_text,
    retrieval.patient_fields, retrieval.render_patient_records,
])
def test_projections_have_no_shuffle_and_no_python(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_mapper_scan_reads_declared_columns_only(spark, tables):
    plan = _plan(hospital.fhir_observations(spark, tables))
    assert "ReadSchema: struct<lab_id:bigint,patient_id:bigint,test_name:string,test_result:string,test_date:date>" in plan


def test_tenant_read_prunes_partitions(spark, tables):
    folder = store.loaded_store(spark, tables)
    plan = _plan(read_store(spark, folder, "patient", "h-0003"))
    assert "PartitionFilters: [isnotnull(tenant" in plan and "(tenant#" in plan


def test_search_for_one_question_moves_no_vectors(spark, tables):
    plan = _plan(retrieval.similarity_search(spark, tables))
    assert "TakeOrderedAndProject" in plan and "hashpartitioning" not in plan and not any(node in plan for node in PYTHON_NODES)


def test_reading_some_tenants_prunes_and_keeps_their_rows(spark, tables):
    folder = store.loaded_store(spark, tables)
    everything = read_store(spark, folder)
    wanted = ["h-0003", "007", ""]
    some = read_store(spark, folder, tenant=wanted)
    assert "PartitionFilters: [" in _plan(some) and "tenant" in _plan(some).split("PartitionFilters: [", 1)[1][:200]
    assert sorted(tuple(r) for r in some.collect()) == sorted(
        tuple(r) for r in everything.filter(F.col("tenant_id").isin(*wanted)).collect())


@pytest.fixture
def splitting(spark):
    """Settings under which adaptive execution treats even a small hot key as too large for one task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10KB",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _hot(spark):
    """Made-up rows, nine in ten of which have key 7."""
    ids = spark.range(0, 40_000, numPartitions=8)
    return ids.select("id", F.when(F.col("id") % 10 > 0, F.lit(7)).otherwise(F.col("id")).cast("bigint").alias("ref"))


def _is_split(df) -> bool:
    df.collect()
    return "skew=true" in _plan(df)


def test_rows_of_a_hot_missing_reference_are_split(spark, splitting):
    parents = spark.range(100_000, 100_100).withColumnRenamed("id", "patient_id")
    orphans = quality.check_foreign_keys(_hot(spark), parents, "labs", "id", "ref", "patient_id")
    assert _is_split(orphans) and orphans.count() == 40_000


def test_receipts_of_a_hot_id_are_split(spark, splitting):
    submissions = _hot(spark).select(
        F.col("id").alias("seq"), F.lit("patient").alias("resource_type"), F.lit("h").alias("tenant_id"),
        F.col("ref").cast("string").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("resource"),
        F.lit(None).cast("string").alias("reason"), F.lit(1).cast("bigint").alias("copies"),
    )
    stored = submissions.select("resource_type", "id", "tenant_id").limit(0)
    receipts = ingest.weighted_receipts(submissions, stored)
    assert _is_split(receipts)
    assert {r.status: r.n for r in ingest.receipt_counts(receipts).collect()} == {"inserted": 4_001, "duplicate": 35_999}


def test_a_hot_group_is_scanned_in_several_tasks(spark, splitting):
    scanned = scan_in_order(_hot(spark), ["ref"], [F.col("id").asc()], number="n")
    tasks = scanned.filter("ref = 7").groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows")).collect()
    assert len(tasks) > 2 and max(t.rows for t in tasks) < 36_000 / 2
