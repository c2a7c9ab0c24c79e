"""Laws that hold whatever the data, and edge cases on small rows built here."""

from __future__ import annotations

import glob
import json
import math
import tempfile
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from clinigrid.functions import vectors as V
from clinigrid.operators import clinical, fhir, history, ingest, payloads, quality
from clinigrid.operators.ordered import scan_in_order
from clinigrid.plans import hospital, retrieval
from clinigrid.sources.store import compact_store, read_store, write_resources
from clinigrid.sources.tables import read_labs, read_patients, read_visits
from table_checks import data_dir


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="module")
def medium() -> str:
    return f"{data_dir()}/sf0.01"


def test_mapped_plus_rejected_is_input(spark, small):
    patients = read_patients(spark, small)
    accepted, rejected = fhir.split_rejects(fhir.fhir_patient(patients))
    assert accepted.count() + rejected.count() == patients.count()
    shuffled = patients.select("date_of_birth", "gender", F.lit(1).alias("extra"), "full_name", "patient_id")
    assert _sorted(fhir.as_json(fhir.fhir_patient(shuffled))) == _sorted(fhir.as_json(fhir.fhir_patient(patients)))


def test_search_equals_join_for_one_question(spark, medium):
    search = [tuple(r) for r in retrieval.similarity_search(spark, medium).collect()]
    first = retrieval.question_vectors(spark, medium).agg(F.min("question_id")).first()[0]
    joined = retrieval.similarity_join(spark, medium).filter(F.col("question_id") == first)
    assert sorted((r[0], r[1], r[2], r[4]) for r in search) == sorted(
        (r.rank, r.tenant_id, r.id, r.distance) for r in joined.collect())


def test_serial_ids_are_gap_free(spark, medium):
    qs = retrieval.questions(spark, medium).repartition(5)
    out = quality.assign_serial_ids(qs, ["asked_at", "question_id"], buckets=6)
    ids = sorted(r.serial_id for r in out.collect())
    assert ids == list(range(1, qs.count() + 1))


def test_load_refuses_another_encoder(spark, medium):
    with pytest.raises(ValueError, match="enc-hash-384-v0"):
        retrieval.load_vector_table(spark, medium)


def test_hashing_encoder_laws(spark):
    rows = spark.createDataFrame(
        [(1, "Blood pressure HIGH"), (2, "high, blood... PRESSURE!"), (3, "?!"), (4, None), (5, "")],
        "k int, t string",
    )
    out = {r.k: r.e for r in rows.select("k", V.normalise(V.bucket_counts(F.col("t"))).alias("e")).collect()}
    assert out[1] == out[2]
    assert out[3] == [0.0] * V.HASH_DIM and out[5] == [0.0] * V.HASH_DIM
    assert out[4] is None
    assert abs(sum(x * x for x in out[1]) - 1.0) < 1e-6


def test_payload_reasons(spark):
    # Payloads made up for the test, one per reject reason and accepted id kind.
    cases = [
        ('{"id":"a1","resourceType":"Patient"}', "a1", None),
        ('{"id":9}', "9", None),
        ('{"id":"x","name":[{"text":"a","text":"b"}]}', None, "malformed_json"),
        ('{"id":"x"', None, "malformed_json"),
        ("", None, "malformed_json"),
        ("[1]", None, "not_object"),
        ("null", None, "not_object"),
        ('{"resourceType":"Patient"}', None, "missing_id"),
        ('{"id":null}', None, "bad_id"),
        ('{"id":true}', None, "bad_id"),
        ('{"id":{"v":1}}', None, "bad_id"),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(cases)], "seq long, payload string")
    got = {r.seq: (r.id, r.reason) for r in payloads.validate_payloads(df).collect()}
    assert got == {i: (want_id, reason) for i, (_, want_id, reason) in enumerate(cases)}


def _brute_force_reason(payload: str):
    """Python statement of the payload rules: (id, reason)."""
    import json

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def not_json(name):
        raise ValueError(f"{name} is not JSON")

    try:
        value = json.loads(payload, object_pairs_hook=no_repeats, parse_constant=not_json)
    except ValueError:
        return None, "malformed_json"
    if not isinstance(value, dict):
        return None, "not_object"
    if "id" not in value:
        return None, "missing_id"
    ident = value["id"]
    if isinstance(ident, bool) or not isinstance(ident, (str, int)):
        return None, "bad_id"
    return str(ident), None


def test_payload_checks_equal_brute_force(spark):
    import json

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=6))
    values = st.recursive(scalars, lambda inner: st.one_of(
        st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["id", "a", "b"]), inner, max_size=3)), max_leaves=6)

    def render(obj, repeat):
        text = json.dumps(obj, separators=(",", ":"), ensure_ascii=False)
        if repeat and isinstance(obj, dict) and obj:
            key = next(iter(obj))
            text = text[:-1] + "," + json.dumps(key) + ":0}"
        return text

    payload_texts = st.one_of(
        st.tuples(st.dictionaries(st.sampled_from(["id", "name", "x"]), values, max_size=3), st.booleans()).map(
            lambda t: render(*t)),
        values.map(lambda v: render(v, False)),
        st.text(max_size=8),
    )

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(payload_texts, min_size=20, max_size=60))
    def check(batch):
        df = spark.createDataFrame(list(enumerate(batch)), "seq long, payload string")
        got = {r.seq: (r.id, r.reason) for r in payloads.validate_payloads(df).collect()}
        assert got == {i: _brute_force_reason(p) for i, p in enumerate(batch)}

    check()


def test_model_encoder_equals_direct_call(spark, small):

    out = retrieval.embed_texts_model(spark, small).filter(F.col("kind") == "question")
    texts = {str(r.question_id): r.question for r in retrieval.questions(spark, small).collect()}
    encode = retrieval.trigram_encoder()()
    for row in out.collect():
        if texts[row.key] is None:
            assert row.embedding is None
            continue
        want = encode(np.array([texts[row.key]], dtype=object))[0]
        assert np.allclose(np.asarray(row.embedding, dtype=np.float64), want, atol=1e-6)


def test_answers_are_first_context_line_or_fallback(spark, small):
    rows = retrieval.answer_questions(spark, small).collect()
    assert len(rows) == retrieval.question_vectors(spark, small).count()
    for r in rows:
        assert r.answer == (r.context.split("\n", 1)[0] if r.context else "Not available in hospital data")
        assert "\nContext:\n" + r.context + "\n\nQuestion:\n" in r.prompt


def test_payload_must_be_one_json_value_and_numeric_ids_stay_as_written(spark):
    # Payloads made up for this test.
    texts = {
        '{"id":"a"} x': (None, "malformed_json"), '{"id":"a"}{"id":"b"}': (None, "malformed_json"),
        '{"id":"a"},{"id":"b"}': (None, "malformed_json"), '{"id":"a"}}': (None, "malformed_json"),
        '{"id":1.0}': ("1.0", None), '{"x":{"id":2},"id": 1.50 }': ("1.50", None), '{"id":1e2}': ("1e2", None),
        '{"id":-7}': ("-7", None), ' {"id":"1.0"} ': ("1.0", None),
        '{"link":{"id":1.0},"id":1}': ("1", None), '{"a":"\\"id\\": 2.0","id":2}': ("2", None),
        '{"x":{"id":12345678901234567890},"id":12345678901234567891}': ("12345678901234567891", None),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    assert {r.payload: (r.id, r.reason) for r in payloads.validate_payloads(rows).collect()} == texts


def test_generator_is_built_once_per_worker():
    from clinigrid.operators.answering import load_once

    built = []
    factory = lambda: built.append(1) or (lambda prompts, limit: prompts)
    assert load_once("one", factory) is load_once("one", factory) and len(built) == 1
    load_once("two", factory)
    assert len(built) == 2


def test_unwritten_store_reads_empty(spark):
    empty = read_store(spark, f"{_folder()}/never-written", "patient", "h-0001")
    assert empty.count() == 0 and empty.columns == ["resource_type", "id", "tenant_id", "resource"]


def _sequential_receipts(rows, stored):
    """Brute-force statement of first write wins: arrivals applied one at a time in seq order."""
    holders = {(t, i): tenant for t, i, tenant in stored}
    out = []
    for seq, route, tenant, payload in sorted(rows, key=lambda r: r[0]):
        ident, reason = _brute_force_reason(payload)
        if route not in ("patient", "encounter", "observation"):
            ident, reason = None, "unknown_type"
        if reason is not None:
            out.append((seq, route, tenant, None, reason))
        elif (route, ident) not in holders:
            holders[(route, ident)] = tenant
            out.append((seq, route, tenant, ident, "inserted"))
        else:
            status = "duplicate" if holders[(route, ident)] == tenant else "tenant_collision"
            out.append((seq, route, tenant, ident, status))
    return out


def test_hot_key_receipts_equal_sequential_ingest(spark):
    import json
    from collections import Counter

    # Arrivals made up for the test: a third of them resend one patient id from three hospitals.
    rows = [(i + 1, "patient", f"h-{i % 3}", json.dumps({"id": "hot", "n": i})) for i in range(100)]
    rows += [(101 + i, ["patient", "encounter", "Patient"][i % 3], f"h-{i % 4}", json.dumps({"id": i % 50}))
             for i in range(200)]
    rows += [(301, "patient", "h-9", '{"id":"x"'), (302, "observation", "h-9", "[1]"),
             (303, "encounter", "h-9", '{"id":"1","id":"2"}'), (304, "patient", "h-9 ", '{"id":7}'),
             rows[150], rows[0]]
    stored = [("patient", "7", "h-1"), ("encounter", "3", "h-3")]
    arrivals_df = spark.createDataFrame(rows, "seq long, resource_type string, tenant_id string, payload string")
    stored_df = spark.createDataFrame(stored, "resource_type string, id string, tenant_id string")
    weighted = ingest.weighted_receipts(ingest.arrival_submissions(arrivals_df), stored_df)
    got = Counter(tuple(r) for r in ingest.expand_receipts(weighted).collect())
    assert got == Counter(_sequential_receipts(rows, stored))


def test_text_typed_extract_reports_every_broken_rule(spark):
    # Rows made up for the test: a patients extract that arrived as text.
    rows = [
        ("1", "Ann Lee", "female", "1990-01-02"),
        ("2x", "Bo", "male", "1990-13-01"),
        ("3", "N" * 101, "unspecified!", None),
        (None, None, None, "not a date"),
        ("4", "Ĳsbrand Ünal" * 9, "F", "2001-02-29"),
    ]
    df = spark.createDataFrame(rows, "patient_id string, full_name string, gender string, date_of_birth string")
    found = quality.check_column_types(
        df, "patients", "patient_id", {"full_name": 100, "gender": 10}, ("patient_id",), ("date_of_birth",))
    from collections import Counter

    got = Counter((r.key_value, r.column_name, r.reason) for r in found.collect())
    assert got == Counter([
        (None, "patient_id", "not_int"), (None, "date_of_birth", "not_date"),
        (3, "full_name", "too_long"), (3, "gender", "too_long"),
        (None, "date_of_birth", "not_date"), (4, "full_name", "too_long"), (4, "date_of_birth", "not_date"),
    ])


def test_store_keeps_awkward_tenant_ids_exactly(spark):
    from clinigrid.sources.store import write_resources

    # Envelopes made up for the test, with tenant ids that are awkward as directory names.
    tenants = ["007", "0070", "h-0001", "H-0001", "h-0001 ", "", "a/b", "ζ-ward", "x=y"]
    rows = [("patient", str(i), t, '{"id":"%d"}' % i) for i, t in enumerate(tenants)]
    folder = f"{_folder()}/store"
    write_resources(spark.createDataFrame(rows, "resource_type string, id string, tenant_id string, resource string"), folder)
    assert _sorted(read_store(spark, folder)) == sorted(rows)
    for i, t in enumerate(tenants):
        assert [tuple(r) for r in read_store(spark, folder, "patient", t).collect()] == [rows[i]]


def test_sync_quarantines_patients_without_gender(spark):
    # Hospital rows made up for the test, two of them without gender.
    patients = spark.createDataFrame(
        [(1, "Ann Lee", "F", None), (2, None, None, None), (3, "Bo", " Male", None), (4, "Cy", None, None)],
        "patient_id long, full_name string, gender string, date_of_birth date")
    visits = spark.createDataFrame([], "visit_id long, patient_id long, visit_date date, doctor_name string, diagnosis string")
    labs = spark.createDataFrame([], "lab_id long, patient_id long, test_name string, test_result string, test_date date")
    run = _folder()
    receipts = hospital.sync_hospital(spark, patients, visits, labs, f"{run}/store", f"{run}/staging")
    assert {(r.id, r.status) for r in receipts.collect()} == {
        ("1", "inserted"), ("2", "null_gender"), ("3", "inserted"), ("4", "null_gender")}
    quarantine = spark.read.parquet(f"{run}/staging/quarantine")
    assert sorted((r.seq, r.reason) for r in quarantine.collect()) == [(2, "null_gender"), (4, "null_gender")]
    assert {r.seq: json.loads(r.payload) for r in quarantine.collect()}[4] == {
        "patient_id": 4, "full_name": "Cy", "gender": None, "date_of_birth": None}
    stored = read_store(spark, f"{run}/store")
    assert sorted(r.id for r in stored.collect()) == ["1", "3"]


def test_extract_writes_each_resource_once(spark, small):
    mapped = hospital.mapped_hospital(read_patients(spark, small), read_visits(spark, small), read_labs(spark, small))
    out = _folder()
    hospital.write_hospital_resources(mapped, out)
    assert {path.rsplit("/", 1)[1] for path in glob.glob(f"{out}/*")} == {"patient", "encounter", "observation", "rejects"}
    n = sum(spark.read.text(f"{out}/{name}").count() for name in ("patient", "encounter", "observation", "rejects"))
    assert n == mapped.count()


def test_key_holders_carry_no_resource_text(spark):
    # Submissions made up for the test; two rows differ in their text only.
    rows = [(1, "patient", "h", "7", "b" * 9000), (1, "patient", "h", "7", "a" * 9000), (2, "patient", "h", "7", "c" * 9000)]
    submissions = spark.createDataFrame(
        [(*row, None, 1) for row in rows],
        "seq long, resource_type string, tenant_id string, id string, resource string, reason string, copies long")
    stored = submissions.select("resource_type", "id", "tenant_id").limit(0)
    (holder,) = ingest.key_holders(submissions, stored).collect()
    assert max(len(value) for value in holder if isinstance(value, (str, bytes, bytearray))) <= 16
    receipts = ingest.weighted_receipts(submissions, stored).collect()
    assert sorted((r.seq, r.status, (r.resource or "")[:1]) for r in receipts) == [
        (1, "duplicate", ""), (1, "inserted", "a"), (2, "duplicate", "")]


def test_texts_are_compared_only_where_a_key_repeats(spark):
    # Submissions made up for the test; key 8 comes once, key 7 twice.
    rows = [(1, "patient", "h", "7", "b"), (1, "patient", "h", "7", "a"), (2, "patient", "h", "8", "c")]
    submissions = spark.createDataFrame(
        [(*row, None, 1) for row in rows],
        "seq long, resource_type string, tenant_id string, id string, resource string, reason string, copies long")
    stored = submissions.select("resource_type", "id", "tenant_id").limit(0)
    assert {r.id: r.win_digest is None for r in ingest.key_holders(submissions, stored).collect()} == {"7": False, "8": True}
    receipts = ingest.weighted_receipts(submissions, stored).collect()
    assert sorted((r.id, r.status, r.resource or "") for r in receipts) == [
        ("7", "duplicate", ""), ("7", "inserted", "a"), ("8", "inserted", "c")]


def test_repeat_rows_counts_exactly(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1023), ("d", 1024), ("e", 1025), ("f", 5000)], "k string, n long")
    got = {r.k: r.c for r in ingest.repeat_rows(df).groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {"b": 1, "c": 1023, "d": 1024, "e": 1025, "f": 5000}


def test_ordered_scan_equals_brute_force_over_range_borders(spark):
    # Made-up rows; one group holds most of them and a NULL group some.
    rows = [(None if i % 11 == 0 else 7 if i % 3 else i % 5, i, None if i % 4 else f"v{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "ref int, at int, value string").repartition(5)
    got = scan_in_order(df, ["ref"], [F.col("at").desc()], "n", ["value"], ["at"], ["value"])
    assert got.columns == ["ref", "at", "value", "n", "previous_value", "following_at", "latest_value"]
    want = []
    for ref in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == ref), key=lambda r: -r[1])
        latest = None
        for i, row in enumerate(group):
            latest = row[2] or latest
            want.append((*row, i + 1, group[i - 1][2] if i else None, group[i + 1][1] if i + 1 < len(group) else None, latest))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_a_body_that_returns_is_a_new_version(spark):
    # Resources made up for the test: a stored one, redelivered, changed and changed back.
    sent = [(1, "A"), (2, "B"), (2, "B"), (3, "B"), (5, "A")]
    accepted = spark.createDataFrame([("patient", "h", "1", *s) for s in sent], "resource_type string, tenant_id string, id string, seq long, resource string")
    stored = spark.createDataFrame([("patient", "h", "1", "A"), ("patient", None, "1", None)], "resource_type string, tenant_id string, id string, resource string")
    got = history.resource_history(accepted, stored).orderBy("tenant_id", "version").collect()
    assert [tuple(r)[1:] for r in got] == [(None, "1", 1, None, None, None), ("h", "1", 1, None, 2, "A"), ("h", "1", 2, 2, 5, "B"), ("h", "1", 3, 5, None, "A")]


def test_records_are_linked_to_the_patient_they_name(spark):
    # Resources made up for the test.
    record = lambda ref: json.dumps({"subject": {"reference": ref}, "valueString": 7})
    store = [("patient", "7", "a", '{"name":[{"text":"Ann"}]}'), ("patient", "8", "b", '{"name":[{"text":"Bo"}]}'),
             ("patient", "9", None, "{}"), ("patient", "None", "a", "{}")]
    cases = {
        record("Patient/7"): ("7", "own_patient", "Ann"), record("Patient/8"): ("8", "other_tenant", "Unknown"),
        record("Patient/9"): ("9", "other_tenant", "Unknown"), record("Patient/07"): ("07", "unknown_patient", "Unknown"),
        record("Patient/"): ("", "unknown_patient", "Unknown"), record("Patient/None"): (None, "no_patient", "Unknown"),
        record("patient/7"): (None, "no_patient", "Unknown"), record(7): (None, "no_patient", "Unknown"),
        '{"subject":"Patient/7"}': (None, "no_patient", "Unknown"), '{"subject":{"reference":"Patient/7"},"a":1,"a":2}': (None, "no_patient", None),
        "[1]": (None, "no_patient", None), None: (None, "no_patient", None),
    }
    rows = store + [("observation", str(i), "a", resource) for i, resource in enumerate(cases)]
    rows += [("encounter", str(i), "a", record("Patient/7")) for i in range(50)]
    df = spark.createDataFrame(rows, "resource_type string, id string, tenant_id string, resource string")
    linked = clinical.link_records_to_patients(df).collect()
    docs, rejects = clinical.render_clinical_records(df)
    names = {(r.resource_type, r.id): r.text.split("\n")[0][len("Patient Name: "):] for r in docs.collect()}
    assert len(linked) == len(rows) - len(store) and rejects.count() == 3
    for r in linked:
        name = names.get((r.resource_type, r.id))
        assert (r.patient_id, r.status, name) == (("7", "own_patient", "Ann") if r.resource_type == "encounter" else cases[r.resource])


def _append_in_small_files(spark, store, rows, times):
    for i in range(times):
        write_resources(rows.filter(F.pmod(F.xxhash64("id"), F.lit(times)) == i), store)
