"""Linked people, reconciliation and the research release on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from clinigrid.operators.people import link_people
from clinigrid.operators.reconciliation import reconcile
from clinigrid.operators.research import research_extract


def _patient(name, birth="1980-01-02"):
    return json.dumps({"name": [{"text": name}], "birthDate": birth}, ensure_ascii=False)


def test_people_are_linked_over_slips_in_their_names(spark):
    rows = [
        ("h-1", "1", _patient("Anna Berg")), ("h-2", "1", _patient("ANA  BERG ")), ("h-2", "2", _patient("Ana Borg")),
        (None, "9", _patient("Ana Bord")), ("h-1", "2", _patient("Anna Berg", "1980-01-03")), ("h-1", "3", _patient("Inge Berg")),
        ("h-1", "4", _patient(None)), ("h-1", "5", _patient(" ")), ("h-1", "6", _patient("Anna Berg", "None")),
        ("h-1", "7", None), ("h-1", "8", "[1]"), ("h-1", "9", _patient("Ünal")), ("h-3", "1", _patient("Unal")),
    ]
    df = spark.createDataFrame(rows, "tenant_id string, id string, resource string")
    got = {(r.tenant_id, r.id): tuple(r)[2:] for r in link_people(df).collect()}
    alone = {("h-1", i): ("h-1", i, 1, 1) for i in "2345678"}
    anna = {k: (None, "9", 4, 3) for k in (("h-1", "1"), ("h-2", "1"), ("h-2", "2"), (None, "9"))}
    assert got == alone | anna | {("h-1", "9"): ("h-1", "9", 2, 2), ("h-3", "1"): ("h-1", "9", 2, 2)}
    assert link_people(df.limit(0)).collect() == []


def test_reconciliation_tells_every_difference(spark):
    current = [
        ("1", '{"id":"1","a":[1,2],"b":null}', None), ("2", '{"id":"2","a":"x"}', None), ("3", '{"id":"3"}', None),
        ("4", '{"id":"4"}', None), ("5", None, "null_gender"), ("6", '{"id":"6"}', None),
    ]
    held = [
        ("1", ' {"b": null, "a": [1, 2], "id": "1"}'), ("2", '{"id":"2","a":"X","c":null}'), ("4", '{"id":"4","id":"4"}'),
        ("5", "{}"), ("6", None), ("7", "{}"),
    ]
    got = reconcile(
        spark.createDataFrame(current, "id string, resource string, reject_reason string").selectExpr("'patient' AS resource_type", "*"),
        spark.createDataFrame(held, "id string, resource string").selectExpr("'patient' AS resource_type", "*"),
    )
    assert {r.id: (r.status, r.changed_fields) for r in got.collect()} == {
        "1": ("same", None), "2": ("changed", ["a", "c"]), "3": ("missing", None), "4": ("unreadable", None),
        "5": ("null_gender", None), "6": ("unreadable", None), "7": ("gone", None),
    }


def test_released_people_hide_among_others(spark):
    births = ["1980"] * 3 + ["1981", "1982"] + ["1985"] * 2 + ["1990", "1991", None] + ["1970"]
    people = [(i, "x", "F" if i < 10 else "M", b and dt.date(int(b), 5, 1)) for i, b in enumerate(births)]
    day = dt.date(2020, 1, 10)
    visits = [(i, i, day, "Dr. A", "flu") for i in range(11)] + [(50, 0, None, None, None), (51, 99, day, None, None)]
    labs = [(1, 0, "pH", "7", dt.date(2020, 1, 8))]
    tables = (
        spark.createDataFrame(people, "patient_id long, full_name string, gender string, date_of_birth date"),
        spark.createDataFrame(visits, "visit_id long, patient_id long, visit_date date, doctor_name string, diagnosis string"),
        spark.createDataFrame(labs, "lab_id long, patient_id long, test_name string, test_result string, test_date date"),
    )
    released = research_extract(*tables, secret="made up", k=3)
    rows = released.collect()
    by_birth = {b: len({r.pseudonym for r in rows if r.birth == b}) for b in {r.birth for r in rows}}
    assert by_birth == {"1980": 3, "1980s": 4, "": 3} and {r.gender for r in rows} == {"f"} and len(rows) == 12
    first = next(r.pseudonym for r in rows if r.result == "7")
    assert {(r.event_type, r.day, r.title) for r in rows if r.pseudonym == first} == {("lab", 0, "pH"), ("visit", 2, "flu"), ("visit", None, None)}
    assert "made up" not in released._jdf.queryExecution().toString()
