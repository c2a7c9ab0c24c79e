"""Table folders for tests, and comparison of a job's rows with those of DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = (
    "patients", "visits", "labs", "arrivals", "stored_resources", "questions",
    "record_vectors", "question_vectors", "source_columns",
)


def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return folder.rstrip("/")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, json_text: bool):
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple((k, _norm(v, json_text)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, json_text) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 5)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if json_text and isinstance(value, str):
        try:
            return ("json", _norm(json.loads(value, object_pairs_hook=lambda kv: ("object", tuple(kv))), False))
        except ValueError:
            return value
    return value


def rows_of(values, columns, json_columns=()) -> Counter:
    return Counter(
        tuple(_norm(v, c in json_columns) for v, c in zip(row, columns)) for row in values
    )


def assert_same_rows(df, con, sql: str, json_columns=(), ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset of rows (or as a list with ``ordered``)."""
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want_columns = [d[0] for d in res.description]
    assert want_columns == columns, (want_columns, columns)
    want = res.fetchall()
    if ordered:
        assert [tuple(_norm(v, c in json_columns) for v, c in zip(r, columns)) for r in got] == [
            tuple(_norm(v, c in json_columns) for v, c in zip(r, columns)) for r in want
        ]
        return
    g, w = rows_of(got, columns, json_columns), rows_of(want, columns, json_columns)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
