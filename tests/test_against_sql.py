"""Every job with a stated result equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from clinigrid.plans import  quality, quality_sql, research
from table_checks import assert_same_rows, duck


def test_schema_columns_sorted(spark, tables):
    assert_same_rows(quality.schema_columns(spark, tables), duck(tables), quality_sql.SCHEMA_COLUMNS_SQL, ordered=True)


def test_research_extract(spark, tables):
    con = duck(tables)
    con.execute("SET VARIABLE secret = 'made up for the test'")
    assert_same_rows(research.release_research_extract(spark, tables, "made up for the test"), con, research.RESEARCH_EXTRACT_SQL)
