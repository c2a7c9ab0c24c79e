"""The source database's column catalog: columns of one schema, and one column list per table.

The catalog arrives as rows ``(table_schema, table_name, column_name,
data_type, ordinal_position, ...)``, as a database's information schema
lists them.  :func:`catalog_from_jdbc` reads that listing from a live
PostgreSQL-style source; :func:`catalog_from_frames` builds it from
DataFrames when the tables are files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog query pushed to the source database.
INFORMATION_SCHEMA_QUERY = (
    "SELECT table_schema, table_name, column_name, data_type, ordinal_position, is_nullable "
    "FROM information_schema.columns"
)


def catalog_from_jdbc(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """The source's column listing, read over JDBC."""
    return spark.read.jdbc(url, f"({INFORMATION_SCHEMA_QUERY}) AS catalog", properties=properties or {})


def catalog_from_frames(spark: SparkSession, tables: dict[str, DataFrame], schema: str = "public") -> DataFrame:
    """A column listing built from DataFrame schemas (Spark has no information schema for files)."""
    rows = [
        (schema, name, field.name, field.dataType.simpleString(), i + 1, "YES" if field.nullable else "NO")
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_schema string, table_name string, column_name string, data_type string, "
              "ordinal_position int, is_nullable string"
    )


def columns_of(catalog: DataFrame, schema: str = "public") -> DataFrame:
    """``(table_name, column_name, data_type, ordinal)`` of one schema, in no particular order."""
    return catalog.filter(F.col("table_schema") == F.lit(schema)).select(
        "table_name", "column_name", "data_type", F.col("ordinal_position").cast("int").alias("ordinal")
    )


def schema_columns(catalog: DataFrame, schema: str = "public") -> DataFrame:
    """``(table_name, column_name, data_type, ordinal)`` of one schema, sorted by table and ordinal."""
    return columns_of(catalog, schema).orderBy("table_name", "ordinal")


def schema_by_table(columns: DataFrame) -> DataFrame:
    """``(table_name, columns)``: the table's ``{column, type}`` list in ordinal order."""
    return columns.groupBy("table_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "data_type"))),
            lambda c: F.struct(c["column_name"].alias("column"), c["data_type"].alias("type")),
        ).alias("columns")
    )
