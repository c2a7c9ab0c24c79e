"""Read the hospital and service tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` as stored, for operators that select their own columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def bind_columns(df: DataFrame, declared: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Extra or reordered source columns make no difference, and column pruning
    reaches the Parquet scan because only the declared columns are selected.
    """
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in declared])


def scan_patients(source: DataFrame) -> DataFrame:
    """All patient rows with the declared schema, bound by column name."""
    return bind_columns(source, schemas.PATIENTS)


def scan_visits(source: DataFrame) -> DataFrame:
    """All visit rows with the declared schema, bound by column name."""
    return bind_columns(source, schemas.VISITS)


def scan_labs(source: DataFrame) -> DataFrame:
    """All lab result rows with the declared schema, bound by column name."""
    return bind_columns(source, schemas.LABS)


def read_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_patients(read_table(spark, tables_dir, "patients"))


def read_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_visits(read_table(spark, tables_dir, "visits"))


def read_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_labs(read_table(spark, tables_dir, "labs"))
