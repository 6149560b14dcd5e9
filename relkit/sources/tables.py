"""Read the service's tables from a folder of Parquet files with their declared types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from relkit.domain import TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table.  Domain tables are read with their declared schema: a file with
    other types fails, a column that is missing or renamed reads as NULL.  Other
    tables use the file's own schema.  Column pruning and filters reach the
    Parquet scan through Catalyst."""
    path = table_path(base, name)
    spec = TABLES.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(path)


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
