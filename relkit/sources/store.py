"""Writing result tables to fresh locations in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relkit.session import new_path


def write_new(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder and return its path.  The folder is never
    one that is being read, and an existing folder is never overwritten."""
    path = new_path(spark, name)
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over the written files,
    which also cuts the lineage of long change chains."""
    path = write_new(spark, df, name)
    return spark.read.schema(df.schema).parquet(path)
