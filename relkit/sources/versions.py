"""A table kept as versions, each a list of folders with data.

An append writes new data to a folder of its own and then adds a version that also names it.
That one row is what readers look for, so they see all of an append or nothing of it, and
keep what they have opened.  Appends to one table must not run at the same time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.store import write_new

VERSION = "number long, folders array<string>"


def create_table(spark: SparkSession, table: str, folders: list[str]) -> None:
    """Start the versioned table at the path ``table`` from existing folders of Parquet files."""
    _commit(spark, table, 1, folders)


def append(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Add rows to the table as its next version, whose number is returned."""
    number, folders = latest_version(spark, table)
    folder = write_new(spark, rows, "appended")
    _commit(spark, table, number + 1, [*folders, folder])
    return number + 1


def open_table(spark: SparkSession, table: str, schema, version: int | None = None) -> DataFrame:
    """The rows of the latest version, or of an earlier one."""
    return spark.read.schema(schema).parquet(*latest_version(spark, table, version)[1])


def latest_version(spark: SparkSession, table: str, until: int | None = None) -> tuple[int, list[str]]:
    versions = spark.read.schema(VERSION).parquet(f"{table}/*")
    found = (versions if until is None else versions.where(F.col("number") <= until)).orderBy(F.desc("number")).first()
    if found is None:
        raise ValueError(f"{table} has no version")
    return found["number"], list(found["folders"])


def _commit(spark: SparkSession, table: str, number: int, folders: list[str]) -> None:
    row = spark.createDataFrame([(number, folders)], VERSION).coalesce(1)
    row.write.mode("errorifexists").parquet(f"{table}/version-{number}-{uuid.uuid4().hex}")
