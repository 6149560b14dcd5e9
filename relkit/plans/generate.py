"""Bulk generators continuing after the ids already issued in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relkit.functions.text import fixed_width_number
from relkit.operators import generate as G
from relkit.sources.tables import read_table

DEFAULT_SEED = 20140101


def gen_person(spark: SparkSession, tables_dir: str, n: int = 100000, width: int | None = None,
               last_id: int | None = None) -> DataFrame:
    person = read_table(spark, tables_dir, "person")
    start = G.last_id(person) if last_id is None else last_id
    return G.gen_person(spark, n, start, width)


def gen_master_class(spark: SparkSession, tables_dir: str, n: int = 100000, lectors: int = 10000,
                     max_price: int = 10000, place: str = G.DEFAULT_PLACE, seed: int = DEFAULT_SEED,
                     last_id: int | None = None) -> DataFrame:
    mc = read_table(spark, tables_dir, "master_class")
    start = G.last_id(mc) if last_id is None else last_id
    return G.gen_master_class(spark, n, start, seed, lectors, max_price, place)


def gen_visit(spark: SparkSession, tables_dir: str, n: int = 1000000, seed: int = DEFAULT_SEED,
              classes: int | None = None, people: int | None = None) -> DataFrame:
    return G.gen_visit(spark, n, seed, read_table(spark, tables_dir, "master_class"),
                       read_table(spark, tables_dir, "person"), classes, people)


def format_number_column(spark: SparkSession, tables_dir: str, width: int = 5) -> DataFrame:
    person = read_table(spark, tables_dir, "person")
    return person.select("id", fixed_width_number("id", width).alias("label"))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------

FORMAT_NUMBER_COLUMN_SQL = """
SELECT id, CASE WHEN length(replace(CAST(id AS VARCHAR), '-', '')) <= 5 THEN CAST(id AS VARCHAR)
                ELSE '#####' END AS label FROM person"""
