"""Bulk test-table generators.

Rows come from ``spark.range``, so generation is spread over the cluster with
no driver loop.  Random columns hash (seed, column, row number), so the same
parameters give the same rows on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.hashing import uniform_int
from relkit.functions.text import fixed_width_number
from relkit.operators.ids import number_rows

# The place document every generated class gets by default.
DEFAULT_PLACE = '{"street": "Linden Row", "house_num": 2}'


def last_id(table: DataFrame, column: str = "id") -> int:
    """The largest issued id, 0 for an empty table (one number to the driver)."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def _numbers(spark: SparkSession, n: int, partitions: int | None):
    return spark.range(1, n + 1, 1, partitions).withColumnRenamed("id", "i")


def gen_person(spark: SparkSession, n: int, start_id: int, width: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """n people with ids start_id+1..start_id+n and numbered text values
    'test_<column>_<i>'; a number wider than ``width`` digits shows as '#'
    marks.  The default width fits n, so logins and emails are unique."""
    width = width or len(str(n))
    num = fixed_width_number(F.col("i"), width)
    cols = ["education", "cv", "login", "password", "email"]
    return _numbers(spark, n, partitions).select(
        (F.col("i") + F.lit(int(start_id))).alias("id"),
        *[F.concat(F.lit(f"test_{c}_"), num).alias(c) for c in cols])


def gen_master_class(spark: SparkSession, n: int, start_id: int, seed: int, lectors: int = 10000,
                     max_price: int = 10000, place: str = DEFAULT_PLACE,
                     partitions: int | None = None) -> DataFrame:
    """n classes: subject 'test_subject_<i>', lector uniform in 1..lectors,
    price uniform in 1..max_price, the given place, spend false, no visitors."""
    return _numbers(spark, n, partitions).select(
        (F.col("i") + F.lit(int(start_id))).alias("id"),
        F.concat(F.lit("test_subject_"), F.col("i").cast("string")).alias("subject"),
        uniform_int(seed, "id_lector", "i", lectors).alias("id_lector"),
        F.lit(False).alias("spend"),
        F.lit(place).alias("place"),
        uniform_int(seed, "price", "i", max_price).cast("decimal(18,2)").alias("price"),
        F.lit(0).alias("visitors_count"))


def _look_up(spark: SparkSession, draws: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Replace the number in ``column``, counted from 1, by the id at that rank among ``ids``."""
    ranked = number_rows(spark, ids.select(F.col("id").alias("_id")), "_id", 1, id_col="_rank")
    return draws.join(ranked, draws[column] == ranked["_rank"]).drop(column, "_rank").withColumnRenamed("_id", column)


def gen_visit(spark: SparkSession, n: int, seed: int, master_class: DataFrame | None = None,
              person: DataFrame | None = None, classes: int | None = None, people: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """n visits with NULL address and independent uniform class and person.

    With ``classes`` / ``people`` given, that column is uniform in 1..k;
    otherwise it is uniform over the distinct ids of the given table: the ids
    are numbered consecutively once and the draws look up that number."""
    sizes, lookups = {}, {}
    for name, k, table in (("id_master_class", classes, master_class), ("id_person", people, person)):
        if k is None:
            lookups[name] = table.select("id").where(F.col("id").isNotNull()).distinct()
            k = lookups[name].count()
            if k == 0:
                return spark.createDataFrame([], "adress string, id_master_class long, id_person long")
        sizes[name] = int(k)
    visits = _numbers(spark, n, partitions).select(*[uniform_int(seed, name, "i", k).alias(name) for name, k in sizes.items()])
    for name, ids in lookups.items():
        visits = _look_up(spark, visits, ids, name)
    return visits.select(F.lit(None).cast("string").alias("adress"),
                         F.col("id_master_class").cast("long"), F.col("id_person").cast("long"))
