"""Search an index that is built in parts: every block of queries meets every part."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relkit.llm.vectors import finite_vectors
from relkit.session import ship_package
from relkit.sources.store import write_and_read


def one_per_id(rows: DataFrame, *further: str) -> DataFrame:
    """(vec_id, vector, dims, *further) of complete vectors that are not empty; of rows that
    share a vec_id, the least by these columns."""
    given = ["vec_id", "embedding", *further]
    usable = rows.select(*given).dropna(subset=["vec_id", *further]).where(F.size("embedding") > 0)
    found = finite_vectors(usable).select("vec_id", "vector", "dims") if not further else finite_vectors(
        usable.withColumn("vec_id", F.struct("vec_id", *further))).select("vec_id.*", "vector", "dims")
    return (found.groupBy("vec_id").agg(F.min(F.struct("vector", "dims", *further)).alias("row"))
            .select("vec_id", "row.*"))


def search_shards(spark: SparkSession, rows: DataFrame, queries: DataFrame, build: Callable[[pa.Table], pa.Table],
                  index_schema: str, search: Callable[[pa.Table, pa.Table], pa.Table], found_schema: str,
                  least_shards: int = 8, shard_values: int = 4_000_000, block_values: int = 1_000_000) -> DataFrame:
    """What ``search`` finds for each block of queries in each shard's index.

    rows and queries have the columns vector and dims; only vectors of equal length meet.
    ``build`` turns a shard's rows into one row of ``index_schema``.  A shard holds about
    ``shard_values`` components and a block ``block_values``, so no task's memory grows with
    the table.  Rows are dealt by their vectors, so equal ones meet in one shard."""
    ship_package(spark)
    values = lambda table: table.agg(F.coalesce(F.sum("dims"), F.lit(0))).first()[0]
    shards, blocks = max(least_shards, -(-values(rows) // shard_values)), max(1, -(-values(queries) // block_values))
    deal = lambda parts, salt: F.pmod(F.xxhash64("vector", F.lit(salt)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    nothing = to_arrow_schema(StructType.fromDDL(found_schema)).empty_table()

    def indexed(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        built = build(table)
        return built.add_column(0, "shard", table["shard"][:1]).add_column(0, "dims", table["dims"][:1])

    def found(index: pa.Table, block: pa.Table) -> pa.Table:
        if not len(index) or not len(block):
            return nothing
        return search(index.combine_chunks(), block.combine_chunks())

    index = write_and_read(spark, rows.withColumn("shard", deal(shards, 1)).groupBy("dims", "shard")
                           .applyInArrow(indexed, f"dims int, shard int, {index_schema}"), "shard-index")
    left = index.withColumn("block", each(blocks))
    right = queries.withColumn("block", deal(blocks, 2)).withColumn("shard", each(shards))
    right = right.toDF(*right.columns)  # columns of its own, though both sides may come from one table
    cell = ["dims", "shard", "block"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(found, found_schema)
