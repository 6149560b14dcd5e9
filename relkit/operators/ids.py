"""Consecutive ids in a given order, without a single-partition window.

``monotonically_increasing_id`` leaves gaps and a global ``row_number`` pulls
every row into one partition.  Here the rows are range-partitioned and sorted
on the order column, checkpointed to the shared folder so that a recomputation
after a lost executor cannot move rows between partitions, and each row's id
is its partition's offset plus its place within the partition.  Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.session import work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(spark: SparkSession, df: DataFrame, order_col: str, first_id: int,
                id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = first_id, first_id + 1, ... in ascending ``order_col``
    (which must be unique), the same however the input is split."""
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(order_col))
              .sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, cnt in counts:
        offsets.append((part, running))
        running += cnt
    if not offsets:
        return ranged.drop("_part", "_mid").withColumn(id_col, F.lit(None).cast("long"))
    off = spark.createDataFrame(offsets, "_part int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (ranged.join(F.broadcast(off), "_part")
            .withColumn(id_col, (F.lit(int(first_id)) + F.col("_offset") + local).cast("long"))
            .drop("_part", "_mid", "_offset"))
