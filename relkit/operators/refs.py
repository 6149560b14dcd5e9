"""Reference checks that do not shuffle the child table.

A child table (visit, the largest, with one class holding a large share of
rows) is reduced to the distinct values of its reference column; map-side
partial aggregation makes that cheap even for a hot value.  Only those values
are anti-joined with the parent keys, giving the values that name no parent,
which are few.  They are written first: so their size is known before the child
rows are matched against them, and the big table is never shuffled on its skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.sources.store import write_and_read


def unknown_values(child: DataFrame, column: str, parent_ids: DataFrame, parent_col: str = "id") -> DataFrame:
    """(_v) the distinct non-NULL values of ``child[column]`` found in no parent row."""
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    parents = parent_ids.select(F.col(parent_col).alias("_p"))
    return values.join(parents, F.col("_v") == F.col("_p"), "left_anti")


def flag_known(child: DataFrame, column: str, parent_ids: DataFrame, flag: str) -> DataFrame:
    """``child`` with boolean ``flag``: false exactly where a non-NULL value of
    ``column`` names no parent row (NULL references count as known)."""
    unknown = write_and_read(child.sparkSession, unknown_values(child, column, parent_ids), "unknown-values")
    bad = unknown.select(F.col("_v").alias(f"_{flag}_v"), F.lit(True).alias(f"_{flag}_bad"))
    return (child.join(bad, F.col(column) == F.col(f"_{flag}_v"), "left")
            .withColumn(flag, ~F.coalesce(F.col(f"_{flag}_bad"), F.lit(False)))
            .drop(f"_{flag}_v", f"_{flag}_bad"))
