"""Filtering large rows by a list of ids without moving them, while the list is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.store import write_and_read

#: A list of up to this many rows (some 100 MB as a hash table) is sent to every task;
#: a longer one is joined by a shuffle.
MOST_SENT = 2_000_000


def join_listed(spark: SparkSession, rows: DataFrame, listed: DataFrame, how: str,
                key: str | list[str] = "doc_id") -> DataFrame:
    """rows joined to ``listed`` on ``key``; the list is written once and its size checked."""
    listed = write_and_read(spark, listed, "listed")
    return rows.join(F.broadcast(listed) if listed.count() <= MOST_SENT else listed, key, how)
