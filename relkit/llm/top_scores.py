"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores over blocks of dimensions.  First every part of
the table lists, for each query, its best rows by each partial score; the k-th best
total among them is a safe cutoff.  A row whose total reaches the cutoff must reach
the cutoff divided by the number of blocks in one block at least, so every part then
collects just those rows and resolves their scores exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.vectors import finite_vectors, matrix
from relkit.session import ship_package
from relkit.sources.store import write_and_read

BLOCKS = 2  # of dimensions
QUERIES_AT_ONCE = 256
EXACT_DOUBLE = 2**53


def _partials(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partial scores per block of dimensions; integers, exact in either type."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if largest < EXACT_DOUBLE else np.int64
    parts = zip(np.array_split(queries, BLOCKS, axis=1), np.array_split(rows, BLOCKS, axis=1), strict=True)
    return [q.astype(kind) @ r.astype(kind).T for q, r in parts]


def _best(order_by: np.ndarray, k: int) -> np.ndarray:
    """Column positions of the k largest entries of each row, in no order."""
    k = min(k, order_by.shape[1])
    return np.argpartition(-order_by, k - 1, axis=1)[:, :k]


def local_lists(query_ids, queries, row_ids, rows, k: int):
    """Totals of the rows that are among the k best of some block: (query, score)."""
    for a in range(0, len(queries), QUERIES_AT_ONCE):
        part = _partials(queries[a:a + QUERIES_AT_ONCE], rows)
        own = query_ids[a:a + QUERIES_AT_ONCE, None] == row_ids[None, :]
        total = sum(part)
        for i in range(len(total)):
            listed = np.unique(np.concatenate([_best(p[i:i + 1], k + 1)[0] for p in part]))
            scores = np.sort(total[i, listed[~own[i, listed]]])[::-1][:k].astype(np.int64)
            yield np.full(len(scores), query_ids[a + i]), scores


def above_cutoff(query_ids, queries, cutoffs, row_ids, rows, k: int):
    """The k best rows of this part that reach the cutoff: (query, row, score)."""
    for a in range(0, len(queries), QUERIES_AT_ONCE):
        block, least = queries[a:a + QUERIES_AT_ONCE], cutoffs[a:a + QUERIES_AT_ONCE]
        reach = np.zeros((len(block), len(rows)), bool)
        for part in _partials(block, rows):
            reach |= part >= (least / BLOCKS)[:, None]
        reach &= query_ids[a:a + QUERIES_AT_ONCE, None] != row_ids[None, :]
        for i in range(len(block)):
            found = np.flatnonzero(reach[i])
            score = rows[found] @ block[i]
            found, score = found[score >= least[i]], score[score >= least[i]]
            first = np.lexsort((row_ids[found], -score))[:k]
            yield np.full(len(first), query_ids[a + i]), row_ids[found[first]], score[first]


def _table(columns, names) -> pa.Table:
    columns = list(zip(*columns, strict=True)) or [[np.empty(0, np.int64)]] * len(names)
    return pa.table({n: pa.array(np.concatenate(c).astype(np.int64)) for n, c in zip(names, columns, strict=True)})


def top_scores(spark: SparkSession, embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64,
               part_rows: int = 8192, part_queries: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best partners of every query.

    Components are turned into floor(scale * x); the score is the integer inner
    product.  Queries are the rows whose vec_id is divisible by ``every``; all other
    rows are their candidates, ties going to the smaller vec_id.  Vectors that are
    null or hold null or non-finite components take no part; vectors of different
    lengths are not compared.  Further columns are ignored.  Rows without a vec_id take
    no part, and rows equal in vec_id and vector count once.

    Queries and rows are dealt into parts of bounded size, and each pair of parts is
    one group, so no task holds more than ``part_rows`` rows."""
    ship_package(spark)
    rows = write_and_read(spark, finite_vectors(embeddings.where("vec_id is not null")).select("vec_id", "dims", F.transform(
        "vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")).distinct(), "scaled-vectors")
    is_query = F.col("vec_id") % every == 0
    n, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    row_parts, query_parts = -(-n // part_rows) or 1, -(-n_queries // part_queries) or 1
    part = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    every_part = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    cell = ["dims", "query_part", "row_part"]
    right = rows.withColumn("row_part", part(row_parts, 1)).withColumn("query_part", every_part(query_parts))
    queries = rows.where(is_query)

    def in_cells(queries: DataFrame, work, schema: str) -> DataFrame:
        left = queries.withColumn("query_part", part(query_parts, 2)).withColumn("row_part", every_part(row_parts))
        left = left.toDF(*left.columns)  # columns of its own, though both sides come from one table
        return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(work, schema)

    def gather(q: pa.Table, r: pa.Table) -> pa.Table:
        found = local_lists(q["vec_id"].to_numpy(), matrix(q["vector"]), r["vec_id"].to_numpy(), matrix(r["vector"]), k) \
            if len(q) and len(r) else ()
        return _table(found, ("query_id", "score"))

    def collect(q: pa.Table, r: pa.Table) -> pa.Table:
        found = above_cutoff(q["vec_id"].to_numpy(), matrix(q["vector"]), q["cutoff"].to_numpy(), r["vec_id"].to_numpy(),
                             matrix(r["vector"]), k) if len(q) and len(r) else ()
        return _table(found, ("query_id", "vec_id", "score"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (in_cells(queries, gather, "query_id long, score long").withColumn("n", F.row_number().over(best))
               .where(F.col("n") <= k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
               .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "cutoff"))
    with_cutoff = queries.join(write_and_read(spark, cutoffs, "cutoffs"), "vec_id", "left").withColumn(
        "cutoff", F.coalesce("cutoff", F.lit(-2**62)))
    found = in_cells(with_cutoff, collect, "query_id long, vec_id long, score long")
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
