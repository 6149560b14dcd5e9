"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The candidates are dealt into shards, and each shard gets a cover tree.  A further component
gives all its vectors the same norm, so that a high inner product means a short distance.  A
node covers its rows within a radius, which bounds their inner products with an anchor from
above and below.  The search opens the most promising nodes first, skips those that lie
wholly outside the window of scores asked for, and computes the scores of leaves exactly.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.arrays import gather_runs
from relkit.llm.shard_search import one_per_id, search_shards
from relkit.llm.vectors import matrix
from relkit.sources.store import write_and_read

LEAF, CHILDREN = 32, 16
EXACT_DOUBLE = 2**53
ROUNDING = 1e-9  # of the squared norms; bounds are widened by it


class CoverTree:
    """Nodes in flat arrays, each with a row as its centre.  A node's children are centred on
    rows that lie further from one another than any row of theirs from its centre."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        size = (vectors.astype(float)**2).sum(axis=1)
        self.square = size.max()
        points = np.column_stack([vectors, np.sqrt(self.square - size)])
        order = np.arange(len(ids))
        away = np.sqrt(((points - points[0])**2).sum(axis=1))
        nodes = [[0, len(ids), 0, away.max(), 0, 0]]  # rows from and to, centre, radius, children from and to
        for node in nodes:  # grows on the way
            start, stop, centre, radius = node[:4]
            if stop - start <= LEAF or radius == 0:
                continue
            rows = order[start:stop]
            centres, near, child = [centre], np.full(len(rows), np.inf), np.zeros(len(rows), int)
            while True:
                gap = np.sqrt(((points[rows] - points[centres[-1]])**2).sum(axis=1))
                child[gap < near] = len(centres) - 1
                near = np.minimum(gap, near)
                if len(centres) == CHILDREN or near.max() == 0:
                    break
                centres.append(rows[near.argmax()])
            order[start:stop] = rows[np.argsort(child, kind="stable")]
            ends = start + np.cumsum(np.bincount(child, minlength=len(centres)))
            node[4:] = len(nodes), len(nodes) + len(centres)
            nodes += [[begin, end, c, near[child == i].max(), 0, 0]
                      for i, (begin, end, c) in enumerate(zip([start, *ends[:-1]], ends, centres, strict=True))]
        self.start, self.stop, centre, self.radius, self.first, self.last = map(np.array, zip(*nodes, strict=True))
        self.centres = vectors[centre].astype(float)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def best(self, anchor: np.ndarray, label: int, same: bool, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the k best rows with a score in the window and the same, or another, label."""
        length = float(anchor.astype(float) @ anchor)
        slack = ROUNDING * (self.square + length)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        nodes, upper, turn = np.zeros(1, int), np.array([np.inf]), 8
        while len(nodes):
            front = np.argsort(-upper)
            opened, nodes, upper = nodes[front[:turn]], nodes[front[turn:]], upper[front[turn:]]
            leaf = self.last[opened] == 0
            rows = gather_runs(np.arange(len(self.ids)), self.start[opened[leaf]], (self.stop - self.start)[opened[leaf]])
            rows = rows[(self.labels[rows] == label) == same]
            score = (self.vectors[rows] @ anchor).astype(np.int64)
            fits = (low <= score) & (score <= high)
            ids, scores = np.concatenate([ids, self.ids[rows[fits]]]), np.concatenate([scores, score[fits]])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            if len(ids) == k:
                low = max(low, int(scores[-1]))
            inner = opened[~leaf]
            new = gather_runs(np.arange(len(self.start)), self.first[inner], (self.last - self.first)[inner])
            # of equally long vectors, the distance tells the score, and the radius how far it can lie off
            away = np.sqrt(np.maximum(0, self.square + length - 2 * self.centres[new] @ anchor.astype(float)))
            score_at = lambda distance: (self.square + length - distance**2) / 2
            most, fewest = score_at(np.maximum(0, away - self.radius[new])) + slack, score_at(away + self.radius[new]) - slack
            kept = (most >= low) & (fewest <= high)
            nodes, upper = np.concatenate([nodes, new[kept]]), np.concatenate([upper, most[kept]])
            kept = upper >= low
            nodes, upper, turn = nodes[kept], upper[kept], 2 * turn
        return ids, scores


def _numbers(vectors: np.ndarray) -> np.ndarray:
    """Integers as doubles if all their inner products are exact that way."""
    largest = float(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64 if largest**2 * vectors.shape[1] < EXACT_DOUBLE else np.int64)


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    tree = CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _numbers(matrix(rows["vector"])))
    return pa.table({"tree": pa.array([pickle.dumps(tree)], pa.binary())})


def _search(k: int):
    def search(index: pa.Table, requests: pa.Table) -> pa.Table:
        tree = pickle.loads(index["tree"][0].as_py())
        vectors, out = _numbers(matrix(requests["vector"])), [(np.empty(0, np.int64),) * 4]
        if vectors.dtype != tree.vectors.dtype:
            vectors, tree.vectors = matrix(requests["vector"]).astype(np.int64), tree.vectors.astype(np.int64)
        for vector, row in zip(vectors, requests.drop(["vector"]).to_pylist(), strict=True):
            ids, scores = tree.best(vector, row["label"], row["same"], row["low"], row["high"], k)
            out.append((np.full(len(ids), row["asked"]), np.full(len(ids), row["high"]), ids, scores))
        return pa.table(dict(zip(("asked", "high", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return search


def hard_negatives(spark: SparkSession, embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, least_shards: int = 8,
                   shard_values: int = 4_000_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows
    (vec_id, embedding, label).

    Components are turned into floor(scale * x), and scores are integer inner products.  Anchors
    are the rows whose vec_id is divisible by ``every``.  An anchor's positives are its best other
    rows of the same label; for each, the best rows of other labels follow that score at least
    ``least_percent`` of the positive, and no more than it.  Ties go to the smaller vec_id.  Rows
    take no part if vec_id or label is null, or if the vector is null, empty or holds null or
    non-finite components.  Of rows that share a vec_id the one with the least vector counts.
    Vectors of different lengths are not compared; further columns are ignored.

    Of rows equal in vector and label only the first few can be among the best, so no more of
    them are indexed, and anchors equal in both are searched once."""
    rows = write_and_read(spark, one_per_id(embeddings, "label").withColumn("label", F.col("label").cast("long")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long"))), "labelled-vectors")
    k, equal = max(positives + 1, negatives), ["vector", "dims", "label"]
    copy = F.row_number().over(Window.partitionBy(*equal).orderBy("vec_id"))
    candidates = write_and_read(spark, rows.withColumn("copy", copy).where(F.col("copy") <= k).drop("copy"), "candidates")
    anchors = rows.where(F.col("vec_id") % every == 0)
    asked = write_and_read(spark, anchors.groupBy(*equal).agg(F.min("vec_id").alias("asked")), "distinct-anchors")

    def search(requests: DataFrame, most: int) -> DataFrame:
        found = search_shards(spark, candidates, requests.select("asked", "vector", "dims", "label", "same", "low", "high"),
                              _build, "tree binary", _search(most), "asked long, high long, vec_id long, score long",
                              least_shards, shard_values)
        order = Window.partitionBy("asked", "high").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    whole = {"same": F.lit(True), "low": F.lit(-2**62), "high": F.lit(2**62)}
    best = search(asked.withColumns(whole), positives + 1).select("asked", F.col("vec_id").alias("positive_id"),
                                                                  F.col("score").alias("positive_score"))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = write_and_read(spark, anchors.select(*equal, F.col("vec_id").alias("anchor_id")).join(asked, equal)
                           .select("anchor_id", "asked").join(best, "asked").where("anchor_id != positive_id")
                           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    window = {"same": F.lit(False),
              "low": F.expr(f"(positive_score * {int(least_percent)} + 99) div 100"), "high": F.col("positive_score")}
    windows = asked.join(pairs.where("positive_score >= 0").select("asked", "positive_score").distinct(), "asked")
    found = search(windows.withColumns(window), negatives)
    return (pairs.join(found.withColumnRenamed("high", "positive_score"), ["asked", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
