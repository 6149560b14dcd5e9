"""Approximate nearest neighbours through hierarchical navigable small-world graphs.

The vectors are dealt into shards.  In each one a graph grows by insertion: new nodes are
searched in the graph as it stands and linked to near nodes in different directions.  What
the graph was when it had a sixteenth of its nodes serves as the sparser layer above.  The
layers are stored as flat arrays of neighbours.  A query walks down the layers of every
shard's graph, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.arrays import gather_runs
from relkit.llm.shard_search import one_per_id, search_shards
from relkit.llm.vectors import matrix
from relkit.sources.store import write_and_read

LINKS, DEGREE = 16, 32  # nodes that a new one is linked to; most neighbours of a node
FIRST, LAYER = 64, 16  # nodes of the top layer at least; a layer has about this many times the nodes of the one above
BATCH, STEP = 512, 4  # nodes inserted, and nodes opened by a search, at once
AUDITED, RECALL = 100, 0.97


class SmallWorld:
    """A graph over points in random order.  ``layers`` holds its neighbour arrays, the
    sparsest first; layer i has the first ``len(layers[i])`` points."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray] = (), beam: int = 64):
        self.centre = (points / max(1, len(points))).sum(axis=0)
        self.scale = np.abs(points - self.centre).max(initial=0) or 1.0
        self.points, self.layers, self.beam = self._place(points), list(layers), beam

    def _place(self, vectors: np.ndarray) -> np.ndarray:
        """Single-precision coordinates that cannot overflow when squared."""
        return np.clip((vectors - self.centre) / self.scale, -1e16, 1e16).astype(np.float32)

    def grow(self) -> SmallWorld:
        """Insert all points."""
        n = len(self.points)
        links = np.full((n, DEGREE), -1, np.int32)
        done, upper = min(n, FIRST), []
        self._link(links, np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < n:
            if not upper or done >= LAYER * len(upper[-1]):
                upper.append(links[:done].copy())
            self.layers = [*upper, links[:done]]
            new = np.arange(done, min(n, 2 * done, done + BATCH))
            near = self._walk(self.points[new], self.beam)[0][:, :2 * LINKS]
            own = self.points[new]
            size = (own * own).sum(axis=1)
            peers = np.argsort(size[None, :] - 2 * own @ own.T, axis=1)[:, :LINKS + 1] + done
            self._link(links, new, np.concatenate([near, peers], axis=1))
            done += len(new)
        self.layers = [*upper, links]
        return self

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        away = np.full(nodes.shape, np.inf, np.float32)
        row, at = np.nonzero(nodes >= 0)
        gap = self.points[nodes[row, at]]
        gap -= points[row]
        away[row, at] = np.einsum("nd,nd->n", gap, gap)
        return away

    def _choose(self, nodes: np.ndarray, offered: np.ndarray, most: int) -> np.ndarray:
        """For each node, up to ``most`` of the offered ones: near it, and nearer to it than
        to any chosen before; places that stay free go to the nearest of the others."""
        offered = np.sort(np.where(offered == nodes[:, None], -1, offered), axis=1)
        offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
        away = self._distances(self.points[nodes], offered)
        order = np.argsort(away, axis=1)[:, :2 * DEGREE]
        offered, away = np.take_along_axis(offered, order, 1), np.take_along_axis(away, order, 1)
        at = self.points[offered]
        size = np.einsum("bkd,bkd->bk", at, at)
        apart = size[:, :, None] + size[:, None, :] - 2 * at @ at.transpose(0, 2, 1)
        nearest, chosen = np.full(away.shape, np.inf, np.float32), np.zeros(away.shape, bool)
        for c in range(away.shape[1]):
            chosen[:, c] = (offered[:, c] >= 0) & (away[:, c] < nearest[:, c])
            nearest = np.where(chosen[:, c, None], np.minimum(nearest, apart[:, c]), nearest)
        order = np.argsort(np.where(offered < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(offered, order, 1)

    def _link(self, links: np.ndarray, new: np.ndarray, offered: np.ndarray):
        """Link new nodes to some of those offered, and these back to them."""
        chosen = self._choose(new, offered, LINKS)
        links[new, :chosen.shape[1]] = chosen
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        gap = self.points[source] - self.points[target]
        order = np.lexsort((np.einsum("nd,nd->n", gap, gap), target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        counts = np.diff(first, append=len(target))
        for a in range(0, len(first), BATCH):
            begin, count = first[a:a + BATCH], np.minimum(counts[a:a + BATCH], DEGREE)
            back = np.full((len(begin), DEGREE), -1, np.int32)
            back[np.arange(DEGREE) < count[:, None]] = gather_runs(source, begin, count)
            nodes = target[begin]
            both = np.sort(np.concatenate([links[nodes], back], axis=1), axis=1)[:, ::-1]
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            both = np.sort(both, axis=1)[:, ::-1]
            full = both[:, DEGREE] >= 0
            links[nodes[~full]] = both[~full, :DEGREE]
            if full.any():
                links[nodes[full]] = self._choose(nodes[full], both[full], DEGREE)

    def _walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each point, and their squared distances."""
        first = np.broadcast_to(np.arange(min(len(self.layers[0]), FIRST)), (len(points), min(len(self.layers[0]), FIRST)))
        near = np.take_along_axis(first, np.argsort(self._distances(points, first), axis=1)[:, :STEP], 1)
        for links in self.layers[:-1]:
            near = self._beam(points, links, near, 2 * STEP)[0][:, :STEP]
        return self._beam(points, self.layers[-1], near, width)

    def _beam(self, points: np.ndarray, links: np.ndarray, new: np.ndarray, width: int):
        n = len(points)
        seen = np.zeros((n, len(links) + 1), bool)
        seen[:, -1] = True  # stands for no node
        nodes, away = np.full((n, width), -1, np.int32), np.full((n, width), np.inf, np.float32)
        waiting, active = np.zeros((n, width), bool), np.arange(n)
        while len(active):
            new = np.sort(new, axis=1)
            fresh = ~seen[active[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[active[:, None], new] = True
            new = np.where(fresh, new, -1)
            all_away = np.concatenate([away[active], self._distances(points[active], new)], axis=1)
            best = np.argsort(all_away, axis=1, kind="stable")[:, :width]
            take = lambda old, added: np.take_along_axis(np.concatenate([old[active], added], axis=1), best, 1)
            nodes[active], open_ = take(nodes, new), take(waiting, fresh)
            away[active] = np.take_along_axis(all_away, best, 1)
            turn = open_ & (np.cumsum(open_, axis=1) <= STEP)
            waiting[active] = open_ & ~turn
            going = turn.any(axis=1)
            active, turn = active[going], turn[going]
            at = np.argsort(~turn, axis=1, kind="stable")[:, :STEP]
            opened = np.where(np.take_along_axis(turn, at, 1), np.take_along_axis(nodes[active], at, 1), -1)
            new = np.where(opened[:, :, None] >= 0, links[opened], -1).reshape(len(active), at.shape[1] * DEGREE)
        return nodes, away

    def audit(self, k: int):
        """Widen the beam until sampled points find nearly all of their k nearest others."""
        sample = np.random.default_rng(1).permutation(len(self.points))[:AUDITED]
        k = min(k + 1, len(self.points))
        own = self.points[sample]
        truth = np.argsort((self.points**2).sum(axis=1) - 2 * own @ self.points.T, axis=1)[:, :k]
        while self.beam < len(self.points):
            found = self._walk(own, self.beam)[0][:, :k]
            if (truth[:, :, None] == found[:, None, :]).any(axis=2)[:, 1:].mean() >= RECALL:
                break
            self.beam *= 2

    def search(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """The k nearest nodes found for each vector, -1 where there are fewer."""
        self.beam = max(self.beam, k)
        parts = [self._walk(self._place(vectors[a:a + BATCH]), self.beam)[0][:, :k] for a in range(0, len(vectors), BATCH)]
        return np.concatenate(parts)


def _build(k: int):
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first")
        order = np.random.default_rng(len(rows)).permutation(len(rows))
        rows = rows.take(order)
        graph = SmallWorld(matrix(rows["vector"])).grow()
        graph.audit(k)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.table({
            "points": one(rows["vector"].combine_chunks().flatten(), pa.float64()),
            "ids": one(rows["vec_ids"].combine_chunks().flatten(), pa.int64()),
            "copies": one(pa.compute.list_value_length(rows["vec_ids"]).combine_chunks(), pa.int32()),
            "layer_sizes": one([len(x) for x in graph.layers], pa.int32()),
            "neighbours": one(np.concatenate(graph.layers).ravel(), pa.int32()), "beam": pa.array([graph.beam], pa.int32())})
    return build


def _search(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        flat = lambda name: index[name].chunk(0).flatten().to_numpy()
        asked, vectors = queries["asked"].to_numpy(), matrix(queries["vector"])
        points = flat("points").reshape(-1, vectors.shape[1])
        layers = np.split(flat("neighbours").reshape(-1, DEGREE), np.cumsum(flat("layer_sizes"))[:-1])
        graph = SmallWorld(points, layers, index["beam"][0].as_py())
        ids, copies = flat("ids"), flat("copies").astype(np.int64)
        starts, out = np.cumsum(copies) - copies, []
        for name, vector, nodes in zip(asked, vectors, graph.search(vectors, 2 * k), strict=True):
            nodes = nodes[nodes >= 0]
            score = np.repeat(np.sqrt(((points[nodes] - vector)**2).sum(axis=1)), copies[nodes])
            found = gather_runs(ids, starts[nodes], copies[nodes])
            best = np.lexsort((found, score))[:k + 1]
            out.append((np.full(len(best), name), found[best], score[best]))
        asked, found, score = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.table({"asked": asked, "vec_id": found, "score": score})
    return search


def nearest_vectors(spark: SparkSession, embeddings: DataFrame, every: int = 100, k: int = 10, least_shards: int = 8,
                    shard_values: int = 4_000_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for every query.

    Queries are the rows whose vec_id is divisible by ``every``; all other rows are their
    candidates.  score is the Euclidean distance; ties go to the smaller vec_id.  Vectors that
    are null, empty or zero, or hold null or non-finite components, take no part, nor do rows
    without a vec_id.  Of rows that share a vec_id the one with the least vector counts.
    Vectors of different lengths are not compared.  Further columns are ignored.

    Equal vectors are one node that keeps the k + 1 smallest of their vec_ids, as no query can
    return more of them, and equal queries are searched once."""
    rows = write_and_read(spark, one_per_id(embeddings).where(F.exists("vector", lambda x: x != 0)), "vectors")
    same = Window.partitionBy("vector", "dims").orderBy("vec_id")
    nodes = (rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
             .groupBy("vector", "dims").agg(F.min("vec_id").alias("first"), F.collect_list("vec_id").alias("vec_ids")))
    queries = rows.where(F.col("vec_id") % every == 0)
    asked = write_and_read(spark, queries.groupBy("vector", "dims").agg(F.min("vec_id").alias("asked")), "distinct-queries")
    found = search_shards(spark, nodes, asked, _build(k),
                          "points array<double>, ids array<long>, copies array<int>, layer_sizes array<int>, "
                          "neighbours array<int>, beam int", _search(k), "asked long, vec_id long, score double",
                          least_shards, shard_values)
    nearest = lambda by: F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id"))
    best = found.withColumn("rank", nearest("asked")).where(F.col("rank") <= k + 1).drop("rank")
    names = queries.select("vector", F.col("vec_id").alias("query_id")).join(asked, "vector").select("query_id", "asked")
    return (names.join(best, "asked").where("query_id != vec_id").withColumn("rank", nearest("query_id"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
