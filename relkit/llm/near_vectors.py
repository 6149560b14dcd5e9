"""Near-duplicate embeddings through hierarchical small-world graphs.

The vectors are dealt into shards, and each shard gets a navigable graph with sparse
upper layers.  Every vector is searched in every shard by a beam that walks the graph.
A task receives a graph in pieces and then the vectors to search, some at a time, so its
memory depends on the size of a shard and not on the number of vectors.
A crowd of vectors that are all similar to one of them stands in the top of the graph as
that one, and a search that comes near it counts the similar members in blocks, so its cost
does not depend on how many of the shard's vectors belong to the crowd.
A shard's beam is widened until searches for sampled members pass a recall audit, and a
search whose whole beam is similar enough is repeated with a wider one.  Pairs are
verified by their cosine in double precision, and links are merged into components.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.components import connected_components
from relkit.llm.vectors import finite_vectors, is_finite, matrix
from relkit.session import ship_package
from relkit.sources.store import write_and_read

LINKS = 16  # of a node to its chosen neighbours; as many again may point back
CHOICES = 48  # nearest nodes among which they are chosen
STEP = 4  # nodes that a search expands at once
SLACK = 1e-4  # single-precision similarities this far below the threshold are verified too
AUDITED, RECALL = 200, 0.99
SEARCHES_AT_ONCE = 256
CROWD = 64  # vectors similar to one of them that are searched through it
CELLS = 4_000_000  # similarities held at once
LEAST_BLOCK = 8192  # vectors worth a copy of every graph
PIECE_BYTES = 4_000_000  # of a graph in one row


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Directions in single precision; scaled first, so that no norm overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _cosines(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Cosines of rows in double precision."""
    p, q = p / np.abs(p).max(axis=1, keepdims=True), q / np.abs(q).max(axis=1, keepdims=True)
    return (p * q).sum(axis=1) / np.sqrt((p * p).sum(axis=1) * (q * q).sum(axis=1))


def _layer(unit: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Links among ``nodes``: for each, near nodes that are nearer to it than to one
    another, and the nodes that chose it.  Padded with -1."""
    own, n = unit[nodes], len(nodes)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    back = np.zeros(n, np.int64)
    step = min(512, max(1, CELLS // n)) if n else 1
    for a in range(0, n, step):
        near = own[a:a + step] @ own.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -2
        k = min(CHOICES, n - 1)
        if k < 1:
            break
        ids = np.argpartition(-near, k - 1, axis=1)[:, :k]
        ids = np.take_along_axis(ids, np.argsort(-np.take_along_axis(near, ids, 1), axis=1), 1)
        sims = np.take_along_axis(near, ids, 1)
        mutual = np.einsum("bid,bjd->bij", own[ids], own[ids])
        chosen = np.zeros(ids.shape, bool)
        for c in range(k):
            rival = np.where(chosen, mutual[:, c], -2).max(axis=1)
            chosen[:, c] = ((rival < sims[:, c]) | (c < LINKS // 4)) & (chosen.sum(axis=1) < LINKS)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        links[a:a + step, :order.shape[1]] = np.take_along_axis(ids, order, 1)
    for i in range(n):
        for j in links[i, :LINKS]:
            if j >= 0 and back[j] < LINKS and i not in links[j]:
                links[j, LINKS + back[j]] = i
                back[j] += 1
    return np.where(links >= 0, nodes[links], -1).astype(np.int32)


class Graph:
    """A layered graph over one shard: layer 0 holds all nodes, each next one about a
    sixteenth of the one below."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, threshold: float):
        self.ids, self.copies, self.vectors, self.threshold = ids, copies, vectors, threshold
        self.unit = _unit(vectors)
        rest = self._gather_crowds()
        draw = np.random.default_rng(len(ids)).permutation(rest)
        self.layers, size = [], len(rest)
        while True:
            nodes = np.sort(draw[:size])
            place = np.full(len(ids), -1, np.int32)
            place[nodes] = np.arange(len(nodes))
            self.layers.append((nodes, place, _layer(self.unit, nodes)))
            if size <= 64:
                break
            size = -(-size // 16)
        self.width = 16
        self._audit(rest)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "unit"}

    def __setstate__(self, state: dict):
        vars(self).update(state, unit=_unit(state["vectors"]))

    def _gather_crowds(self) -> np.ndarray:
        """Set ``crowds``, the members of each with its head first, and return all other nodes.

        None of those has CROWD or more similar ones among them.  ``reach`` is the least
        similarity to its head of a vector that can be similar to a member of a crowd."""
        n, free, self.crowds, reach = len(self.unit), np.ones(len(self.unit), bool), [], []
        similar, step = np.zeros(n, np.int64), min(512, max(1, CELLS // n))
        for a in range(0, n, step):
            similar[a:a + step] = (self.unit[a:a + step] @ self.unit.T >= self.threshold).sum(axis=1)
        crowded = np.argsort(-similar, kind="stable")[:(similar >= CROWD).sum()]
        for a in range(0, len(crowded), 256):
            heads, others = crowded[a:a + 256], np.flatnonzero(free)
            heads = heads[free[heads]]
            for head, near in zip(heads, self.unit[heads] @ self.unit[others].T, strict=True):
                joins = free[others] & (near >= self.threshold + SLACK)
                if free[head] and joins.sum() >= CROWD:
                    members = others[joins]
                    free[members] = False
                    self.crowds.append(np.concatenate([[head], members[members != head]]))
                    angle = np.arccos(np.clip([self.threshold, near[joins].min()], -1, 1)).sum()
                    reach.append(np.cos(min(angle, np.pi)) - SLACK)
        self.reach = np.array(reach, np.float32)
        return np.flatnonzero(free)

    def _audit(self, nodes: np.ndarray):
        """Widen the beam until sampled nodes find, on average, nearly all of their partners.

        Each node that has partners counts alike, and none counts as its own."""
        sample = np.random.default_rng(1).permutation(nodes)[:32 * AUDITED]
        partners = np.concatenate([np.zeros(0, np.int64), *(
            (self.unit[sample[a:a + 512]] @ self.unit[nodes].T >= self.threshold).sum(axis=1) - 1
            for a in range(0, len(sample), 512))])
        sample, partners = (x[partners > 0][:AUDITED] for x in (sample, partners))
        while len(sample) and self.width < len(self.ids):
            query, node = self.search(self.vectors[sample])
            found = np.bincount(query[sample[query] != node], minlength=len(sample))
            if np.minimum(found / partners, 1).mean() >= RECALL:
                break
            self.width *= 2

    def count_in_crowds(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, found, node) for each query and crowd that holds partners of it: how many,
        copies counted, and one of them, the head if it is one."""
        unit, rows = _unit(vectors), [(np.empty(0, np.int64),) * 3]
        heads = np.array([members[0] for members in self.crowds], np.int64)
        for c, near in enumerate(self.unit[heads] @ unit.T if len(heads) else ()):
            members, queries = self.crowds[c], np.flatnonzero(near >= self.reach[c])
            copies, step = self.copies[members].astype(float), max(1, CELLS // len(members))
            for a in range(0, len(queries), step):
                query = queries[a:a + step]
                sims = unit[query] @ self.unit[members].T
                sims[ids[query][:, None] == self.ids[members]] = -2
                linked = sims >= self.threshold + SLACK
                q, m = np.nonzero((sims >= self.threshold - SLACK) & ~linked)
                for b in range(0, len(q), 100_000):
                    i, j = q[b:b + 100_000], m[b:b + 100_000]
                    linked[i, j] = _cosines(vectors[query[i]], self.vectors[members[j]]) >= self.threshold
                some = linked.any(axis=1)
                rows.append((query[some], (linked[some] @ copies).astype(np.int64), members[linked[some].argmax(axis=1)]))
        return tuple(np.concatenate(column) for column in zip(*rows, strict=True))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (query, node) pairs found outside crowds with a cosine at or above the threshold."""
        found = [(np.empty(0, np.int64),) * 2]
        for a in range(0, len(vectors), SEARCHES_AT_ONCE):
            query, width = np.arange(a, min(a + SEARCHES_AT_ONCE, len(vectors))), self.width
            unit = _unit(vectors[query])
            while len(query):
                q, x, full = self._walk(unit, width)
                done = ~full[q]
                found.append((query[q[done]], x[done]))
                query, unit, width = query[full], unit[full], 4 * width
        query, node = (np.concatenate(c) for c in zip(*found, strict=True))
        exact = np.zeros(len(query), bool)
        for a in range(0, len(query), 100_000):
            part = slice(a, a + 100_000)
            exact[part] = _cosines(vectors[query[part]], self.vectors[node[part]]) >= self.threshold
        return query[exact], node[exact]

    def _walk(self, unit: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Likely pairs (query, node), and the queries whose whole beam is similar enough."""
        top = self.layers[-1][0]
        near = unit @ self.unit[top].T
        start = top[np.argsort(-near, axis=1)[:, :STEP]]
        for layer in self.layers[-2:0:-1]:
            start = self._beam(unit, layer, start, 2 * STEP)[0][:, :STEP]
        ids, sims, query, node = self._beam(unit, self.layers[0], start, width)
        return query, node, (sims[:, -1] >= self.threshold) & (ids[:, -1] >= 0) & (width < len(self.ids))

    def _beam(self, unit: np.ndarray, layer, start: np.ndarray, width: int):
        _, place, links = layer
        n = len(unit)
        seen = np.zeros((n, len(self.ids) + 1), bool)  # the last column stands for no node
        ids = np.full((n, width), -1, np.int32)
        sims = np.full(ids.shape, -2, np.float32)
        opened = np.ones(ids.shape, bool)
        query, node = [], []
        new, active = start, np.arange(n)
        while len(active):
            # of the nodes on offer, those not seen before, each once
            new = np.sort(new, axis=1)
            fresh = ~seen[active[:, None], new] & (new >= 0)
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[active[:, None], new] = True
            near = np.where(fresh, np.einsum("bkd,bd->bk", self.unit[new], unit[active]), np.float32(-2))
            hit = np.nonzero(near >= self.threshold - SLACK)
            query.append(active[hit[0]])
            node.append(new[hit])
            all_ids = np.concatenate([ids[active], np.where(fresh, new, -1)], axis=1)
            all_sims = np.concatenate([sims[active], near], axis=1)
            all_opened = np.concatenate([opened[active], ~fresh], axis=1)
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            ids[active], sims[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_sims))
            state = np.take_along_axis(all_opened, best, 1)
            turn = ~state & (np.cumsum(~state, axis=1) <= STEP)
            opened[active] = state | turn
            going = turn.any(axis=1)
            active, turn = active[going], turn[going]
            at = np.argsort(~turn, axis=1, kind="stable")[:, :STEP]
            from_nodes = np.where(np.take_along_axis(turn, at, 1), np.take_along_axis(ids[active], at, 1), -1)
            new = np.where(from_nodes[:, :, None] >= 0, links[place[from_nodes]], -1).reshape(len(active), at.shape[1] * links.shape[1])
        return ids, sims, np.concatenate(query), np.concatenate(node)


def links_to_shard(graph: Graph, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """(vec_id, found, partner): how many partners each vector has in this shard, copies
    counted, and one of them; rows with found 0 join the partners of one vector."""
    query, node = graph.search(vectors)
    other = ids[query] != graph.ids[node]
    query, node = query[other], node[other]
    order = np.argsort(query, kind="stable")
    query, node = query[order], node[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    label = np.arange(len(graph.ids))
    for partners in np.split(node, first[1:]) if len(first) else ():
        if len(groups := np.unique(label[partners])) > 1:
            label[np.isin(label, groups)] = groups[0]
    joined = np.flatnonzero(label != np.arange(len(label)))
    counts = np.add.reduceat(graph.copies[node], first) if len(first) else first
    in_crowds, members, member = graph.count_in_crowds(ids, vectors)
    return pa.table({"vec_id": np.concatenate([ids[query[first]], graph.ids[joined], ids[in_crowds]]),
                     "found": np.concatenate([counts, np.zeros(len(joined), np.int64), members]).astype(np.int64),
                     "partner": np.concatenate([graph.ids[node[first]], graph.ids[label[joined]], graph.ids[member]])})


def search_in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the vectors in rows (cell, piece, graph, vec_id, vector).

    Rows are sorted by cell and piece: each cell starts with the pieces of its graph, and the
    vectors to search follow without a piece number."""
    cell, pieces, graph = None, [], None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        edges = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1, append=cells[-1:] + 1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if cells[a] != cell:
                cell, pieces, graph = cells[a], [], None
            rows = batch.slice(a, b - a)
            of_graph = len(rows) - rows["piece"].null_count
            pieces += rows["graph"].slice(0, of_graph).to_pylist()
            if of_graph < len(rows):
                if graph is None:
                    graph, pieces = pickle.loads(b"".join(pieces)), []
                block = rows.slice(of_graph)
                yield from links_to_shard(graph, block["vec_id"].to_numpy(), matrix(block["vector"])).to_batches()


def near_vectors(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.95, least_shards: int = 8,
                 shard_rows: int = 50_000, block_rows: int = 65_536) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of embeddings (vec_id, embedding).

    Vectors with a cosine of at least ``threshold`` are linked; n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable over links.
    Equal vectors are searched once.  Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing.  Vectors of different lengths are not compared.
    Further columns are ignored.  Each row counts as a vector, also one that repeats a vec_id;
    rows without a vec_id link with nothing and have no component_id."""
    ship_package(spark)
    takes_part = (F.col("vec_id").isNotNull() & is_finite("embedding")
                  & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    valid = finite_vectors(embeddings.where(takes_part))
    classes = write_and_read(spark, valid.groupBy("vector", "dims").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    n = classes.count()
    shards = max(least_shards, -(-n // shard_rows))
    # each block of vectors meets a copy of every graph, so there are only as many as keep all cores busy
    blocks = max(1, -(-n // block_rows), min(-(-n // LEAST_BLOCK), -(-4 * spark.sparkContext.defaultParallelism // shards)))
    deal = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def build(table: pa.Table) -> pa.Table:
        graph = pickle.dumps(Graph(table["vec_id"].to_numpy(), table["copies"].to_numpy(), matrix(table["vector"]), threshold))
        pieces = [graph[a:a + PIECE_BYTES] for a in range(0, len(graph), PIECE_BYTES)]
        same = lambda name: pa.array([table[name][0].as_py()] * len(pieces), pa.int32())
        return pa.table({"dims": same("dims"), "shard": same("shard"), "piece": pa.array(range(len(pieces)), pa.int32()),
                         "graph": pa.array(pieces, pa.binary())})

    graphs = write_and_read(spark, classes.withColumn("shard", deal(shards, 1)).groupBy("dims", "shard")
                            .applyInArrow(build, "dims int, shard int, piece int, graph binary"), "graphs")
    built = graphs.select("dims", "shard").distinct()
    vectors = (classes.select("dims", "vec_id", "vector").withColumn("block", deal(blocks, 2)).withColumn("shard", each(shards))
               .join(F.broadcast(built), ["dims", "shard"], "left_semi"))
    cell = ((F.col("dims").cast("long") * shards + F.col("shard")) * blocks + F.col("block")).alias("cell")
    rows = (graphs.withColumn("block", each(blocks)).select(cell, "piece", "graph")
            .unionByName(vectors.select(cell, "vec_id", "vector"), allowMissingColumns=True))
    links = write_and_read(spark, rows.repartition(2 * shards * blocks, "cell").sortWithinPartitions("cell", F.asc_nulls_last("piece"))
                           .mapInArrow(search_in_turn, "vec_id long, found long, partner long"), "vector-links")

    components = connected_components(spark, links.select(F.col("vec_id").alias("a"), F.col("partner").alias("b")))
    named = (classes.join(links.groupBy("vec_id").agg(F.sum("found").alias("found")), "vec_id", "left")
             .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    named = write_and_read(spark, named, "vector-components")
    linked = valid.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = (embeddings.where(~takes_part)
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
