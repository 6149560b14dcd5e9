"""Near duplicates, vector search and sharding against brute-force versions."""

import pickle
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from relkit.llm import near_text, near_vectors, sharding, top_scores


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("cell_rows", [4, 500])
def test_near_documents(spark, odd_texts, cell_rows):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = {r.doc_id: r.text for r in odd_texts.select("doc_id", "text").collect()}
    for family in range(6):  # chains of small edits, so that distant members meet over others
        words = rng.choices(vocabulary, k=80)
        for step in range(12):
            texts[100 + 20 * family + step] = " ".join(words)
            words[rng.randrange(80)] = rng.choice(vocabulary)
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sorted(sets), links)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_text.near_duplicates(spark, docs, cell_rows=cell_rows).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == \
        {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies, and odd vectors, made up for the tests."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.05 * (i % 3)).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(30)]
    odd = [(700, None), (701, []), (702, [0.0] * 16), (703, [None] * 16), (704, [float("nan")] * 16), (705, [1.0] * 3)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, n_links int")
    return frame.repartition(3), np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)


def test_near_vectors(spark, vectors):
    frame, ids, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    want = components(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(near), strict=True)])
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark, frame, least_shards=3, block_rows=200).collect()}
    assert len(got) == len(ids) + 6
    assert [got[i].n_links for i in ids.tolist()] == near.sum(axis=1).tolist()
    assert {i: got[i].component_id for i in want} == want
    assert all(got[i].n_links == 0 and got[i].kept for i in range(700, 706))


def test_vectors_in_a_crowd(spark):
    """Near copies of one vector, made up for the test, with others at the edge of this crowd."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 16))
    x = np.concatenate([centres[0] + rng.normal(size=(700, 16)) * 0.1, centres[0] + rng.normal(size=(200, 16)) * 0.3,
                        centres[np.arange(1200) % 299 + 1] + rng.normal(size=(1200, 16)) * 0.05])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label, before = np.arange(len(x)), None
    while not np.array_equal(label, before):
        before, label = label, np.where(near, label, len(x)).min(axis=1)
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark, frame, least_shards=2, block_rows=900).collect()}
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == label.tolist()


def test_top_scores(spark, vectors):
    frame, ids, x = vectors
    scaled = np.floor(64 * x).astype(np.int64)
    got = {}
    for r in top_scores.top_scores(spark, frame, part_rows=150, part_queries=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == [i for i in ids.tolist() if i % 20 == 0]
    for query, ranks in got.items():
        others = ids != query
        score = (scaled @ scaled[ids == query][0])[others]
        order = np.lexsort((ids[others], -score))[:20]
        assert [ranks[k] for k in range(1, 21)] == list(zip(ids[others][order].tolist(), score[order].tolist(), strict=True))


def test_shards_are_even_and_whole(spark, odd_texts):
    rows = sharding.assign_shards(spark, odd_texts, 3).collect()
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == \
        {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    many = spark.range(5000).selectExpr("id % 10 AS doc_id", "repeat('x', int(id % 7)) AS text")  # repeated keys
    by_shard = {}
    for r in sharding.assign_shards(spark, many, 8).collect():
        by_shard.setdefault(r.shard, []).append(r)
    totals = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(totals) == 8 and max(totals) - min(totals) <= 14
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())


def test_empty_tables(spark, no_texts, vectors):
    none = vectors[0].limit(0)
    assert near_text.near_duplicates(spark, no_texts).count() == 0
    assert near_vectors.near_vectors(spark, none).count() == 0
    assert top_scores.top_scores(spark, none).count() == 0
    assert sharding.assign_shards(spark, no_texts).count() == 0


def test_graphs_arrive_in_pieces_and_vectors_in_batches():
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.normal(size=(60, 16)), 3, axis=0) + draw.normal(scale=0.02, size=(180, 16))
    ids, rows, want = np.arange(180), [], []
    for cell, own in enumerate((ids[::2], ids[1::2])):
        graph = near_vectors.Graph(own, np.ones(len(own), np.int64), vectors[own], 0.95)
        whole = pickle.dumps(graph)
        rows += [(cell, i, whole[a:a + 5000], None, None) for i, a in enumerate(range(0, len(whole), 5000))]
        rows += [(cell, None, None, i, vectors[i].tolist()) for i in ids.tolist()]
        want += near_vectors.links_to_shard(graph, ids, vectors).to_pylist()
    schema = pa.schema({"cell": pa.int64(), "piece": pa.int32(), "graph": pa.binary(), "vec_id": pa.int64(), "vector": pa.list_(pa.float64())})
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(schema.names)}, schema=schema)
    found = [link for batch in near_vectors.search_in_turn(iter(table.to_batches(max_chunksize=7))) for link in batch.to_pylist()]
    count = lambda links: sorted((link["vec_id"], link["found"]) for link in links if link["found"])
    assert count(found) == count(want) and len(count(want)) > 180
