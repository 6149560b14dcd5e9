"""Nearest vectors and hard negatives against a comparison of all rows."""

import numpy as np
import pytest

from relkit.llm import hard_negatives, nearest_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, many copies of one vector, repeated ids and odd vectors, made up for the tests."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    rows = [(i, (centres[i % 30] + rng.normal(size=12) * 0.3 * (i % 4)).astype(np.float32), i * i % 5) for i in range(1500)]
    rows += [(1500 + i, rows[0][1], i % 2) for i in range(400)]
    odd = [(2000, None, 1), (2010, [], 1), (2020, [0.0] * 12, 1), (2030, [None] * 12, 1), (2040, [float("nan")] * 12, 1),
           (None, [1.0] * 12, 1), (2050, [1.0] * 3, 1), (2060, [2.0] * 3, 2), (5, [99.0] * 12, 4)]
    frame = spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], c, 1.5)
                                   for i, v, c in rows + odd], "vec_id long, embedding array<float>, label int, score double")
    return frame.repartition(3), np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])


def test_nearest_vectors(spark, vectors):
    frame, ids, x, _ = vectors
    got = {}
    for r in nearest_vectors.nearest_vectors(spark, frame, every=10, least_shards=3, shard_values=6000).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    assert sorted(got) == [*range(0, 1900, 10), 2050, 2060]
    assert [g[2] for g in got[2050]] == [2060]
    hits = total = 0
    for query in range(0, 1900, 10):
        away = np.sqrt(((x - x[query])**2).sum(axis=1))
        order = np.lexsort((ids, away))
        want = [i for i in order if i != query][:10]
        found = sorted(got[query])
        assert [r for r, *_ in found] == list(range(1, 11)) and found == sorted(found, key=lambda r: r[1:])
        assert all(abs(away[i] - score) < 1e-9 for _, score, i in found)
        hits += len({i for *_, i in found} & set(want))
        total += 10
    assert hits >= 0.98 * total
    assert [i for *_, i in sorted(got[1500])] == list(range(0, 600, 60))  # copies in the order of their ids


@pytest.mark.parametrize("least_percent", [80, 0])
def test_hard_negatives(spark, vectors, least_percent):
    frame, ids, x, labels = vectors
    scaled = np.floor(256 * x).astype(np.int64)
    zero = 1900
    ids, labels, scaled = np.append(ids, 2020), np.append(labels, 1), np.vstack([scaled, np.zeros(12, np.int64)])
    want = set()
    for anchor in [*range(0, 1900, 20), zero]:
        score = scaled @ scaled[anchor]
        order = [i for i in np.lexsort((ids, -score)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fits = [i for i in order if labels[i] != labels[anchor]
                    and least_percent * score[positive] <= 100 * score[i] <= 100 * score[positive]][:5]
            want |= {(int(ids[anchor]), int(ids[positive]), n, int(ids[i]), int(score[positive]), int(score[i]))
                     for n, i in enumerate(fits, 1)}
    found = hard_negatives.hard_negatives(spark, frame, every=20, least_percent=least_percent, least_shards=3, shard_values=6000)
    assert {tuple(r) for r in found.collect() if r.anchor_id != 2060} == want and len(want) > 500


def test_large_components_stay_exact():
    rng = np.random.default_rng(1)
    rows = hard_negatives._numbers(rng.integers(-2**29, 2**29, (200, 8)))
    assert rows.dtype == np.int64
    tree = hard_negatives.CoverTree(np.arange(200), np.zeros(200, int), rows)
    ids, scores = tree.best(rows[3], 0, True, -2**62, 2**62, 7)
    score = rows @ rows[3]
    assert ids.tolist() == np.argsort(-score, kind="stable")[:7].tolist() and scores.tolist() == score[ids].tolist()


def test_empty_tables(spark, vectors):
    none = vectors[0].limit(0)
    assert nearest_vectors.nearest_vectors(spark, none).count() == 0
    assert hard_negatives.hard_negatives(spark, none).count() == 0
