import numpy as np
import pytest

from skyledger.llm import neighbours


def brute(ids, vectors, queries, k):
    """Rows (query, rank, neighbour, score) by comparing everything."""
    for q in queries:
        score = (vectors * vectors[q]).sum(axis=1)
        others = sorted((-s, i) for s, i in zip(score, ids) if i != ids[q])[:k]
        yield from ((ids[q], rank, i, -s) for rank, (s, i) in enumerate(others, 1))


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 150)
    monkeypatch.setattr(neighbours, "LEAF", 10)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)


@pytest.fixture
def many_partitions(spark):
    """Small partitions stay apart, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_factor_one_is_exact(spark, small_trees, many_partitions):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 6))
    vectors = centres[rng.integers(0, 8, 700)] * rng.uniform(0.2, 3, (700, 1)) + rng.normal(size=(700, 6)) / 10
    vectors[100:300] = vectors[7]  # a third are one vector: ties
    rows = [(3 * k, v.tolist(), "x", 1) for k, v in enumerate(vectors)]
    odd = [(10_001, None, "x", 1), (10_002, [0.0] * 6, "x", 1), (10_003, [1.0, None] * 3, "x", 1), (10_004, [], "x", 1),
           (10_005, [float("inf")] * 6, "x", 1), (10_006, [float("nan")] * 6, "x", 1)]
    table = spark.createDataFrame(rows + odd, "v long, e array<double>, id string, score int").repartition(3)
    index = neighbours.build_index(table, "v", "e").cache()
    queries = table.where("v % 45 = 0 or v > 10000")
    found = sorted(tuple(r) for r in neighbours.nearest(index, queries, "v", "e", 20, factor=1).collect())
    expected = sorted(brute(range(0, 2100, 3), vectors, range(0, 700, 15), 20))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == [r[3] for r in expected]
    few = table.where("v < 10 or v > 10000")
    found = neighbours.nearest(neighbours.build_index(few, "v", "e").cache(), few, "v", "e", 20).collect()
    assert len(found) == 4 * 3
    none = table.limit(0)
    assert neighbours.nearest(neighbours.build_index(none, "v", "e").cache(), none, "v", "e", 20).count() == 0


def test_trees_leave_out_most_of_clustered_vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 32))
    vectors = np.repeat(centres, 100, axis=0) + rng.normal(size=(4000, 32)) / 8
    rng.shuffle(vectors)
    order, radius, vantage, bounds = neighbours.plant(vectors)
    share, recall = {}, {}
    exact = list(brute(np.arange(4000), vectors, range(0, 4000, 40), 10))
    for factor in (1, neighbours.FACTOR, 3):
        search = neighbours.Search(np.arange(0, 4000, 40), vectors[::40], 10, factor)
        search.add(order, vectors[order], radius, vantage, bounds)
        share[factor] = search.compared / (100 * 4000)
        recall[factor] = np.mean([i in search.found[q // 40] for q, _, i, _ in exact])
    assert recall[1] == 1 and recall[neighbours.FACTOR] > 0.9
    assert share[3] < 0.5 < share[neighbours.FACTOR] < 0.9 < share[1] < 1
