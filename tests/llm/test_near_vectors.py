import numpy as np
import pytest

from carewright.llm import near_vectors, vector_graph


def cosines(x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def smallest_reachable(links):
    component = list(range(len(links)))
    while True:
        new = [min(component[j] for j in np.append(np.flatnonzero(row), i)) for i, row in enumerate(links)]
        if new == component:
            return component
        component = new


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[:60] + rng.normal(size=(60, 16)) * 0.25  # around the threshold
    x[160:200] = x[3]  # copies
    x[200:240] = np.cumsum(rng.normal(size=(40, 16)) * 0.2, 0) + x[5]  # a chain
    return x.astype(np.float32)


ODD = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, 2.0]), (905, [1.0, 2.0]), (906, [1.0, None]), (907, [float("inf"), 1.0])]


def test_links_and_components(spark, points, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 90)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)] + [(i, v, None) for i, v in ODD]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")).collect()}
    links = cosines(points.astype(float)) >= 0.95
    np.fill_diagonal(links, False)
    assert [got[i].n_links for i in range(300)] == links.sum(1).tolist()
    assert [got[i].component_id for i in range(300)] == smallest_reachable(links)
    assert [(got[i].n_links, got[i].component_id) for i, _ in ODD] == [(0, 900), (0, 901), (0, 902), (0, 903), (1, 904), (1, 904), (0, 906), (0, 907)]


def test_search_finds_the_nearest(spark, points, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 120)
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + ODD
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_graph.nearest(data, data.where("vec_id % 20 = 0"), k=8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 300, 20))
    hits = 0
    for q, found in got.items():
        scores = points.astype(float) @ points[q].astype(float)
        order = [i for i in sorted(range(300), key=lambda i: (-round(scores[i], 9), i)) if i != q][:8]
        assert len(found) == 8 and q not in [i for i, _ in found]
        assert all(s == pytest.approx(scores[i]) for i, s in found)
        hits += len(set(order) & {i for i, _ in found})
    assert hits >= 0.95 * 8 * len(got)


def test_empty(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.near_vectors(none).count() == 0
    assert vector_graph.nearest(none, none).count() == 0
