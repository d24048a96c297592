"""Near-duplicate vectors and nearest neighbours against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from admitlake.llm import neighbors, vector_duplicates


@pytest.fixture()
def vectors(spark):
    """Random vectors with near and exact copies, and rows that take no part."""
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 32))
    near = base[:80] + draw.normal(size=(80, 32)) * 0.03
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate((base, near, base[:5])))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, base[0].tolist(), None), (905, [1.0, 2.0], 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_vector_groups_equal_brute_force(vectors):
    rows = {r.vec_id: r for r in vectors.collect()}
    use = [i for i in rows if i < 900]
    unit = {i: np.array(rows[i].embedding) / np.linalg.norm(rows[i].embedding) for i in use}
    links = {i: [j for j in use if j != i and rows[j].label == rows[i].label and unit[i] @ unit[j] >= 0.98] for i in use}
    group = {i: i for i in rows}
    for _ in range(10):
        group = {i: min([group[i], *(group[j] for j in links.get(i, []))]) for i in rows}
    got = vector_duplicates.vector_groups(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(links.get(i, [])), group[i], group[i] == i) for i in rows}


def test_nearest_vectors_have_high_recall(vectors):
    rows = {r.vec_id: np.array(r.embedding) for r in vectors.collect() if r.vec_id < 900 or r.vec_id == 904}
    got = neighbors.nearest_vectors(vectors, vectors["vec_id"] % 20 == 0, 10).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {i for i in rows if i % 20 == 0}
    hits = 0
    for q, own in found.items():
        best = sorted((-(rows[q] @ v), i) for i, v in rows.items() if i != q)[:10]
        hits += len({i for _, i in best} & {i for i, _ in own.values()})
        assert all(score == pytest.approx(rows[q] @ rows[i]) for i, score in own.values())
    assert hits / (10 * len(found)) >= 0.9


def test_empty_tables_give_empty_results(vectors):
    none = vectors.limit(0)
    assert vector_duplicates.vector_groups(none).count() == 0
    assert neighbors.nearest_vectors(none, none["vec_id"] % 20 == 0).count() == 0
