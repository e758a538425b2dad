"""Embedding links against all pairs compared in numpy, on made-up vectors."""

import numpy as np
import pytest

from labelsieve.llm import embedding_duplicates as module


def brute_force(rows):
    def unit(v):
        ok = v is not None and None not in v and np.isfinite(v).all() and np.any(v)
        return np.array(v, float) / np.linalg.norm(v) if ok else None

    units = {i: (unit(v), label) for i, v, label in rows}
    links = {i: {j for j, (w, m) in units.items() if i != j and v is not None and w is not None and label is not None
                 and label == m and len(v) == len(w) and v @ w >= 0.93} for i, (v, label) in units.items()}
    out = set()
    for i in links:
        seen, front = {i}, [i]
        while front:
            new = links[front.pop()] - seen
            seen |= new
            front += new
        out.add((i, len(links[i]), min(seen), min(seen) == i))
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.choice([1, 2, 5, 20])):
            v = (centre + rng.normal(size=16) * rng.choice([0, 0.1, 0.25])).astype(np.float32).tolist()
            rows.append((len(rows), v, int(rng.integers(3))))
    odd = [(None, 1), ([0.0] * 16, 1), ([1.0] * 15 + [None], 1), ([1.0] * 15 + [float("nan")], 1), ([1.0] * 3, 1), ([2.0] * 3, 1),
           ([1.0] * 16, None), ([1.0] * 16, 1), ([2.0] * 16, 1), ([1.0] * 16, 1), ([], 2), ([1e30] * 16, 1)]
    return rows + [(len(rows) + i, v, label) for i, (v, label) in enumerate(odd)]


def found(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    return {tuple(r) for r in module.embedding_duplicates(df).collect()}


def test_equals_brute_force(spark, vectors):
    assert found(spark, vectors) == brute_force(vectors)


def test_same_links_when_lists_are_cut_into_blocks(spark, vectors, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 4)
    assert found(spark, vectors) == brute_force(vectors)


def test_empty_table_and_null_ids(spark):
    assert found(spark, []) == set()
    same = [1.0, 2.0]
    assert found(spark, [(None, same, 1), (4, same, 1), (3, same, 1), (None, None, 1)]) == {
        (None, 2, 3, False), (4, 2, 3, False), (3, 2, 3, True), (None, 0, None, True)}


def test_recall_of_planted_neighbours(spark):
    """2,000 random vectors, each with a neighbour at a cosine from 0.93 up, in far more lists than are visited."""
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(rng.normal(size=(2000, 32)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    cosine = rng.uniform(0.9301, 1, size=(2000, 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * aside
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([first, second]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in module.embedding_duplicates(df).collect()}
    assert np.mean([found[i + 2000].component_id == found[i].component_id for i in range(2000)]) >= 0.97
    assert np.mean([found[i].n_links > 0 for i in found]) >= 0.95
    every = module.embedding_duplicates(df.where("vec_id % 2000 < 300"), probes=None).collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 2000 for r in every)
