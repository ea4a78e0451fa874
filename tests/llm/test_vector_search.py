import numpy as np
import pytest

from starloom.llm.vector_search import hilbert_keys, nearest_neighbours

RNG = np.random.default_rng(6)
SCHEMA = "vec_id bigint, embedding array<float>, distance string"


def brute_force(rows, k):
    """Nearest ids and distances of every tenth id, over all usable rows."""
    usable = sorted({i: v for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}.items())
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable], np.float32).astype(float)
    found = {}
    for i, v in zip(ids, x):
        if i % 10 == 0:
            distance = np.sqrt(((v - x) ** 2).sum(1))
            order = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
            found[int(i)] = [(int(ids[j]), float(distance[j])) for j in order]
    return found


def searched(spark, rows, k=10):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_neighbours(docs, "id % 10 = 0", k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.distance))
        assert r.rank == len(found[r.query_id])
    return found


def recall(spark, rows):
    """Share of the ten nearest vectors that the search finds."""
    got, expected = searched(spark, rows), brute_force(rows, 10)
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in found}) / 10 for q, found in expected.items()])


def test_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_few_rows_give_exact_results_with_copies_ties_and_odd_vectors(spark):
    rows = [(i, RNG.normal(size=4).tolist(), "x") for i in range(60)]
    rows += [(i, [1.0, 0.0, 0.0, 0.0], None) for i in range(60, 110)] + [(110, [0.0, 1.0, 0.0, 0.0], None)] * 3
    rows += [(120, None, None), (130, [], None), (140, [0.0] * 4, None), (150, [1.0, None, 1.0, 1.0], None)]
    rows += [(160, [float("nan"), 1.0, 1.0, 1.0], None), (170, [float("inf"), 1.0, 1.0, 1.0], None), (None, [1.0] * 4, None)]
    got, expected = searched(spark, rows), brute_force(rows, 10)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in expected.items()}
    assert all(np.allclose([d for _, d in got[q]], [d for _, d in expected[q]]) for q in got)
    assert {len(found) for found in searched(spark, rows[:6]).values()} == {5}
    assert searched(spark, [(0, [1.0, 2.0], None)]) == searched(spark, []) == {}


def test_recall_over_many_rows(spark):
    """Random directions, the hardest case, and clusters."""
    centres = RNG.normal(size=(30, 48))
    spread = [(centres[i % 30] * (i % 2) + RNG.normal(size=48)).tolist() for i in range(12_000)]
    rows = [(i, v, None) for i, v in enumerate(spread)]
    assert recall(spark, rows) >= 0.9


@pytest.mark.parametrize("count", [2_000, 18_000])
def test_recall_does_not_depend_on_the_number_of_rows(spark, count):
    rows = [(i, v, None) for i, v in enumerate(RNG.normal(size=(count, 64)).tolist())]
    assert recall(spark, rows) >= 0.9
