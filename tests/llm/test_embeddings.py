"""Near duplicates among vectors against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from logspark.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, node string, n long"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=16)
        # Groups from single vectors to chains whose ends do not link directly.
        for k in range(rng.integers(1, 9)):
            rows.append((centre + rng.normal(size=16) * 0.2 + k * 0.1 * np.roll(centre, 1)).astype(np.float32).tolist())
    rows += [rows[0], rows[0], [x * 2 for x in rows[1]], [0.0] * 16, None, [], [1.0, float("nan")], [1.0, float("inf")],
             [None, 1.0], rows[2][:8], [1.0], [-0.0, 1.0], [0.0, 1.0]]
    table = [(1000 - i, v, i % 2 if i % 50 else None, "mine", -1) for i, v in enumerate(rows)]
    return table + table[3:5] + [(None, rows[7], 1, "mine", -1)]


def all_pairs(rows: list[tuple], cosine: float) -> list[tuple]:
    def usable(vector):
        return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or not (usable(a[1]) and usable(b[1])) or len(a[1]) != len(b[1]):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine
    near = np.array([[i != j and linked(a, b) for j, b in enumerate(rows)] for i, a in enumerate(rows)])
    group = list(range(len(rows)))
    for i, j in np.argwhere(near):
        group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], int(near[i].sum()), first[g], r[0] == first[g]) for i, (r, g) in enumerate(zip(rows, group))]


@pytest.mark.parametrize("block", [embeddings.BLOCK_ROWS, 5])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)  # small blocks split the cells
    rows = made_up_vectors()
    found = embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), cosine=0.9, recall=0.9999)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(all_pairs(rows, 0.9), key=str)


def test_no_vectors(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_recall_at_the_threshold():
    # Pairs at exactly the threshold, in directions that the codebooks know nothing of.
    rng = np.random.default_rng(1)
    points = embeddings.unit_rows(rng.normal(size=(3000, 64)))
    aside = rng.normal(size=points.shape)
    aside = embeddings.unit_rows(aside - (aside * points).sum(1)[:, None] * points)
    others = 0.93 * points + np.sqrt(1 - 0.93**2) * aside
    grid = embeddings.Grid(points, 8, 0.93, 0.99)
    met = set()
    for a, b in ((points, others), (others, points)):
        rows, cells, _ = grid.visits(a)
        homes = np.zeros(len(b), int)
        at, cell, own = grid.visits(b)
        homes[at[own]] = cell[own]
        met |= set(rows[cells == homes[rows]])
    assert len(met) >= 0.97 * len(points)
    assert len(rows) < 0.3 * 64 * len(points)  # most cells are never visited
