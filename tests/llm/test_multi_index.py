"""Groups of near vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm import multi_index
from cartwheel.llm.multi_index import MultiIndex, fit_index, group_near_vectors, unit_vectors


def made_up_vectors(seed: int = 0) -> list[tuple]:
    """Groups of near vectors, a large one among them, equal ones, and odd rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for size in [1] * 150 + [2] * 40 + [5] * 10 + [120]:
        centre, label = rng.standard_normal(16), int(rng.integers(0, 3))
        rows += [(centre + rng.choice([0.05, 0.25]) * rng.standard_normal(16), label) for _ in range(size)]
    rows += [rows[0]] * 60
    table = [(k, v.round(6).tolist(), label) for k, (v, label) in enumerate(rows)]
    table += [(None, table[3][1], table[3][2]), (9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] + [1.0] * 15, 1), (9004, table[0][1], None), (9005, [1.0], 1), (9006, [], 1)]
    return table


def brute_force(table, least=0.93):
    usable = [k for k, (_, v, label) in enumerate(table) if v and label is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = unit_vectors(np.array([table[k][1] for k in usable]))
    labels = np.array([table[k][2] for k in usable])
    linked = (unit @ unit.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, True)
    ids = np.array([np.inf if table[k][0] is None else table[k][0] for k in usable])
    lowest = ids
    while ((lower := np.where(linked, lowest, np.inf).min(axis=1)) != lowest).any():
        lowest = lower
    found = {k: (0, row[0]) for k, row in enumerate(table)} | {k: (int(n) - 1, int(low)) for k, n, low in zip(usable, linked.sum(axis=1), lowest, strict=True)}
    return sorted((str(table[k][0]), n, low) for k, (n, low) in found.items())


@pytest.mark.parametrize("kept", [4096, 16])
def test_equals_all_pairs(spark, monkeypatch, kept):
    monkeypatch.setattr(multi_index, "TILE_KEPT", kept)
    monkeypatch.setattr(multi_index, "TILE_VISITORS", 3 * kept)
    table = made_up_vectors()
    rows = group_near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int").repartition(3), recall=0.9999).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in rows) == brute_force(table)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in rows)


def test_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert group_near_vectors(empty).count() == 0


def test_cells_are_visited_by_distance():
    rng = np.random.default_rng(0)
    index, unit = MultiIndex(rng.standard_normal((5, 3)), rng.standard_normal((5, 4)), 2.0), unit_vectors(rng.standard_normal((20, 7)))
    one, two = index.distances(unit)
    every = (one[:, :, None] + two[:, None, :]).reshape(20, -1)
    rows, cells = index.visits(unit)
    for row in range(20):
        right = [cell for cell in np.argsort(every[row]) if every[row, cell] <= every[row].min() + 2.0]
        assert cells[rows == row].tolist() == right


def test_recall_at_the_limit():
    rng = np.random.default_rng(4)
    unit = unit_vectors(rng.standard_normal((5000, 32)))
    index = fit_index(unit, 0.93, 0.95, 10**7, 10**14)
    apart = rng.standard_normal(unit.shape)
    apart = unit_vectors(apart - (apart * unit).sum(axis=1, keepdims=True) * unit)
    partners = 0.93 * unit + np.sqrt(1 - 0.93**2) * apart
    found = np.zeros(5000, bool)
    for asking, other in ((unit, partners), (partners, unit)):
        rows, cells = index.visits(asking)
        found[rows[index.visits(other)[1][:5000][rows] == cells]] = True
    assert len(index.first) > 1 and found.mean() > 0.93
