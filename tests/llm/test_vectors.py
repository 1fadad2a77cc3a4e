from __future__ import annotations

import math

import numpy as np

from sketchgrid.llm.vectors import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<float>, label int, size string"


def test_recall_and_exact_links(rows):
    draw = np.random.default_rng(7)
    base = draw.standard_normal((400, 32))
    data = []
    for k, b in enumerate(base):
        for cosine in (1.0, 0.99, 0.95, 0.935, 0.92)[:1 + k % 5]:
            unit, side = b / np.linalg.norm(b), draw.standard_normal(32)
            side -= side @ unit * unit
            data.append((unit * cosine + side / np.linalg.norm(side) * math.sqrt(1 - cosine**2)) * draw.uniform(0.1, 9))
    labels = [int(k) for k in draw.integers(0, 2, len(data))]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(rows(VECTORS, *[(i, v.tolist(), l, None) for i, (v, l) in enumerate(zip(data, labels))])).collect()}
    matrix = np.array(data, dtype=np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    near = (matrix @ matrix.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    counts = near.sum(axis=1)
    links = np.array([got[i]["n_links"] for i in range(len(data))])
    assert (links <= counts).all() and links.sum() >= 0.95 * counts.sum() > 0
    for i, r in got.items():
        assert r["component_id"] <= i and r["kept"] == (r["component_id"] == i) and (r["component_id"] == i or links[i] > 0)


def test_recall_where_vectors_share_a_strong_mean(rows):
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first, side = unit(draw.standard_normal((1000, 48))), draw.standard_normal((1000, 48))
    side = unit(side - (side * first).sum(axis=1, keepdims=True) * first)
    around = np.vstack([first, 0.68 * first + math.sqrt(1 - 0.68**2) * side])
    data = np.hstack([np.full((2000, 1), math.sqrt(0.8)), math.sqrt(0.2) * around]).astype(np.float32)
    got = near_duplicate_vectors(rows(VECTORS, *[(i, v.tolist(), 1, None) for i, v in enumerate(data)])).collect()
    matrix = unit(data.astype(float))
    near = (matrix @ matrix.T >= 0.93).sum() - 2000
    assert near >= 2000 and 0.97 * near <= sum(r["n_links"] for r in got) <= near


def test_odd_vectors(rows):
    inf, nan = math.inf, math.nan
    same = [1.0, 2.0, 3.0]
    data = [(4, same, 1), (2, same, 1), (3, [2.0, 4.0, 6.0], 1), (5, same, 2), (6, same, None), (7, None, 1), (8, [], 1), (9, [0.0] * 3, 1),
            (10, [1.0, None, 3.0], 1), (11, [1.0, inf, 3.0], 1), (12, [1.0, nan, 3.0], 1), (None, same, 1), (13, [1.0, 2.0], 1), (14, [1e-30, 2e-30, 3e-30], 1), (5, same, 2)]
    got = sorted(((r["vec_id"] or 0), r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(rows(VECTORS, *[(*d, None) for d in data])).collect() if r["vec_id"])
    alone = [(i, 0, i, True) for i in (6, 7, 8, 9, 10, 11, 12, 13)]
    assert got == sorted([(2, 3, 2, True), (3, 3, 2, False), (4, 3, 2, False), (14, 3, 2, False), (5, 1, 5, True), (5, 1, 5, True), *alone])
    assert near_duplicate_vectors(rows(VECTORS)).collect() == []
