"""Jobs without expected-result SQL, checked against brute force, exact round
trips or their stated error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from oracle import duck
from sketchgrid.jobs import cells, common, expected_sql as X, search
from sketchgrid.operators.graph import connected_components
from sketchgrid.plans.search import SearchSide


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 11), (20, 21), (21, 22), (22, 23), (23, 24), (5, 5), (30, 3)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    want = union_find([e for e in edges if e[0] != e[1]])
    assert got == want


def _indexed_z(spark, folder):
    rows = common.shared_index(spark, folder).series().select("series_id", "points", "mean", "std").collect()
    ids = np.array([r["series_id"] for r in rows])
    x = np.array([r["points"] for r in rows], dtype=np.float64)
    mean = np.array([r["mean"] for r in rows])
    std = np.array([r["std"] for r in rows])
    return ids, (x - mean[:, None]) / std[:, None]


def test_cell_cardinality_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r["grid_id"]: r for r in cells.grid_summary(spark, folder).collect()}
    for r in cells.approx_cell_cardinality(spark, folder).collect():
        e = exact[r["grid_id"]]
        assert abs(r["approx_cells"] - e["cells"]) <= 0.05 * e["cells"]
        assert r["approx_series"] == e["series"]


def test_distance_quantiles_within_rank_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duck(folder)
    dist = sorted(d for (d,) in con.execute(
        X.NORMALIZED_DISTANCE_SQL.replace("SELECT query_id, series_id, votes, distance FROM scored",
                                          "SELECT distance FROM scored WHERE votes > 9")).fetchall())
    n = len(dist)
    got = {r["q"]: r["value"] for r in search.approx_distance_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.01, 0.1, 0.5, 0.9, 0.99]
    for q, v in got.items():
        at_most = sum(1 for d in dist if d <= v)
        assert math.floor((q - 0.01) * n) <= at_most <= math.ceil((q + 0.01) * n)


def test_export_round_trip_and_empty_result(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    records = search.export_results(spark, folder)
    flat = records.select("query_id", F.inline("neighbors")).select("query_id", "series_id", "votes", "distance", "rank")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, search.search_index(spark, folder).collect()))
    from sketchgrid.plans.search import SearchSide, prepare_queries, search as run_search
    from sketchgrid.sources.export import write_results

    index = common.shared_index(spark, folder)
    side = SearchSide.from_index(index)
    qs = prepare_queries(common.queries(spark, folder), side.params, side.matrix)
    empty = run_search(side, qs, 1.0, 10)
    back = write_results(empty, qs.points, side.series, os.path.join(scratch, "empty"), "json")
    assert back.count() == 0 and back.columns == ["query_id", "points", "neighbors"]


def test_block_top_k_breaks_ties_by_series_id():
    from sketchgrid.operators.vectorized import _topk_block

    rng = np.random.default_rng(7)
    dist = rng.integers(0, 4, size=(50, 6)).astype(float)  # many exact ties
    sids = rng.permutation(1000)[:50]
    r, c = _topk_block(dist, sids, 5)
    for col in range(6):
        want = sorted(range(50), key=lambda i: (dist[i, col], sids[i]))[:5]
        assert list(r[c == col]) == want
