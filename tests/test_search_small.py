"""The whole search on a hand-sized case: four sketch values, two grids.

Every expected value below was worked out by hand from the definitions.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sketchgrid.operators.search import collect_neighbors
from sketchgrid.operators.sketching import sketch_series
from sketchgrid.params import SketchParams
from sketchgrid.plans.search import SearchSide, candidates, narrowed, prepare_queries, raw_scored_pairs, search, votes

MATRIX = [[1, 1, -1, -1], [1, -1, 1, -1], [1, 1, 1, -1], [-1, 1, 1, 1]]
PARAMS = SketchParams(sketch_size=4, grid_dim=2, cell_size=2.0, length=4, seed=0)
STORED = [
    (1, [1.0, 2.0, 3.0, 4.0]),
    (2, [2.0, 4.0, 6.0, 8.0]),
    (3, [4.0, 3.0, 2.0, 1.0]),
    (4, [1.0, 3.0, 2.0, 4.0]),
    (5, [1.0, 2.0, 4.0, 8.0]),
    (6, [0.0, 0.0, 2.0, 2.0]),
]
QUERIES = [(100, [2.0, 4.0, 6.0, 9.0]), (101, [5.0, 1.0, 5.0, 1.0]), (102, [1.0, 2.0, 3.0, 5.0])]

EXPECTED_04 = {
    100: [(1, 2, 0.212100), (2, 2, 0.212100), (5, 2, 0.372879), (6, 1, 1.019557), (4, 1, 1.195185)],
    101: [(3, 1, 2.102924)],
    102: [(5, 1, 0.236320), (1, 1, 0.371939), (2, 1, 0.371939), (6, 1, 1.112999), (4, 1, 1.160959)],
}


def _sides(spark, engine, queries=QUERIES):
    stored = spark.createDataFrame(STORED, "series_id bigint, points array<double>")
    q = spark.createDataFrame(queries, "query_id bigint, points array<double>")
    matrix = [[float(v) for v in r] for r in MATRIX]
    side = SearchSide.from_series(stored, PARAMS, matrix, engine=engine)
    return side, prepare_queries(q, PARAMS, matrix, validate=False, engine=engine)


def _by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["series_id"], r["votes"], round(r["distance"], 6)))
    return out


@pytest.mark.parametrize("engine", ["arrow", "sql"])
def test_neighbours_at_threshold_04(spark, engine):
    side, qs = _sides(spark, engine)
    got = _by_query(search(side, qs, 0.4, 10).collect())
    assert got == EXPECTED_04


@pytest.mark.parametrize("engine", ["arrow", "sql"])
def test_higher_thresholds_only_remove_rows(spark, engine):
    side, qs = _sides(spark, engine)
    got = _by_query(search(side, qs, 0.5, 10).collect())
    assert got == {100: EXPECTED_04[100][:3]}
    assert search(side, qs, 1.0, 10).count() == 0


def test_sketch_values(spark):
    stored = spark.createDataFrame(STORED, "series_id bigint, points array<double>")
    matrix = [[float(v) for v in r] for r in MATRIX]
    got = {r["series_id"]: r["sketch"] for r in sketch_series(stored, matrix).collect()}
    for a, b in zip(got[1], [-3.577709, -1.788854, -2.683282, 2.683282]):
        assert math.isclose(a, b, abs_tol=1e-6)
    assert got[1] == got[2]
    assert [round(v, 6) for v in got[6]] == [-4.0, 0.0, -2.0, 2.0]


def test_split_sketch_gives_each_grid_its_values(spark):
    from sketchgrid.operators.sketching import split_sketch

    df = spark.createDataFrame([(7, [1.0, 2.0, 3.0, 4.0])], "series_id bigint, sketch array<double>")
    got = sorted((r["grid_id"], list(r["values"])) for r in split_sketch(df, PARAMS).collect())
    assert got == [(0, [1.0, 2.0]), (1, [3.0, 4.0])]


def test_ties_go_to_the_smaller_series_id(spark):
    side, qs = _sides(spark, "arrow")
    rows = search(side, qs, 0.4, 1).where(F.col("query_id") == 100).collect()
    assert [(r["series_id"], r["rank"]) for r in rows] == [(1, 1)]


def test_a_stored_series_finds_itself(spark):
    side, qs = _sides(spark, "arrow", queries=[(5, [1.0, 2.0, 4.0, 8.0])])
    first = search(side, qs, 0.4, 10).where(F.col("rank") == 1).collect()[0]
    assert (first["series_id"], first["votes"], first["distance"]) == (5, 2, 0.0)


def test_raw_distance(spark):
    side, qs = _sides(spark, "sql")
    raw = {(r["query_id"], r["series_id"]): r["raw_distance"] for r in raw_scored_pairs(side, qs).collect()}
    assert raw[(102, 1)] == 1.0


def test_votes_count_shared_grids(spark):
    side, qs = _sides(spark, "arrow")
    v = {(r["query_id"], r["series_id"]): r["votes"] for r in votes(side, qs).collect()}
    assert v[(100, 1)] == 2 and v[(100, 4)] == 1 and v[(101, 3)] == 1
    assert (101, 1) not in v


def test_neighbour_lists_flatten_back(spark):
    side, qs = _sides(spark, "arrow")
    ranked = search(side, qs, 0.4, 10)
    lists = collect_neighbors(ranked)
    flat = lists.select("query_id", F.inline("neighbors")).select("query_id", "series_id", "votes", "distance", "rank")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, ranked.collect()))
    sizes = {r["query_id"]: r["n_neighbors"] for r in lists.collect()}
    assert sizes == {100: 5, 101: 1, 102: 5}


def test_empty_result_keeps_its_schema(spark):
    side, qs = _sides(spark, "arrow")
    out = search(side, qs, 1.0, 10)
    assert out.columns == ["query_id", "series_id", "votes", "distance", "rank"]
    assert out.count() == 0


def test_a_narrowed_search_reads_candidates_only_and_finds_the_same(spark):
    side, qs = _sides(spark, "arrow", queries=[(5, [1.0, 2.0, 4.0, 8.0])])
    few = narrowed(side, qs, 0.5)
    wanted = {r["series_id"] for r in candidates(side, qs, 0.5).collect()}
    assert {r["series_id"] for r in few.series.collect()} == wanted == {r["series_id"] for r in few.cells.collect()}
    assert len(wanted) < side.series.count()
    assert sorted(search(few, qs, 0.5, 10).collect()) == sorted(search(side, qs, 0.5, 10).collect())
