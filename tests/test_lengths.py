"""Series of mixed lengths in one index.  The series are made-up random walks for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.params import SketchParams
from sketchgrid.plans.index import IndexStateError
from sketchgrid.plans.lengths import build_length_index, length_cells, search_lengths

PARAMS = SketchParams(sketch_size=6, grid_dim=2, cell_size=1.0, seed=3)


def walk(seed: int, n: int) -> list[float]:
    draw, x, out = random.Random(seed), 0.0, []
    for _ in range(n):
        x += draw.gauss(0, 1)
        out.append(round(x, 3))
    return out


def test_searches_stay_within_a_length(spark, scratch):
    rows = [(10 * n + i, "in", walk(10 * n + i, n)) for n in (6, 8, 20) for i in range(8)]
    rows += [(1, "in", walk(1, 5)), (2, "in", None), (3, "in", [1.0] * 9), (4, "other", walk(4, 8))]
    stored = spark.createDataFrame(rows, "series_id bigint, input_name string, points array<float>")
    inputs = spark.createDataFrame([("in", 0)], "input_name string, first_line_no bigint")
    path = paths.join(scratch, "i")
    build_length_index(spark, stored, inputs, path, PARAMS)
    cells = length_cells(spark, path, PARAMS).collect()
    assert len(cells) == 24 * PARAMS.num_grids and all(r["length"] == r["series_id"] // 10 for r in cells)
    reasons = dict(spark.read.parquet(f"{path}/versions").where("status = 'quarantined'").select("series_id", "reason").collect())
    assert reasons == {1: "too_short", 2: "null_points", 3: "constant"}
    assert {(r[0], r[1]) for r in spark.read.parquet(f"{path}/matrix").select("length", F.size("weights")).distinct().collect()} == {
        (n, n) for n in (6, 8, 20)}

    # Each query is a scaled and shifted copy of a series, and a series of length 7 is asked for in vain.
    asked = [(i, [3 * x + 5 for x in p]) for i, _, p in rows[:24]] + [(7, walk(7, 7))]
    found = search_lengths(spark, path, spark.createDataFrame(asked, "query_id bigint, points array<double>"), 0.0, 3).collect()
    assert {r["query_id"]: r["series_id"] for r in found if r["rank"] == 1} == {i: i for i, *_ in rows[:24]}
    assert all(r["query_id"] // 10 == r["series_id"] // 10 for r in found)
    with pytest.raises(IndexStateError):
        build_length_index(spark, stored, inputs, path, PARAMS)


def test_no_series(spark, scratch):
    stored = spark.createDataFrame([], "series_id bigint, input_name string, points array<float>")
    inputs = spark.createDataFrame([("in", 0)], "input_name string, first_line_no bigint")
    path = paths.join(scratch, "i")
    build_length_index(spark, stored, inputs, path, PARAMS)
    assert length_cells(spark, path, PARAMS).collect() == []
    asked = spark.createDataFrame([(7, walk(7, 7))], "query_id bigint, points array<double>")
    assert search_lengths(spark, path, asked).collect() == []
