"""Blocks of series that all queries pass by, against the plain joins."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchgrid.functions.sketch import seeded_matrix
from sketchgrid.operators.blocks import nearest_in_blocks, shared_cells_in_blocks
from sketchgrid.operators.search import top_k
from sketchgrid.params import SketchParams
from sketchgrid.plans.search import SearchSide, prepare_queries, raw_scored_pairs, scored, search, vote_counts

PARAMS = SketchParams(sketch_size=12, grid_dim=2, cell_size=4.0, length=16)


@pytest.fixture(scope="module")
def sides(spark):
    rng = np.random.default_rng(3)  # made-up series, every fifth one a copy
    shapes = rng.normal(size=(300, 16)).cumsum(axis=1)
    shapes[::5] = shapes[0]
    stored = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(shapes)], "series_id bigint, points array<double>")
    asked = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(shapes[:40] + 0.1)], "query_id bigint, points array<double>")
    matrix = seeded_matrix(12, 16)
    return {e: (SearchSide.from_series(stored, PARAMS, matrix, engine=e), prepare_queries(asked, PARAMS, matrix, False, e))
            for e in ("arrow", "sql")}


@pytest.mark.parametrize("report", [
    scored, raw_scored_pairs, search,
    lambda side, qs: vote_counts(side, qs).groupBy("query_id", "votes").agg(F.sum("pairs"))])
def test_blocks_give_what_joins_give(sides, report):
    arrow, sql = (sorted(map(tuple, report(*sides[e]).collect())) for e in ("arrow", "sql"))
    assert arrow == sql and arrow


def test_each_query_and_block_return_only_the_nearest_few(sides):
    side, qs = sides["arrow"]
    few = scored(side, qs, k=2)
    blocks = 2 * few.sparkSession.sparkContext.defaultParallelism
    assert few.groupBy("query_id").count().agg(F.max("count")).first()[0] <= 2 * blocks
    assert few.count() < scored(side, qs).count()


def test_queries_move_only_once_per_block(sides):
    side, qs = sides["arrow"]
    plan = search(side, qs)._jdf.queryExecution().optimizedPlan().toString()
    assert "series_id" not in "".join(line for line in plan.splitlines() if "Join" in line)  # no pair waits for its readings


def test_small_blocks_and_missing_cells(sides):
    side, qs = sides["arrow"]
    some = side.cells.where("grid_id % 2 = 0 and series_id % 3 > 0")
    got = shared_cells_in_blocks(some, qs.cells, side.dims, block_rows=7)
    want = some.join(qs.cells, ["grid_id", *side.dims]).groupBy("query_id", "series_id").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_exact_nearest_with_ties_and_series_that_cannot_be_compared(spark, sides):
    side, qs = sides["arrow"]
    flat = side.series.limit(1).select(F.lit(-1).cast("long").alias("series_id"), "points", "mean", F.lit(0.0).alias("std"))
    got = top_k(nearest_in_blocks(side.series.unionByName(flat), qs.series, 5, 16), 5).collect()
    z, q = ({r[0]: (np.array(r[1]) - r[2]) / r[3] for r in d.collect()} for d in (
        side.series.select("series_id", "points", "mean", "std"), qs.series.select("query_id", "points", "mean", "std")))
    total = lambda a, b: float(np.sqrt(np.cumsum((a - b) ** 2)[-1]))
    want = {i: sorted((total(x, q[i]), s) for s, x in z.items())[:5] for i in q}
    assert {i: sorted((r["distance"], r["series_id"]) for r in got if r["query_id"] == i) for i in q} == want


def test_rows_that_share_an_id_count_as_in_a_join(spark):
    # Made-up series that stand twice in both tables.
    rows = [(i % 20, [float((i % 20 * j * j + j) % 13) for j in range(16)]) for i in range(40)]
    series, got = spark.createDataFrame(rows, "series_id bigint, points array<double>"), {}
    for e in ("arrow", "sql"):
        side = SearchSide.from_series(series, PARAMS, seeded_matrix(12, 16), engine=e)
        qs = prepare_queries(series.withColumnRenamed("series_id", "query_id"), PARAMS, side.matrix, False, e)
        got[e] = [sorted(map(tuple, f(side, qs).collect())) for f in (scored, search)]
    assert got["arrow"] == got["sql"]


def test_pairs_that_were_nearest_when_they_came(sides):
    side, qs = sides["arrow"]
    when = (F.col("series_id") * 7 % 11).alias("came")  # made-up times
    came = replace(side, series=side.series.select("*", when))
    found = {tuple(r) for r in scored(came, qs, k=3, since="came").select("query_id", "series_id").collect()}
    pairs = scored(side, qs).select("query_id", "series_id", "distance", when).collect()
    want = {(q, s) for q, s, d, t in pairs if sum(p == q and u <= t and (e, r) < (d, s) for p, r, e, u in pairs) < 3}
    assert want <= found and len(found) < len(pairs)
