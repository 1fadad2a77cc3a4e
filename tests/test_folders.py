"""Runs on folders that a text manifest lists, lookups in an ordered index, and family votes."""

import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from sketchgrid.operators.search import cells_in_reach
from sketchgrid.params import SketchParams
from sketchgrid.plans.index import open_index
from sketchgrid.plans.run import run_from_folders

PARAMS = SketchParams(length=32)


def lay_out(spark, scratch, lines):
    """Three made-up folders of random walks, a manifest and a query that copies series 3."""
    walks = np.random.default_rng(5).normal(size=(30, 32)).cumsum(axis=1)
    for part in range(3):
        rows = [(i, [float(x) for x in walks[i]]) for i in range(part * 10, part * 10 + 10)]
        spark.createDataFrame(rows, "series_id long, points array<float>").write.parquet(f"{scratch}/day {part}+a")
    asked = [(7, None, [float(2 * x + 1) for x in walks[3]]), (8, None, None)]
    spark.createDataFrame(asked, "query_id long, submitted_at timestamp_ntz, points array<float>").write.parquet(f"{scratch}/asked")
    with open(os.path.join(scratch, "manifest.txt"), "w") as f:
        f.writelines(line.format(scratch) + "\n" for line in lines)
    return [f"{scratch}/{x}" for x in ("manifest.txt", "asked", "index", "result")]


def test_a_run_reads_listed_folders_and_writes_where_it_is_told(spark, scratch):
    given = lay_out(spark, scratch, ["  {}/day 1+a\t", "", "{}/day 0+a/", "{}/day 1+a"])
    best = run_from_folders(spark, *given, params=PARAMS).where("rank = 1").collect()
    assert [(r["query_id"], r["series_id"], r["votes"]) for r in best] == [(7, 3, 15)]
    index = open_index(spark, given[2])
    assert {r["series_id"] for r in index.series_ids().collect()} == set(range(20))
    assert [r["input_name"][-7:] for r in index.inputs().orderBy("first_line_no").collect()] == ["day 1+a", "day 0+a"]
    assert [r["query_id"] for r in spark.read.parquet(given[3] + "-rejected").collect()] == [8]
    one = index.cells().where("series_id = 3").withColumnRenamed("series_id", "query_id")
    near = cells_in_reach(index.cells(), one, index.dims)
    keys = ["grid_id", *index.dims]
    assert near.count() == index.cells().join(one.select(*keys), keys, "left_semi").count() < index.cells().count()


def test_a_listed_folder_must_exist(spark, scratch):
    with pytest.raises(AnalysisException):
        run_from_folders(spark, *lay_out(spark, scratch, ["{}/day 0+a", "{}/day 9"]), params=PARAMS)
