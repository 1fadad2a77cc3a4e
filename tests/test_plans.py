"""Plan shape: what the optimiser is expected to keep or avoid."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sketchgrid.functions.series import materialize, mean_expr, std_expr, z_expr
from sketchgrid.jobs import common, search as jobs
from sketchgrid.plans.search import SearchSide, prepare_queries, search


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_plan_has_no_cartesian_product_and_limits_per_query(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    side = SearchSide.from_index(common.shared_index(spark, folder))
    qs = prepare_queries(common.queries(spark, folder), side.params, side.matrix)
    df = search(side, qs, 0.6, 10)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    physical = plan_of(df)
    assert "CartesianProduct" not in physical and "NestedLoopJoin" not in physical
    assert "BatchEvalPython" not in physical
    assert "WindowGroupLimit" in physical or "WindowGroupLimit" in logical


def test_search_job_filters_the_scan_by_the_queried_cells(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(jobs.common, "write_and_read", lambda df, name: plans.append((name, plan_of(df))) or df)
    jobs.search_index(spark, os.path.join(data_dir, "sf0.001"))
    scan = next(line for line in dict(plans)["search"].splitlines() if "FileScan" in line and "grid_id" in line and "dim_1" in line)
    assert "dim_1" in scan.split("PushedFilters")[1] or "dim_1" in scan.split("DataFilters")[1]


def test_index_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    index = common.shared_index(spark, folder)
    plan = plan_of(index.cells().select("series_id", "grid_id"))
    assert "points" not in plan


def test_barrier_keeps_statistics_out_of_lambdas(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 5.0])], "series_id bigint, points array<double>")
    out = materialize(df, "mean", mean_expr(F.col("points")))
    out = materialize(out, "std", std_expr(F.col("points"), F.col("mean")))
    out = materialize(out, "z", z_expr(F.col("points"), F.col("mean"), F.col("std")))
    optimized = out._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Generate") == 3
    assert abs(sum(out.collect()[0]["z"])) < 1e-12
