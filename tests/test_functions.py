"""Column expressions and parameter rules on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sketchgrid.functions.series import unusable_reason
from sketchgrid.functions.sketch import projection_matrix, quantize, seeded_matrix
from sketchgrid.operators.sketching import series_stats
from sketchgrid.params import SketchParams, cutoff_for, thresholds, validate_search


def test_quantiser_is_not_floor(spark):
    values = [-4.0, -2.5, -2.0, -0.5, -0.0, 0.0, 1.9, 2.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(quantize(F.col("v"), 2.0)).collect()]
    assert got == [-3, -2, -2, -1, 0, 0, 0, 1]


def test_cutoffs_use_exact_decimals():
    assert [cutoff_for(t, 15) for t in thresholds()] == [1, 3, 4, 6, 7, 9, 10, 12, 13, 15]
    assert cutoff_for(0.58, 50) == 29
    assert cutoff_for(0, 15) == 0
    assert cutoff_for(1, 15) == 15


@pytest.mark.parametrize("t", [-0.1, 1.5, None])
def test_threshold_outside_range_is_refused(t):
    with pytest.raises(ValueError):
        validate_search(t, 10)


def test_k_below_one_is_refused():
    with pytest.raises(ValueError):
        validate_search(0.6, 0)


def test_grid_dimension_must_divide_sketch_size():
    with pytest.raises(ValueError):
        SketchParams(sketch_size=5, grid_dim=2)
    with pytest.raises(ValueError):
        SketchParams(cell_size=0)


def test_two_pass_std_keeps_accuracy_far_from_zero(spark):
    df = spark.createDataFrame([(1, [10000.1, 10000.2, 10000.3, 10000.4])], "series_id bigint, points array<double>")
    r = series_stats(df).collect()[0]
    assert math.isclose(r["std"], 0.1118034, rel_tol=1e-4)
    assert math.isclose(r["mean"], 10000.25, rel_tol=1e-12)


def test_unusable_reasons_in_order(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1.0, 2.0, 3.0]),
        (4, [1.0, None, 3.0, 4.0]),
        (5, [1.0, float("nan"), 3.0, 4.0]),
        (6, [1.0, float("inf"), 3.0, 4.0]),
        (7, [5.0, 5.0, 5.0, 5.0]),
        (8, [0.1, 0.1, 0.1, 0.1]),
        (9, [1.0, 2.0, 3.0, 4.0]),
    ]
    df = spark.createDataFrame(rows, "id int, points array<double>")
    got = dict(df.select("id", unusable_reason(F.col("points"), 4).alias("r")).collect())
    assert got == {
        1: "null_points",
        2: "wrong_length",
        3: "wrong_length",
        4: "bad_value",
        5: "bad_value",
        6: "bad_value",
        7: "constant",
        8: "constant",
        9: None,
    }


def test_seeded_matrix_rule_and_spark_agree(spark):
    m = seeded_matrix(30, 256, 42)

    def signs(row):
        return "".join("+" if v > 0 else "-" for v in row[:8])

    assert signs(m[0]) == "+++++-+-"
    assert signs(m[1]) == "+++--+--"
    table = projection_matrix(spark, 30, 256, 42).orderBy("row_idx").collect()
    assert [list(r["weights"]) for r in table] == m
    assert [r["row_idx"] for r in table] == list(range(30))


def test_matrix_depends_only_on_seed():
    assert seeded_matrix(4, 16, 7) == seeded_matrix(4, 16, 7)
    assert seeded_matrix(4, 16, 7) != seeded_matrix(4, 16, 8)
