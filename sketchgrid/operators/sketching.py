"""Table operators from usable series to statistics, z, sketches and cells.

Inputs are DataFrames with an id column and ``points`` array<double> of
usable series (see :mod:`sketchgrid.operators.versions`).  Each operator is
a narrow, map-only projection: no shuffle, and a row's result depends only
on that row and the (parameter-sized) projection matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid.functions.series import materialize, mean_expr, std_expr, z_expr
from sketchgrid.functions.sketch import cells_expr, dim_names, sketch_expr
from sketchgrid.params import SketchParams


def series_stats(df: DataFrame, id_col: str = "series_id") -> DataFrame:
    """id_col, mean, std (population, two-pass, in double)."""
    out = materialize(df.select(id_col, "points"), "mean", mean_expr(F.col("points")))
    out = materialize(out, "std", std_expr(F.col("points"), F.col("mean")))
    return out.select(id_col, "mean", "std")


def with_stats(df: DataFrame) -> DataFrame:
    """Add mean and std to a frame holding ``points``; other columns kept."""
    out = materialize(df, "mean", mean_expr(F.col("points")))
    return materialize(out, "std", std_expr(F.col("points"), F.col("mean")))


def with_z(df: DataFrame, keep_points: bool = False) -> DataFrame:
    """Add z (and mean, std); drops points unless ``keep_points``."""
    out = with_stats(df)
    out = materialize(out, "z", z_expr(F.col("points"), F.col("mean"), F.col("std")))
    return out if keep_points else out.drop("points")


def z_normalize(df: DataFrame, id_col: str = "series_id") -> DataFrame:
    """id_col, z array<double>."""
    return with_z(df.select(id_col, "points")).select(id_col, "z")


def with_sketch(df: DataFrame, matrix: list[list[float]], keep_z: bool = False) -> DataFrame:
    """Add ``sketch`` (array<double>, one value per matrix row) to a frame with z."""
    out = materialize(df, "sketch", sketch_expr(F.col("z"), matrix))
    return out if keep_z else out.drop("z")


def sketch_series(df: DataFrame, matrix: list[list[float]], id_col: str = "series_id") -> DataFrame:
    """id_col, sketch array<double>."""
    return with_sketch(with_z(df.select(id_col, "points")), matrix).select(id_col, "sketch")


def split_sketch(df: DataFrame, params: SketchParams, id_col: str = "series_id") -> DataFrame:
    """id_col, grid_id, values: the d consecutive sketch values each grid owns.

    Grid k (from 0) takes sketch values k*d .. k*d+d-1; groups never overlap
    and every grid gets exactly d values (d must divide the sketch size).
    """
    d = params.grid_dim
    groups = F.array(
        *[
            F.struct(F.lit(k).alias("grid_id"), F.slice("sketch", k * d + 1, d).alias("values"))
            for k in range(params.num_grids)
        ]
    )
    return df.select(id_col, F.inline(groups))


def cells_from_sketch(df: DataFrame, params: SketchParams, id_col: str = "series_id") -> DataFrame:
    """id_col, grid_id int, dim_1 .. dim_d bigint: one row per grid."""
    dims = dim_names(params.grid_dim)
    return df.select(id_col, F.inline(cells_expr(F.col("sketch"), params))).select(id_col, "grid_id", *dims)


def assign_cells(
    df: DataFrame, matrix: list[list[float]], params: SketchParams, id_col: str = "series_id"
) -> DataFrame:
    """Cells of every usable series: normalise, sketch, split and quantise."""
    return cells_from_sketch(sketch_series(df, matrix, id_col), params, id_col)
