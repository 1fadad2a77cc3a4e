"""Index jobs over a table folder: build, append, compact, merge, reopen.

Each returns the resulting index's cells (series_id, grid_id, dim_1,
dim_2) read back from storage, or the parameter report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.jobs import common
from sketchgrid.plans import index as ix, upkeep
from sketchgrid.plans.lengths import build_length_index, length_cells

SPLIT_LINE = 10


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of every listed input (seed-42 matrix, 30/2/2, length 256)."""
    path = paths.new_path(spark, "index")
    index = ix.build_index(spark, common.stored(spark, folder), common.inputs(spark, folder), path, common.DEFAULT)
    common.register_index(spark, folder, index)
    return index.cells()


def append_index(spark: SparkSession, folder: str, split_line: int = SPLIT_LINE) -> DataFrame:
    """Build from the inputs first listed before ``split_line``, then append the rest.

    The result equals a build over the whole manifest, whatever the split.
    """
    stored, inputs = common.stored(spark, folder), common.inputs(spark, folder)
    path = paths.new_path(spark, "index")
    ix.build_index(spark, stored, inputs.where(F.col("first_line_no") < split_line), path, common.DEFAULT)
    index = ix.append_index(spark, path, stored, inputs.where(F.col("first_line_no") >= split_line), common.DEFAULT)
    return index.cells()


def compact_index(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the folder's index ordered by grid and cell, at a new path."""
    index = common.shared_index(spark, folder)
    out = ix.compact_index(index, paths.new_path(spark, "index-compact"))
    return out.cells()


def merge_indexes(spark: SparkSession, folder: str, split_line: int = SPLIT_LINE) -> DataFrame:
    """Build two indexes over the two halves of the manifest and merge them."""
    stored, inputs = common.stored(spark, folder), common.inputs(spark, folder)
    a = ix.build_index(
        spark, stored, inputs.where(F.col("first_line_no") < split_line), paths.new_path(spark, "index-a"), common.DEFAULT
    )
    b = ix.build_index(
        spark, stored, inputs.where(F.col("first_line_no") >= split_line), paths.new_path(spark, "index-b"), common.DEFAULT
    )
    return ix.merge_indexes(a, b, paths.new_path(spark, "index-merged")).cells()


def index_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen the folder's index and report the parameters it fixes.

    One row: sketch_size, grid_dim, num_grids, cell_size, length, seed,
    matrix_rows and series (distinct ids in the cells).
    """
    index = ix.open_index(spark, common.shared_index(spark, folder).path)
    matrix_rows = spark.read.parquet(paths.join(index.path, "matrix")).count()
    series = index.cells().where(F.col("grid_id") == 0).select("series_id").distinct().count()
    p = index.params
    seed = p.seed if index.matrix_source == "seeded" else None
    row = (p.sketch_size, p.grid_dim, p.num_grids, float(p.cell_size), p.length, seed, matrix_rows, series)
    return spark.createDataFrame(
        [row],
        "sketch_size int, grid_dim int, num_grids int, cell_size double, length int, seed bigint, "
        "matrix_rows bigint, series bigint",
    )


def refresh_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of every listed input, then take the newest usable delivery of each series."""
    stored, inputs = common.stored(spark, folder), common.inputs(spark, folder)
    path = paths.new_path(spark, "index")
    ix.build_index(spark, stored, inputs, path, common.DEFAULT)
    return upkeep.refresh_index(spark, path, stored, inputs).cells()


def index_all_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Index every listed series with the length it has, from 30 readings up."""
    path = paths.new_path(spark, "index-lengths")
    build_length_index(spark, common.stored(spark, folder), common.inputs(spark, folder), path, common.DEFAULT)
    return length_cells(spark, path, common.DEFAULT)
