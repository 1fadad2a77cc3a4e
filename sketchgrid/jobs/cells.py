"""Reports on how an index fills its grids, to judge the cell size and to
find the crowded cells that drive the cost of probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchgrid.jobs import common
from sketchgrid.plans.index import SeriesIndex


def occupancy(index: SeriesIndex) -> DataFrame:
    """grid_id, dim_1 .. dim_d, series: indexed series per occupied cell."""
    keys = ["grid_id", *index.dims]
    return index.cells().groupBy(*keys).agg(F.count(F.lit(1)).alias("series"))


def cell_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """How many indexed series fall in each occupied cell of each grid."""
    return occupancy(common.shared_index(spark, folder))


def hot_cells(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` most crowded cells over all grids, with their share of the indexed set.

    Ties go to the smaller grid_id, then dim_1, then dim_2.  The ordering is
    a top-n (each task keeps its best ``top`` cells), and the share divides
    by the indexed set's size, counted once.
    """
    index = common.shared_index(spark, folder)
    total = index.series_ids().count()
    order = [F.col("series").desc(), F.col("grid_id").asc(), *[F.col(d).asc() for d in index.dims]]
    best = occupancy(index).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = (F.col("series") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return ranked.select("rank", "grid_id", *index.dims, "series", share.alias("share"))


def grid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid: indexed series, occupied cells, largest cell, single-series cells."""
    occ = occupancy(common.shared_index(spark, folder))
    return occ.groupBy("grid_id").agg(
        F.sum("series").cast("long").alias("series"),
        F.count(F.lit(1)).alias("cells"),
        F.max("series").alias("max_per_cell"),
        F.sum(F.when(F.col("series") == 1, 1).otherwise(0)).cast("long").alias("single_cells"),
    )


def approx_cell_cardinality(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated occupied cells per grid (HyperLogLog++), with the exact series count.

    The estimate needs one pass and a fixed-size sketch per grid and task,
    not a shuffle of distinct cells; ``rsd`` 0.01 keeps the error well
    inside 5%.
    """
    index = common.shared_index(spark, folder)
    cell = F.struct(*[F.col(d) for d in index.dims])
    return index.cells().groupBy("grid_id").agg(
        F.approx_count_distinct(cell, rsd).cast("double").alias("approx_cells"),
        F.count(F.lit(1)).alias("approx_series"),
    )
