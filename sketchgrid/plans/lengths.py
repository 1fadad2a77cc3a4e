"""An index of series of mixed lengths, each taken with the length it has.

    <path>/versions/                              every version with its length, status and reason
    <path>/cells/length=<n>/                      series_id, grid_id, dim_1 .. dim_d
    <path>/matrix/                                length, row_idx, weights: one matrix per length
    <path>/params/                                the parameters per length, written last

Series of different lengths never match: a search joins on the length too, and reads
only the folders of lengths that the queries have.  The matrices follow one rule (see
:mod:`sketchgrid.functions.sketch`), in which a shorter matrix is the beginning of a
longer one, so series of all lengths are sketched in one pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.functions.series import materialize, mean_expr, std_expr
from sketchgrid.functions.sketch import dim_names, projection_matrix, seeded_matrix
from sketchgrid.operators.search import attach_distance, count_votes, filter_candidates, probe_cells, top_k
from sketchgrid.operators.versions import chosen_versions, query_versions
from sketchgrid.operators.vectorized import cells_of_any_length
from sketchgrid.params import SketchParams, validate_search
from sketchgrid.plans.index import IndexStateError


def _with_stats(df: DataFrame) -> DataFrame:
    points = F.col("points").cast("array<double>")
    return materialize(materialize(df, "mean", mean_expr(points)), "std", std_expr(points, F.col("mean")))


def _weights(params: SketchParams, longest: int) -> np.ndarray:
    return np.array(seeded_matrix(params.sketch_size, longest, params.seed)).reshape(params.sketch_size, longest)


def build_length_index(spark: SparkSession, rows: DataFrame, inputs: DataFrame, path: str, params: SketchParams = SketchParams()) -> None:
    """Index every series of the listed inputs that has at least one reading per sketch value.

    ``rows``: series_id, input_name, points; ``inputs``: input_name, first_line_no.
    ``params.length`` plays no part.  A series is indexed from the earliest input that
    offers a usable version; all other versions are kept with the reason.
    """
    if paths.has_data(spark, path):
        raise IndexStateError(f"{path} is not empty; an index is built at a new path")
    versions = chosen_versions(rows, inputs, None, params.sketch_size)
    versions.withColumnRenamed("n_points", "length").write.parquet(paths.join(path, "versions"))

    series = length_series(spark, path)
    lengths = paths.save_table(series.select("length").distinct(), "lengths")
    longest = lengths.agg(F.max("length")).first()[0] or params.sketch_size
    cells = cells_of_any_length(_with_stats(series), _weights(params, longest), params)
    cells.hint("rebalance", "length").write.partitionBy("length").parquet(paths.join(path, "cells"))
    whole = projection_matrix(spark, params.sketch_size, longest, params.seed)
    matrices = lengths.join(whole).select("length", "row_idx", F.slice("weights", F.lit(1), F.col("length")).alias("weights"))
    matrices.write.parquet(paths.join(path, "matrix"))
    settings = [F.lit(v).alias(k) for k, v in (("sketch_size", params.sketch_size), ("grid_dim", params.grid_dim),
                                               ("cell_size", float(params.cell_size)), ("seed", params.seed))]
    lengths.select("length", *settings).coalesce(1).write.parquet(paths.join(path, "params"))


def length_series(spark: SparkSession, path: str) -> DataFrame:
    """series_id, length and points of the indexed series."""
    return spark.read.parquet(paths.join(path, "versions")).where("status = 'indexed'").select("series_id", "length", "points")


def length_cells(spark: SparkSession, path: str, params: SketchParams = SketchParams()) -> DataFrame:
    """series_id, length, grid_id, dim_1 .. dim_d of every indexed series."""
    dims = dim_names(params.grid_dim)
    schema = "series_id bigint, grid_id int, " + ", ".join(f"{d} bigint" for d in dims) + ", length int"
    return spark.read.schema(schema).parquet(paths.join(path, "cells")).select("series_id", "length", "grid_id", *dims)


def search_lengths(spark: SparkSession, path: str, queries: DataFrame, threshold: float = 0.6, k: int = 10) -> DataFrame:
    """query_id, series_id, votes, distance, rank: the k nearest candidates of each query, among series of its length."""
    validate_search(threshold, k)
    stored = spark.read.parquet(paths.join(path, "params"))
    first = stored.first()
    if first is None:
        return spark.createDataFrame([], "query_id bigint, series_id bigint, votes bigint, distance double, rank int")
    params = SketchParams(first["sketch_size"], first["grid_dim"], first["cell_size"], seed=first["seed"])
    asked = query_versions(queries, None, least=params.sketch_size).where(F.col("reason").isNull()).select("query_id", "points", F.size("points").alias("length"))
    # Queries of lengths that the index lacks have no candidates.
    asked = paths.save_table(_with_stats(asked.join(stored.select("length"), "length", "left_semi")), "length-queries")
    longest = asked.agg(F.max("length")).first()[0] or params.sketch_size
    cells = cells_of_any_length(asked, _weights(params, longest), params, "query_id")
    dims = ["length", *dim_names(params.grid_dim)]
    votes = count_votes(probe_cells(cells, length_cells(spark, path, params), dims))
    pairs = filter_candidates(votes, threshold, params.num_grids)
    scored = attach_distance(pairs, _with_stats(length_series(spark, path)), asked)
    return top_k(scored, k).select("query_id", "series_id", "votes", "distance", F.col("rank").cast("int").alias("rank"))
