"""Similarity search over series derived from other tables.

* user_activity_lookalikes - for every tenth user, the users whose
  cumulative January activity has the most similar shape.
* embedding_neighbours - for every 25th embedding vector, the vectors whose
  component profile has the most similar shape.

Both use an unsaved index: the stored side is built in the same plan and
never written, since it exists only for this one search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid.functions.series import unusable_reason
from sketchgrid.functions.sketch import seeded_matrix
from sketchgrid.jobs.common import table_path
from sketchgrid.params import SketchParams
from sketchgrid.plans.search import SearchSide, prepare_queries, search
from sketchgrid.sources.derived import activity_curves, embedding_series


def split_search(
    series: DataFrame, is_query, params: SketchParams, threshold: float, k: int
) -> DataFrame:
    """Search series marked by ``is_query`` against all the other series.

    Series that are not usable (see :func:`unusable_reason`) are skipped on
    both sides.  Returns query_id, series_id, votes, distance, rank.
    """
    matrix = seeded_matrix(params.sketch_size, params.length, params.seed)
    usable = series.where(unusable_reason(F.col("points"), params.length).isNull())
    q = usable.where(is_query).select(F.col("series_id").alias("query_id"), "points")
    s = usable.where(~is_query)
    side = SearchSide.from_series(s, params, matrix)
    qs = prepare_queries(q, params, matrix, validate=False)
    return search(side, qs, threshold, k)


def user_activity_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose cumulative January 2024 activity curves look most alike.

    Queries are users with id divisible by 10; every other user is stored.
    Series are 30 days long; sketch size 30, grid dimension 2, cell size 2,
    threshold 0.6 and k = 10.
    """
    events = spark.read.parquet(table_path(folder, "events")).select("user_id", "ts", "value")
    curves = activity_curves(events)
    params = SketchParams(sketch_size=30, grid_dim=2, cell_size=2.0, length=30, seed=42)
    return split_search(curves, (F.col("series_id") % 10) == 0, params, 0.6, 10)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten nearest embedding vectors, by shape, of every 25th vector.

    Each 64-value vector is a series; cell size 16 and threshold 0.3 suit
    the spread of 64-long sketches.  Labels play no part.
    """
    emb = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    series = embedding_series(emb)
    params = SketchParams(sketch_size=30, grid_dim=2, cell_size=16.0, length=64, seed=42)
    return split_search(series, (F.col("series_id") % 25) == 0, params, 0.3, 10)
