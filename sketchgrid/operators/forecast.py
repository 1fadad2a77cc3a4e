"""Forecasts from how the most similar series went on.

The first readings of every series are compared with a query's first readings,
by shape alone.  The later readings of the nearest series, moved and scaled to
the query's level, are averaged position by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid.operators.search import top_k
from sketchgrid.operators.sketching import with_stats
from sketchgrid.operators.blocks import nearest_in_blocks


def _beginnings(series: DataFrame, id_col: str, seen: int) -> DataFrame:
    """The first ``seen`` readings with their mean and std, and the later ones as ``later``; no constant beginnings."""
    points = F.col("points").cast("array<double>")
    cut = series.select(id_col, F.slice(points, 1, seen).alias("points"), F.slice(points, seen + 1, F.size("points")).alias("later"))
    return with_stats(cut.where(F.array_min("points") < F.array_max("points")))


def forecast(series: DataFrame, queries: DataFrame, seen: int, k: int = 10) -> DataFrame:
    """query_id, position, forecast and actual for every position of a query from ``seen`` on.

    ``series``: series_id, points; ``queries``: query_id, points; all usable and
    equally long, one row per id.  A query's readings from ``seen`` on are only
    returned as ``actual``.  Ties go to the smaller series_id.  Queries with a
    constant beginning, and all if no series is left to compare, have no rows.
    """
    known, asked = _beginnings(series, "series_id", seen), _beginnings(queries, "query_id", seen)
    near = top_k(nearest_in_blocks(known, asked, k, seen), k).select("query_id", "series_id")
    later = near.join(known, "series_id").select("query_id", "mean", "std", F.posexplode("later").alias("place", "reading"))
    course = later.groupBy("query_id", "place").agg(F.avg((F.col("reading") - F.col("mean")) / F.col("std")).alias("course"))
    return course.join(asked, "query_id").select(
        "query_id", (F.col("place") + seen).alias("position"), (F.col("mean") + F.col("std") * F.col("course")).alias("forecast"),
        F.get("later", "place").alias("actual"))
