"""Result export: one record per query with its neighbours, written by
every task in parallel (JSON lines or Parquet), never gathered on one
machine.  An empty result still writes a readable output with the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid.operators.search import collect_neighbors

NEIGHBORS_TYPE = "array<struct<rank:int,series_id:bigint,votes:bigint,distance:double,points:array<double>>>"
EXPORT_DDL = f"query_id bigint, points array<double>, neighbors {NEIGHBORS_TYPE}"


def result_records(ranked: DataFrame, query_points: DataFrame, series: DataFrame) -> DataFrame:
    """query_id, points, neighbors (rank, series_id, votes, distance, points), by rank."""
    lists = collect_neighbors(ranked, with_points=series.select("series_id", "points"))
    q = query_points.select("query_id", F.col("points").cast("array<double>").alias("points"))
    return lists.join(q, "query_id", "inner").select(
        "query_id", "points", F.col("neighbors").cast(NEIGHBORS_TYPE).alias("neighbors")
    )


def write_results(ranked: DataFrame, query_points: DataFrame, series: DataFrame, path: str,
                  fmt: str = "json") -> DataFrame:
    """Write the records to ``path`` and return them as read back."""
    if fmt not in ("json", "parquet"):
        raise ValueError(f"export format must be json or parquet, got {fmt!r}")
    records = result_records(ranked, query_points, series)
    records.write.mode("error").format(fmt).save(path)
    spark = ranked.sparkSession
    return spark.read.schema(EXPORT_DDL).format(fmt).load(path)
