"""Shared plumbing for the jobs that run over a folder of tables.

A table folder holds one Parquet file per table (``<name>.parquet``).  Jobs
that need an index build it once per Spark application under the work
folder (``spark.checkpoint.dir``) and reuse it, as a data team would reuse
a built index for many searches.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from sketchgrid import paths
from sketchgrid.params import SketchParams
from sketchgrid.plans.index import SeriesIndex, build_index, open_index
from sketchgrid.sources.series import listed_inputs, read_manifest_lines, read_queries, read_raw_series

_lock = threading.Lock()
_indexes: dict[tuple, str] = {}

DEFAULT = SketchParams()
THRESHOLD = 0.6
K = 10


def table_path(folder: str, name: str) -> str:
    return paths.join(folder, f"{name}.parquet")


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """stored_series as stored: series_id, input_name, start_ts, points array<float>."""
    return read_raw_series(spark, table_path(folder, "stored_series"))


def queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_queries(spark, table_path(folder, "query_series"))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_manifest_lines(spark, table_path(folder, "series_inputs"))


def inputs(spark: SparkSession, folder: str) -> DataFrame:
    return listed_inputs(manifest(spark, folder))


def _index_key(spark: SparkSession, folder: str, params: SketchParams, tag: str) -> tuple:
    """An index serves later jobs only while the tables it was built from stay as they are."""
    tables = tuple(paths.state_of(spark, table_path(folder, t)) for t in ("stored_series", "series_inputs"))
    return spark.sparkContext.applicationId, folder, params, tag, tables


def shared_index(
    spark: SparkSession,
    folder: str,
    params: SketchParams = DEFAULT,
    matrix: list[list[float]] | None = None,
    tag: str = "seeded",
) -> SeriesIndex:
    """The index of every listed input of ``folder``, built once per application."""
    key = _index_key(spark, folder, params, tag)
    with _lock:
        path = _indexes.get(key)
        if path is not None and paths.exists(spark, path):
            return open_index(spark, path)
        path = paths.new_path(spark, "index")
        index = build_index(spark, stored(spark, folder), inputs(spark, folder), path, params, matrix)
        _indexes[key] = path
        return index


def register_index(spark: SparkSession, folder: str, index: SeriesIndex, params: SketchParams = DEFAULT,
                   tag: str = "seeded") -> None:
    """Make a freshly built index the folder's shared index for later jobs."""
    with _lock:
        _indexes[_index_key(spark, folder, params, tag)] = index.path


def write_and_read(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write a result to a fresh path under the work folder and read it back."""
    spark = df.sparkSession
    out = paths.new_path(spark, name)
    df.write.mode("error").format(fmt).save(out)
    return spark.read.format(fmt).load(out)
