"""The whole run on files: index the folders of a manifest and answer a folder of queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchgrid import paths
from sketchgrid.params import SketchParams, validate_search
from sketchgrid.plans.index import build_index, compact_index
from sketchgrid.plans.search import rejected, similarity_search
from sketchgrid.sources.series import read_listed_folders, read_manifest_text, read_queries


def run_from_folders(spark: SparkSession, manifest: str, queries: str, index: str, result: str,
                     params: SketchParams = SketchParams(), threshold: float = 0.6, k: int = 10) -> DataFrame:
    """Index the folders listed in the text file ``manifest`` and answer the queries in folder ``queries``.

    The index, ordered by cell, is written to ``index`` and keeps the series it
    refused in its quarantine.  The result goes to ``result``, the refused queries
    to ``<result>-rejected``; none of these may exist yet.  Returns the result as
    read back: query_id, series_id, votes, distance, rank.
    """
    validate_search(threshold, k)
    rows, inputs = read_listed_folders(spark, read_manifest_text(spark, manifest))
    built = build_index(spark, rows, inputs, paths.new_path(spark, "index"), params)
    ordered = compact_index(built, index)
    asked = read_queries(spark, queries)
    rejected(asked, params).write.parquet(f"{result.rstrip('/')}-rejected")
    found = similarity_search(ordered, asked, threshold, k)
    found.write.parquet(result)
    return spark.read.schema(found.schema).parquet(result)
