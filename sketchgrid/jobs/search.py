"""Search jobs over a table folder: the search itself, its intermediate
tables (query cells, collisions, votes, candidates, distances), its reports
and its exports.  The index is the folder's shared index (all listed
inputs, seed-42 matrix, sketch size 30, grid dimension 2, cell size 2)."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.functions.sketch import check_matrix, matrix_from_table, seeded_matrix
from sketchgrid.jobs import common
from sketchgrid.operators.search import collect_neighbors as collect, threshold_sweep, vote_histogram as histogram
from sketchgrid.params import SketchParams, cutoff_for, validate_params, validate_search
from sketchgrid.plans import index as ix
from sketchgrid.plans.search import (
    SearchSide,
    candidates,
    collisions,
    prepare_queries,
    raw_scored_pairs,
    reached,
    rejected,
    scored_pairs,
    scored,
    search,
    vote_counts,
    votes,
)
from sketchgrid.sources.export import write_results


def _sides(spark: SparkSession, folder: str, index: ix.SeriesIndex | None = None):
    index = index or common.shared_index(spark, folder)
    side = SearchSide.from_index(index)
    qs = prepare_queries(common.queries(spark, folder), side.params, side.matrix)
    return side, qs


def query_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every searchable query (seed-42 matrix, 30/2/2, length 256)."""
    p = common.DEFAULT
    qs = prepare_queries(common.queries(spark, folder), p, seeded_matrix(p.sketch_size, p.length, p.seed))
    return qs.cells


def probe_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every (query, series, grid) sharing exactly one cell."""
    return collisions(*_sides(spark, folder))


def count_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Grids shared by each colliding query and series."""
    return votes(*_sides(spark, folder))


def filter_candidates(spark: SparkSession, folder: str, threshold: float = common.THRESHOLD) -> DataFrame:
    """Pairs sharing a cell in more than ``threshold`` of the grids."""
    return candidates(*_sides(spark, folder), threshold)


def normalized_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Shape distance of every colliding pair."""
    return scored_pairs(*_sides(spark, folder)).select("query_id", "series_id", "votes", "distance")


def raw_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of the raw readings of every colliding pair."""
    return raw_scored_pairs(*_sides(spark, folder))


def _search(spark: SparkSession, folder: str, threshold: float = common.THRESHOLD, k: int = common.K,
            index: ix.SeriesIndex | None = None) -> DataFrame:
    index = index or common.shared_index(spark, folder)
    side, qs = _sides(spark, folder, index)
    return search(reached(index, side, qs), qs, threshold, k)


def search_index(spark: SparkSession, folder: str, threshold: float = common.THRESHOLD, k: int = common.K) -> DataFrame:
    """Ten nearest candidates of every query; result and rejected queries written out."""
    validate_search(threshold, k)
    index = common.shared_index(spark, folder)
    common.write_and_read(rejected(common.queries(spark, folder), index.params), "quarantine-queries")
    return common.write_and_read(_search(spark, folder, threshold, k, index), "search")


def sweep_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate counts at thresholds 0.1 .. 1.0, up to the first with none."""
    side, qs = _sides(spark, folder)
    return threshold_sweep(vote_counts(side, qs), side.params.num_grids)


def full_cycle(
    spark: SparkSession,
    folder: str,
    params: SketchParams = common.DEFAULT,
    threshold: float = common.THRESHOLD,
    k: int = common.K,
) -> DataFrame:
    """Build the index from the manifest, compact it, then answer the queries.

    Parameters are checked before any job; the index, the compacted index,
    the quarantined queries and the result are written under the work folder.
    """
    validate_params(params.sketch_size, params.grid_dim, params.cell_size, params.length)
    validate_search(threshold, k)
    built = ix.build_index(
        spark, common.stored(spark, folder), common.inputs(spark, folder), paths.new_path(spark, "index"), params
    )
    compacted = ix.compact_index(built, paths.new_path(spark, "index-compact"))
    common.write_and_read(rejected(common.queries(spark, folder), compacted.params), "quarantine-queries")
    return common.write_and_read(_search(spark, folder, threshold, k, compacted), "search")


def export_results(spark: SparkSession, folder: str, fmt: str = "json") -> DataFrame:
    """One record per answered query, with its points and its ranked neighbours' points."""
    index = common.shared_index(spark, folder)
    side, qs = _sides(spark, folder, index)
    ranked = search(side, qs, common.THRESHOLD, common.K)
    out = paths.new_path(spark, "export")
    return write_results(ranked, qs.points, index.series(), out, fmt)


def search_with_given_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build and search an index whose projection matrix comes from ``projection_rows``.

    The matrix must be 30 rows of 256 values of +1 or -1; it is stored with
    the index and reused by the search.
    """
    p = common.DEFAULT
    table = spark.read.parquet(common.table_path(folder, "projection_rows")).select("row_idx", "weights")
    n_rows = table.count()
    if n_rows != p.sketch_size:
        raise ValueError(f"projection matrix has {n_rows} rows, expected {p.sketch_size}")
    matrix = matrix_from_table(table)
    check_matrix(matrix, p.sketch_size, p.length)
    tag = "given:" + hashlib.sha256(json.dumps(matrix).encode()).hexdigest()
    index = common.shared_index(spark, folder, p, matrix, tag=tag)
    return common.write_and_read(_search(spark, folder, common.THRESHOLD, common.K, index), "search-given")


def collect_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per answered query with its ranked neighbour list."""
    return collect(_search(spark, folder))


def candidates_per_query(spark: SparkSession, folder: str, threshold: float = common.THRESHOLD) -> DataFrame:
    """Per searchable query: colliding series, candidates and the largest vote."""
    side, qs = _sides(spark, folder)
    cutoff = cutoff_for(threshold, side.params.num_grids)
    per_query = vote_counts(side, qs).groupBy("query_id").agg(
        F.sum("pairs").alias("colliding"),
        F.sum(F.when(F.col("votes") > cutoff, F.col("pairs")).otherwise(0)).alias("candidates"),
        F.max("votes").alias("max_votes"),
    )
    all_queries = qs.series.select("query_id")
    return all_queries.join(per_query, "query_id", "left").select(
        "query_id",
        F.coalesce(F.col("colliding"), F.lit(0).cast("long")).alias("colliding"),
        F.coalesce(F.col("candidates"), F.lit(0).cast("long")).alias("candidates"),
        "max_votes",
    )


def vote_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of colliding pairs per vote count."""
    return histogram(vote_counts(*_sides(spark, folder)))


QUANTILES = [0.01, 0.1, 0.5, 0.9, 0.99]


def approx_distance_quantiles(spark: SparkSession, folder: str, threshold: float = common.THRESHOLD) -> DataFrame:
    """Approximate quantiles of shape distance over all candidate pairs.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    with accuracy 10,000 the rank error is at most 1/10,000 of the pairs.
    """
    side, qs = _sides(spark, folder)
    pairs = scored(side, qs, cutoff_for(threshold, side.params.num_grids))
    agg = pairs.agg(F.percentile_approx("distance", QUANTILES, 10000).alias("v"))
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("col.q").alias("q"), F.col("col.value").alias("value")).where(F.col("value").isNotNull())
