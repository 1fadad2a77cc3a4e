"""Probing, voting, candidate selection, distances and ranking.

The search plan is: query cells join index cells on (grid_id, dims); the
collisions are counted per (query, series) pair; pairs above the vote
cutoff are candidates; candidates get the series' and the query's readings
attached and are ranked per query by the Euclidean distance of their
z-normalised readings.

Collisions are kept to two ids and a grid number, and votes are aggregated
before any readings are attached, so the wide arrays only travel with the
(few) candidates.  Join strategies are left to Spark: small query sides are
broadcast by the planner's size check or by adaptive execution once their
real size is known; hot cells are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sketchgrid.functions.series import distance_expr, z_expr
from sketchgrid.params import cutoff_for, thresholds, validate_search


def probe_cells(query_cells: DataFrame, index_cells: DataFrame, dims: list[str], query_id: str = "query_id",
                series_id: str = "series_id") -> DataFrame:
    """Every (query, series, grid) where both fall in exactly the same cell.

    No cell is capped: a crowded cell yields every pair in it.
    """
    keys = ["grid_id", *dims]
    q = query_cells.select(query_id, *keys)
    s = index_cells.select(series_id, *keys)
    return s.join(q, keys, "inner").select(query_id, series_id, "grid_id")


def cells_in_reach(index_cells: DataFrame, query_cells: DataFrame, dims: list[str]) -> DataFrame:
    """``index_cells`` without those outside the range that the queries span in each grid.

    The ranges, one row per grid, become a filter of the scan.  On an index
    ordered by cell it skips the grids and row groups that hold no cell in
    reach; it never changes a search result.
    """
    bounds = [f(d).alias(f"{n}_{d}") for d in dims for n, f in (("low", F.min), ("high", F.max))]
    reach = F.lit(False)
    for r in query_cells.groupBy("grid_id").agg(*bounds).collect():
        here = F.col("grid_id") == r["grid_id"]
        for d in dims:
            here = here & F.col(d).between(r[f"low_{d}"], r[f"high_{d}"])
        reach = reach | here
    return index_cells.where(reach)


def count_votes(collisions: DataFrame, query_id: str = "query_id", series_id: str = "series_id") -> DataFrame:
    """query_id, series_id, votes: the number of grids where they share a cell."""
    return collisions.groupBy(query_id, series_id).agg(F.count(F.lit(1)).alias("votes"))


def filter_candidates(votes: DataFrame, threshold: float, num_grids: int) -> DataFrame:
    """Pairs with votes strictly above trunc(threshold * num_grids).

    The threshold is an exact decimal from 0 to 1; the cutoff is a literal,
    so the filter is a simple comparison Catalyst can push around.
    """
    cutoff = cutoff_for(threshold, num_grids)
    return votes.where(F.col("votes") > F.lit(cutoff))


def attach_distance(
    pairs: DataFrame,
    series: DataFrame,
    queries: DataFrame,
    query_id: str = "query_id",
    series_id: str = "series_id",
    engine: str = "sql",
    length: int | None = None,
) -> DataFrame:
    """Add ``distance`` between the z-normalised readings of query and series.

    ``series``: series_id, points, mean, std (the indexed version and its
    statistics); ``queries``: query_id, points, mean, std.  Both sides' z
    are rebuilt from those statistics with the arithmetic used at indexing
    time.  ``engine`` "arrow" computes the distances on Arrow batches.
    """
    s = series.select(
        F.col("series_id").alias(series_id),
        F.col("points").alias("s_points"),
        F.col("mean").alias("s_mean"),
        F.col("std").alias("s_std"),
    )
    q = queries.select(
        F.col("query_id").alias(query_id),
        F.col("points").alias("q_points"),
        F.col("mean").alias("q_mean"),
        F.col("std").alias("q_std"),
    )
    joined = pairs.join(s, series_id, "inner").join(q, query_id, "inner")
    if engine == "arrow":
        from sketchgrid.operators.vectorized import pair_distances_arrow

        return pair_distances_arrow(joined, length).select(*pairs.columns, "distance")
    qz = z_expr(F.col("q_points").cast("array<double>"), F.col("q_mean"), F.col("q_std"))
    sz = z_expr(F.col("s_points").cast("array<double>"), F.col("s_mean"), F.col("s_std"))
    return joined.select(*pairs.columns, distance_expr(qz, sz).alias("distance"))


def attach_raw_distance(
    pairs: DataFrame, series: DataFrame, query_points: DataFrame, engine: str = "sql", length: int | None = None
) -> DataFrame:
    """Add ``raw_distance``: Euclidean distance of the readings themselves."""
    s = series.select("series_id", F.col("points").alias("s_points"))
    q = query_points.select("query_id", F.col("points").alias("q_points"))
    joined = pairs.join(s, "series_id").join(q, "query_id")
    if engine == "arrow":
        from sketchgrid.operators.vectorized import pair_distances_arrow

        return pair_distances_arrow(joined, length, out="raw_distance", normalize=False).select(*pairs.columns, "raw_distance")
    distance = distance_expr(F.col("q_points").cast("array<double>"), F.col("s_points").cast("array<double>"))
    return joined.select(*pairs.columns, distance.alias("raw_distance"))


def top_k(scored: DataFrame, k: int, query_id: str = "query_id", series_id: str = "series_id") -> DataFrame:
    """Per query, the k rows of smallest distance, ties by smaller series id.

    ``rank`` runs from 1.  Spark plans this as a window group limit, which
    also trims each query's rows before the shuffle, so one query with very
    many candidates sends at most k rows per task.
    """
    validate_search(0.0, k)
    w = Window.partitionBy(query_id).orderBy(F.col("distance").asc(), F.col(series_id).asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def collect_neighbors(ranked: DataFrame, with_points: DataFrame | None = None) -> DataFrame:
    """One row per query: n_neighbors and neighbors in increasing rank.

    A query's list holds at most k rows (the ranking's limit), so the
    grouping is bounded by k, not by the data.
    """
    fields = [F.col("rank"), F.col("series_id"), F.col("votes"), F.col("distance")]
    src = ranked
    if with_points is not None:
        src = ranked.join(with_points.select("series_id", F.col("points").alias("_sp")), "series_id", "inner")
        fields.append(F.col("_sp").alias("points"))
    grouped = src.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("neighbors"))
    return grouped.select("query_id", F.size("neighbors").cast("int").alias("n_neighbors"), "neighbors")


def vote_histogram(counts: DataFrame) -> DataFrame:
    """votes, pairs: how many pairs have exactly each vote count, summed over all queries."""
    return counts.groupBy("votes").agg(F.sum("pairs").alias("pairs"))


def threshold_sweep(counts: DataFrame, num_grids: int, step: str = "0.1", end: str = "1.0") -> DataFrame:
    """Candidate counts at thresholds step, 2*step, ... end (inclusive).

    Rows in increasing threshold; the first threshold with no candidates is
    included and none after it.  One pass over ``counts`` (votes, pairs): a histogram of at
    most ``num_grids`` rows, turned into suffix sums and looked up per
    threshold cutoff.
    """
    spark = counts.sparkSession
    ts = thresholds(step, end)
    table = spark.createDataFrame(
        [(t, cutoff_for(t, num_grids)) for t in ts], "threshold double, cutoff int"
    )
    hist = vote_histogram(counts)
    dense = spark.range(1, num_grids + 2).select(F.col("id").alias("votes"))
    suffix = (
        dense.join(hist, "votes", "left")
        .select("votes", F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"))
        .withColumn(
            "at_least",
            F.sum("pairs").over(Window.orderBy(F.col("votes").desc()).rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    swept = table.join(
        suffix.select((F.col("votes") - 1).cast("int").alias("cutoff"), F.col("at_least").alias("candidates")),
        "cutoff",
        "inner",
    )
    # Keep rows up to and including the first threshold with no candidates.
    zeros_before = F.sum(F.when(F.col("candidates") == 0, 1).otherwise(0)).over(
        Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        swept.withColumn("_z", F.coalesce(zeros_before, F.lit(0)))
        .where(F.col("_z") == 0)
        .select("threshold", "cutoff", "candidates")
        .orderBy("threshold")
    )
