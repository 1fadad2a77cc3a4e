"""Similarity search plans: approximate k nearest neighbours of every query.

The whole search is one lazy DataFrame: validate the query versions,
normalise and sketch them with the index's own matrix, probe the index
cells, count votes, keep pairs above the cutoff, attach the readings of
each candidate and rank by exact z-normalised distance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths
from sketchgrid.functions.sketch import dim_names
from sketchgrid.operators.blocks import shared_cells_in_blocks
from sketchgrid.operators.search import (
    attach_distance,
    attach_raw_distance,
    cells_in_reach,
    count_votes,
    probe_cells,
    top_k,
)
from sketchgrid.operators.sketching import with_stats
from sketchgrid.operators.versions import rejected_queries, searchable
from sketchgrid.params import SketchParams, cutoff_for, validate_search
from sketchgrid.plans.index import DEFAULT_ENGINE, SeriesIndex, cells_for


@dataclass
class SearchSide:
    """What a search needs from the stored side: cells and indexed series."""

    params: SketchParams
    matrix: list[list[float]]
    cells: DataFrame  # series_id, grid_id, dim_1 .. dim_d
    series: DataFrame  # series_id, points (as stored), mean, std
    engine: str = DEFAULT_ENGINE

    @property
    def dims(self) -> list[str]:
        return dim_names(self.params.grid_dim)

    @classmethod
    def from_index(cls, index: SeriesIndex, engine: str | None = None) -> "SearchSide":
        return cls(index.params, index.matrix, index.cells(), index.series(widen=False), engine or DEFAULT_ENGINE)

    @classmethod
    def from_series(cls, series: DataFrame, params: SketchParams, matrix: list[list[float]],
                    engine: str | None = None) -> "SearchSide":
        """An unsaved index over usable series (series_id, points array<double>)."""
        engine = engine or DEFAULT_ENGINE
        with_s = with_stats(series.select("series_id", F.col("points").cast("array<double>").alias("points")))
        return cls(params, matrix, cells_for(with_s, params, matrix, engine), with_s, engine)


@dataclass
class QuerySide:
    """Searchable queries with their statistics and cells."""

    series: DataFrame  # query_id, points array<double>, mean, std
    cells: DataFrame  # query_id, grid_id, dim_1 .. dim_d

    @property
    def points(self) -> DataFrame:
        return self.series.select("query_id", "points")


def prepare_queries(queries: DataFrame, params: SketchParams, matrix: list[list[float]], validate: bool = True,
                    engine: str | None = None) -> QuerySide:
    """Searchable queries (one usable version per id), normalised and cut into cells.

    With ``validate=False`` the input is taken as query_id, points of
    usable series already (one row per id).
    """
    engine = engine or DEFAULT_ENGINE
    if validate:
        q = searchable(queries, params.length)
    else:
        q = queries.select("query_id", F.col("points").cast("array<double>").alias("points"))
    qs = with_stats(q)
    renamed = qs.withColumnRenamed("query_id", "series_id")
    cells = cells_for(renamed, params, matrix, engine).withColumnRenamed("series_id", "query_id")
    return QuerySide(qs, cells)


def collisions(side: SearchSide, qs: QuerySide) -> DataFrame:
    return probe_cells(qs.cells, side.cells, side.dims)


def _in_blocks(side: SearchSide, qs: QuerySide, cutoff: int = 0, **what) -> DataFrame:
    return shared_cells_in_blocks(side.cells, qs.cells, side.dims, cutoff, **what)


def votes(side: SearchSide, qs: QuerySide, cutoff: int = 0) -> DataFrame:
    """query_id, series_id, votes of the pairs that share a cell in more than ``cutoff`` grids."""
    if side.engine == "arrow":
        return _in_blocks(side, qs, cutoff)
    return count_votes(collisions(side, qs)).where(F.col("votes") > cutoff)


def vote_counts(side: SearchSide, qs: QuerySide) -> DataFrame:
    """query_id, votes, pairs: how many colliding series of a query have that many votes, in one or more rows."""
    if side.engine == "arrow":
        return _in_blocks(side, qs, counts=True)
    return votes(side, qs).groupBy("query_id", "votes").agg(F.count(F.lit(1)).alias("pairs"))


def candidates(side: SearchSide, qs: QuerySide, threshold: float) -> DataFrame:
    return votes(side, qs, cutoff_for(threshold, side.params.num_grids))


def scored(side: SearchSide, qs: QuerySide, cutoff: int = 0, k: int | None = None, since: str | None = None) -> DataFrame:
    """The pairs of :func:`votes` with their shape distance; with ``k``, at least the k nearest of each query.

    With ``since``, a bigint column of the series that tells when each came, also those that were among the k nearest then.
    """
    if side.engine == "arrow":
        return _in_blocks(side, qs, cutoff, series=side.series, queries=qs.series, length=side.params.length, k=k, since=since)
    return attach_distance(votes(side, qs, cutoff), side.series, qs.series)


def search(side: SearchSide, qs: QuerySide, threshold: float = 0.6, k: int = 10) -> DataFrame:
    """query_id, series_id, votes, distance, rank: the k nearest candidates per query."""
    validate_search(threshold, k)
    ranked = top_k(scored(side, qs, cutoff_for(threshold, side.params.num_grids), k), k)
    return ranked.select("query_id", "series_id", "votes", "distance", F.col("rank").cast("int").alias("rank"))


def narrowed(side: SearchSide, qs: QuerySide, threshold: float) -> SearchSide:
    """``side`` with only the series that are candidates of some query.

    They are found from cells alone, by a job of its own, so that a search for
    them moves no readings of the others.
    """
    found = paths.save_table(candidates(side, qs, threshold).select("series_id").distinct(), "candidates")
    return replace(side, cells=side.cells.join(found, "series_id", "left_semi"), series=side.series.join(found, "series_id", "left_semi"))


def similarity_search(index: SeriesIndex, queries: DataFrame, threshold: float = 0.6, k: int = 10) -> DataFrame:
    """Search a stored index with raw query rows (query_id, points).

    Only the cells in the queries' reach are read (see :func:`reached`), and
    only the readings of candidates move (see :func:`narrowed`).
    """
    validate_search(threshold, k)
    side = SearchSide.from_index(index)
    qs = prepare_queries(queries, side.params, side.matrix)
    return search(narrowed(reached(index, side, qs), qs, threshold), qs, threshold, k)


def reached(index: SeriesIndex, side: SearchSide, qs: QuerySide) -> SearchSide:
    """``side`` with only the cells that a search for ``qs`` needs to read.

    On a compacted index these are the files that hold a queried cell, and of
    them the row groups within the range that the queries span in each grid.
    """
    return replace(side, cells=cells_in_reach(index.cells(qs.cells), qs.cells, side.dims))


def rejected(queries: DataFrame, params: SketchParams) -> DataFrame:
    """Query ids a search rejects: query_id, rows, reason."""
    return rejected_queries(queries, params.length)


def scored_pairs(side: SearchSide, qs: QuerySide) -> DataFrame:
    """Every colliding pair with its votes and shape distance."""
    return scored(side, qs)


def raw_scored_pairs(side: SearchSide, qs: QuerySide) -> DataFrame:
    """Every colliding pair with the distance of its raw readings."""
    if side.engine == "arrow":
        pairs = _in_blocks(side, qs, series=side.series, queries=qs.series, length=side.params.length, out="raw_distance")
        return pairs.select("query_id", "series_id", "raw_distance")
    return attach_raw_distance(votes(side, qs).select("query_id", "series_id"), side.series, qs.points)
